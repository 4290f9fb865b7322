"""Tests for pipeline stage persistence, reuse and cleanup, using two lightweight stub stages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foldspar.operators.materialize import pin
from foldspar.sources.folders import Folder


@pytest.fixture
def working_files(monkeypatch) -> list[Folder]:
    """Stub the pipeline stages and record one file from the table that each stage call materializes."""
    files = []

    def stub_stage(spark, docs, _tables):
        materialized = pin(docs)
        files.append(Folder(spark, materialized.inputFiles()[0]))
        assert files[-1].exists()
        return materialized

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stub_stage), ("second", stub_stage)]
    )
    return files


def write_documents(directory, count: int) -> None:
    table = pa.table(
        {
            "doc_id": range(count),
            "text": ["a text"] * count,
            "_metadata": ["mine"] * count,
        }
    )
    pq.write_table(table, directory / "documents.parquet")


def test_rerun_reuses_stage_outputs_until_input_changes(spark, tmp_path, working_files):
    def run_pipeline() -> int:
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()

    write_documents(tmp_path, 2)
    assert (run_pipeline(), run_pipeline(), len(working_files)) == (2, 2, 2)
    write_documents(tmp_path, 3)
    assert (run_pipeline(), len(working_files)) == (3, 4)


def test_intermediate_tables_are_deleted_after_stage_output_is_written(
    spark, tmp_path, working_files
):
    write_documents(tmp_path, 2)
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count() == 2
    assert [file.exists() for file in working_files] == [False, False]
