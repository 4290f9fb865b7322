from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldspar.plans.students.jobs import catalog_folder, ingest_folder, profile_folder
from foldspar.sources import csv_files, experiments
from foldspar.sources.experiments import ExperimentStore
from tests.support import settings

# Synthetic test data with deliberately malformed lines.
SOURCE_FILES = {
    "train_a.csv": (
        "id,Course,Admission grade,Home town\n"
        '1,7,1.5,NA\n\n2,7\n3,40000,1,x\n4,,1e39,x\n5,7,NaN,x\n6,7,2,"open\n7,7,2,""\n'
    ),
    "org_b.csv": '" Home town\t";Course\r\n"A; ""B""";300\r\nbad;x\r\nC, D;1\r\n',
    "org_a.csv": "Course;Unknown\n9;z\n",
    "org_headless.csv": "\n1;2\n",
    "notes.txt": "not, part of, it\n",
}


@pytest.fixture
def family(tmp_path):
    folder = tmp_path / "family"
    folder.mkdir()
    for name, content in SOURCE_FILES.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3001))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = csv_files.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 6000 and all(
        row.line_no == int(row.line_text) for row in lines
    )


def test_ingest_accepts_or_rejects_every_line_and_is_idempotent(
    spark, family, workspace
):
    accepted_df = ingest_folder(spark, family, workspace.root.path)
    assert {
        (row.src, row.id, row.course, row.home_town) for row in accepted_df.collect()
    } == {
        ("train", 1, 7, "NA"),
        ("train", 7, 7, None),
        ("org", -1, 9, None),
        ("org", -2, 300, 'A; "B"'),
        ("org", -3, 1, "C, D"),
    }
    assert [
        row.reason
        for row in workspace.read("rejected").orderBy("file_name", "line_no").collect()
    ] == [
        "course is no smallint",
        "file has no header",
        "blank line",
        "wrong number of fields",
        "course is no smallint",
        "admission_grade is no float",
        "admission_grade is no float",
        "broken quoting",
    ]
    assert (
        ingest_folder(spark, family, workspace.root.path).inputFiles()
        == accepted_df.inputFiles()
    )


def test_inferred_schema_uses_narrowest_types_unless_overridden(
    spark, family, workspace
):
    profile_folder(
        spark,
        [f"{family}/train_a.csv", f"{family}/org_a.csv"],
        workspace.root.path,
        types={"Unknown": "binary"},
    )
    assert {
        field.name: field.dataType.simpleString()
        for field in csv_files.load_inferred_schema(workspace)
    } == {
        "id": "tinyint",
        "Course": "float",
        "Admission_grade": "string",
        "Home_town": "string",
        "Unknown": "binary",
    }


def test_column_names_with_dots(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Weight.1,b\n2.5,x\n")
    typed_df = csv_files.read_typed(
        csv_files.read_lines(spark, str(tmp_path)),
        StructType.fromDDL("`Weight.1` double"),
    )
    assert typed_df.first()["Weight.1"] == 2.5


def test_headerless_tab_separated_files(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("1\tx, y\nbad\tz\n")
    rows = csv_files.read_with_schema(
        spark, str(tmp_path), "n int, text string", "\t", header=False
    ).collect()
    assert list(map(tuple, rows)) == [(1, "x, y", None), (None, "z", "bad\tz")]


def test_failed_write_preserves_last_committed_version(spark, workspace):
    workspace.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        workspace.write(
            "numbers",
            spark.range(0, 100, 1, 4).filter(
                "id < 99 OR raise_error('stopped') IS NULL"
            ),
        )
    assert workspace.cached("numbers", lambda: pytest.fail("built again")).count() == 3
    assert workspace.cached("numbers", lambda: spark.range(5), rerun=True).count() == 5
    assert workspace.write(
        "none", spark.range(0).withColumn("part", F.lit("a")), ["part"]
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        workspace.read("missing")


def runs(spark, *entries):
    """Build a DataFrame with one row per fold from (model name, run number, fold count, error) tuples."""
    records = [
        (model, run, fold, error)
        for model, run, n_folds, error in entries
        for fold in range(n_folds)
    ]
    return spark.createDataFrame(
        records, "model_name string, run_no int, fold int, error double"
    ).coalesce(1)


def kept(store):
    return {row.model_name: (row.run_no, row.n) for row in store.summary().collect()}


def test_store_retains_best_run_per_model(spark, workspace):
    store = ExperimentStore(workspace)
    score = F.avg("error")
    assert kept(store) == {}
    store.offer(
        runs(
            spark,
            ("a", 1, 2, 0.5),
            ("a", 2, 2, 0.6),
            ("b/c", 1, 2, 0.5),
            ("d", 1, 2, 0.5),
        ),
        score,
    )
    store.offer(
        runs(spark, ("a", 2, 2, 0.1), ("b/c", 2, 3, 0.9), ("d", 2, 2, 0.5)), score
    )
    assert kept(store) == {"a": (1, 2), "b/c": (2, 3), "d": (2, 2)}
    assert len(list(Path(workspace.root.path).glob("runs-*/predictions/slot=*"))) == 3

    reopened = ExperimentStore(workspace)
    reopened.offer(runs(spark, ("a", 2, 2, 0.1)), score, rerun=True)
    reopened.delete("d")
    assert reopened.models() == ["a", "b/c"]
    assert {row.error for row in reopened.predictions("a").collect()} == {0.1}


def test_failed_offer_leaves_store_unchanged(spark, workspace):
    store = ExperimentStore(workspace, greater_is_better=True)
    score = F.avg("error")
    store.offer(runs(spark, ("a", 1, 2, 0.5)), score)
    with pytest.raises(PySparkException):
        store.offer(
            runs(spark, ("a", 2, 2, 0.9)).withColumn(
                "extra", F.raise_error("stopped").cast("int")
            ),
            score,
        )
    assert kept(store) == {"a": (1, 2)}
    store.offer(runs(spark, ("a", 2, 2, 0.9)), score)
    assert kept(store) == {"a": (2, 2)}


def test_reopened_store_deletes_obsolete_runs_from_current_app_and_lists_others(
    spark, workspace, monkeypatch
):
    def offer_run(run_no):
        ExperimentStore(workspace).offer(
            runs(spark, ("a", run_no, 2, 1 / run_no)), F.avg("error")
        )
        return len(list(Path(workspace.root.path).glob("runs-*/*/slot=*"))), len(
            ExperimentStore(workspace).obsolete()
        )

    assert [offer_run(1), offer_run(2)] == [(2, 0), (2, 0)]
    monkeypatch.setattr(experiments, "_WRITTEN", {})
    assert offer_run(3) == (4, 2)


def test_line_numbers_are_stable_when_parallelism_changes(spark, tmp_path):
    for file_no in range(8):
        (tmp_path / f"{file_no}.csv").write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 102))
        )
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "2"}):
        lines = csv_files.read_lines(spark, str(tmp_path))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "8"}):
        assert lines.filter("line_no = line_text").count() == 808


def test_parquet_conversion_reruns_when_schema_changes(spark, make, workspace):
    lines = make(
        "file_name string, line_no bigint, line_text string",
        ["a.csv"] * 2,
        [1, 2],
        ["id,v", "1,300"],
    )
    schemas = [
        StructType.fromDDL(f"id int, v {data_type}") for data_type in ("tinyint", "int")
    ]
    assert [
        csv_files.convert_to_parquet(lines, schema, workspace).count()
        for schema in schemas
    ] == [0, 1]


def test_catalog_classifies_columns_reuses_headers_and_infers_dates(
    spark, tmp_path, workspace
):
    files = {
        "train_1.csv": "day,almost,n,zip,tag,note,void\n2024-02-29,2023-02-29,1e3,01,a,p,\n,2023-01-01,-2,02,a,q,\n",
        "train_2.csv": "2024-03-01,,,03,b,r,\nshort\n",
        "variables_1.tsv": "name\trole\tdescription\nday\tx\twhen\nday\tx\ta date\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    paths = [str(tmp_path / name) for name in files]
    options = {"category_limit": 2, "text_columns": ["zip"]}
    catalog = catalog_folder(
        spark, paths, workspace.root.path, headerless=["train_2.csv"], **options
    )
    assert {row.variable_name: row[2:] for row in catalog.collect()} == {
        "day": ("a date", "date", 1, 2, 2),
        "almost": (None, "category", 1, 2, 2),
        "n": (None, "number", 1, 2, 2),
        "zip": (None, "text", 0, 3, 3),
        "tag": (None, "category", 0, 3, 2),
        "note": (None, "text", 0, 3, 3),
        "void": (None, "empty", 3, 0, 0),
    }
    schema = StructType.fromJson(workspace.read_facts("schema"))
    first_row = (
        csv_files.read_typed(csv_files.read_lines(spark, paths[:1]), schema)
        .orderBy("line_no")
        .first()
    )
    assert (first_row.day.isoformat(), first_row.n, first_row.zip) == (
        "2024-02-29",
        1000.0,
        "01",
    )
