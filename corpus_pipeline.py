"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py <tables> <output>``.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns, including extra ones. Null text is treated as empty, a null source is treated as a
separate source, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldspar.llm.exact_dedup import drop_exact_duplicates
from foldspar.llm.jobs import SEQUENCE_CONFLICTS, SEQUENCE_WORDS, plan_source_mix
from foldspar.llm.minhash import Similarity
from foldspar.llm.near_dedup import drop_near_duplicates
from foldspar.llm.packing import pack_texts
from foldspar.llm.quality import drop_low_quality
from foldspar.operators.materialize import pin, spread, temporary_pins
from foldspar.session import build_session
from foldspar.sources.tables import read_table
from foldspar.sources.workspace import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per text, ignoring whitespace. Prefer the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs, Similarity(percent=80, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. An upsampled document yields one row per copy."""
    return plan_source_mix(docs).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences without dropping words. No sequence contains two copies of a text."""
    return pack_texts(docs, SEQUENCE_WORDS, SEQUENCE_CONFLICTS)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def _fingerprint(table: DataFrame) -> int | None:
    """Return a hash that changes when any of the table's files is added, removed or rewritten."""
    file_hash_sql = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    file_hashes = (
        table.select(table.metadataColumn("_metadata").alias("_metadata"))
        .selectExpr(file_hash_sql)
        .distinct()
    )
    return file_hashes.selectExpr("bit_xor(stamp)").first()[0]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, persisting each result and then releasing its intermediate tables.

    Rerunning with the same ``out_dir`` resumes the pipeline. A stored result is reused only if its input is unchanged.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    lineage = _fingerprint(docs) if out_dir else None
    if (repartitioned := spread(docs)) is not docs:
        docs = pin(repartitioned)
    for name, stage in STAGES:
        with temporary_pins():
            docs = workspace.cached(
                name, partial(stage, spark, docs, sf_dir), recipe=lineage
            )
        lineage = [lineage, workspace.require(name).folder.name]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for the result of each stage; give it again to resume"
    )
    request = parser.parse_args()
    run(build_session(), request.tables, request.output)
