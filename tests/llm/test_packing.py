from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldspar.llm.packing import Conflicts, best_fit, pack_documents, pack_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_pandas

CHUNK_STRATEGY = st.tuples(
    st.integers(1, 10),
    st.sampled_from(["a", "b", "c", "d", None]),
    st.sampled_from([1, 2, 3, None]),
)


@given(st.lists(CHUNK_STRATEGY, max_size=40))
def test_best_fit_assigns_each_chunk_to_fullest_valid_bin(chunks):
    def is_valid_bin(contents: list[tuple]) -> bool:
        lengths, sources, clusters = zip(*contents)
        non_null_clusters = [cluster for cluster in clusters if cluster is not None]
        has_source_conflict = {"a", "b"} <= set(sources) or sources.count("c") > 1
        return (
            sum(lengths) <= 10
            and len(set(sources)) <= 2
            and len(set(non_null_clusters)) == len(non_null_clusters)
            and not has_source_conflict
        )

    bins = defaultdict(list)
    for chunk, placement in zip(
        chunks,
        best_fit(chunks, 10, Conflicts(2, [("a", "b"), ("c", "c")])),
        strict=True,
    ):
        candidates = [
            (bin_id, sum(item[0] for item in contents))
            for bin_id, contents in bins.items()
            if is_valid_bin([*contents, chunk])
        ]
        assert placement == max(
            candidates, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        bins[placement[0]].append(chunk)


def test_pack_documents_is_lossless_dense_conflict_free_and_partition_independent(
    spark, as_if_large
):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "string(least(id % 9, 5)) AS source", "1 + id * 37 % 130 AS n"
    )
    settings = {"size": F.col("n"), "cluster": F.col("doc_id") % 50, "lot_pieces": 1000}
    placements, repartitioned_placements = (
        to_pandas(
            pack_documents(df, 100, Conflicts(2), **settings), "sequence_id", "offset"
        )
        for df in (
            docs.withColumn("text", F.lit("")),
            docs.repartition(5).withColumn("text", F.lit("")),
        )
    )
    assert placements.equals(repartitioned_placements)
    assert placements.groupby("doc_id").length.sum().tolist() == [
        1 + n * 37 % 130 for n in range(9000)
    ]
    sequences = placements.groupby("sequence_id")
    assert (
        sequences.length.cumsum() - placements.length
    ).tolist() == placements.index.get_level_values("offset").tolist()
    assert sequences.length.sum().max() == 100 and sequences.length.sum().mean() > 98
    assert sequences.source.nunique().max() == 2 and sequences.cluster.nunique().equals(
        sequences.size()
    )


def test_duplicate_rows_are_spread_across_batches_and_never_share_a_sequence(spark):
    docs = spark.range(10_000).selectExpr(
        "7L AS doc_id", "'a b' AS text", "'web' AS source"
    )
    placements = to_pandas(pack_documents(docs, 100, lot_pieces=500), "copy")
    sequences = to_pandas(
        pack_texts(docs.union(spark.sql("SELECT 8L, 'c', 'web'")), 100, lot_pieces=500)
    )
    assert placements.index.tolist() == list(range(10_000))
    assert sequences.texts.map(tuple).value_counts().to_dict() == {
        ("a b",): 9999,
        ("a b", "c"): 1,
    }
    for packed in (placements, sequences):
        assert (
            packed.sequence_id.is_unique
            and (packed.sequence_id // (1 << 24)).value_counts().max() < 700
        )


def test_pack_texts_shuffles_once_and_is_dense_conflict_free_and_partition_independent(
    spark,
):
    docs = documents(
        spark,
        [prose(seed % 700, 1 + seed % 700 % 90) for seed in range(2100)],
        list("abcde"),
    )
    packed, packed_after_repartition = (
        pack_texts(df, 64, Conflicts(2), lot_pieces=1000)
        for df in (docs, docs.repartition(5))
    )
    assert packed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    rows = sorted(packed.collect())
    assert rows == sorted(packed_after_repartition.collect()) and sum(
        row.n_words for row in rows
    ) > 0.95 * 64 * len(rows)
    assert all(
        len(set(row.sources)) <= 2
        and len({doc_id % 700 for doc_id in row.doc_ids}) == len(row.texts)
        for row in rows
    )


def test_packing_round_trips_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n " + prose(0, 40_000).replace(" the ", "\n\nthe\t") + " ",
        "one",
        "keyless",
    ]
    ids = [*range(len(texts) - 2), 3, None]
    docs = with_conflicting_columns(documents(spark, texts, [None], ids))
    placements = pack_documents(docs, 64)
    assert sorted(
        row.doc_id
        for row in placements.where("sequence_id IS NULL AND length = 0").collect()
    ) == [0, 1, 2]
    chunks_by_doc = defaultdict(list)
    for row in pack_texts(docs, 64).collect():
        assert (
            row.n_words <= 64
            and [len(split_words(text)) for text in row.texts] == row.lengths
        )
        for doc_id, start, text in zip(row.doc_ids, row.starts, row.texts, strict=True):
            chunks_by_doc[doc_id].append((start, text))
    expected = {
        doc_id: text for doc_id, text in zip(ids, texts) if split_words(text)
    } | {3: "oneone"}
    assert {
        doc_id: "".join(text for _, text in sorted(chunks))
        for doc_id, chunks in chunks_by_doc.items()
    } == expected
