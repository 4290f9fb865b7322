import random

import numpy as np
import pytest

from foldspar.llm import near_dedup
from foldspar.llm.components import connected_components, merge_components
from foldspar.llm.minhash import Similarity
from foldspar.llm.near_dedup import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from foldspar.operators.materialize import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    prose,
    shingles_of,
    with_conflicting_columns,
)
from tests.support import collect_column

STRICT_SIMILARITY = Similarity(percent=85)


def test_minhash_values_match_independently_with_jaccard_probability():
    matches = []
    for seed in range(400):
        words = prose(seed, 104).split()
        shingle_hashes = [
            STRICT_SIMILARITY.shingle_hashes(" ".join(part).encode())
            for part in (words[:94], words[10:])
        ]
        matches.append(
            STRICT_SIMILARITY.signature(shingle_hashes[0])
            == STRICT_SIMILARITY.signature(shingle_hashes[1])
        )
    matches = np.array(matches)
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.mean(axis=1).var() < 1.2 * 0.8 * 0.2 / matches.shape[1]
    assert matches.reshape(-1, STRICT_SIMILARITY.band_rows).all(
        axis=1
    ).mean() == pytest.approx(0.8**6, abs=0.015)


def test_lower_threshold_uses_more_lsh_bands():
    assert [Similarity(percent).bands for percent in (100, 85, 80)] == [1, 32, 50]


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 999], 200
    )


def test_components_handle_high_degree_nodes_and_merge_on_new_edges(spark):
    edges = spark.range(1000).selectExpr(
        "id", "CASE WHEN id < 300 THEN 299 WHEN id < 600 THEN 450 ELSE 600 END"
    )
    components = connected_components(edges)
    assert dict(components.collect()) == {
        n: min(n // 300, 2) * 300 for n in range(1000) if n not in (0, 300, 600)
    }
    merged = merge_components(
        components, create_small_dataframe(spark, [(300, 600)], "a bigint, b bigint")
    )
    assert sorted(map(tuple, merged.collect())) == [
        (n, 300 * (n > 300)) for n in range(1, 1000) if n != 300
    ]


def test_ignores_hash_collisions_and_matches_reordered_shingle_sets(spark):
    class CollidingSimilarity(Similarity):
        def shingle_hashes(self, text: bytes) -> np.ndarray:
            return np.arange(6, dtype=np.uint64)

    texts = ["a b c d e f a b c d", "b c d e f a b c d e", "u v w x y z u v w x"]
    assert collect_column(
        find_near_duplicates(documents(spark, texts), CollidingSimilarity()),
        "component_id",
        "doc_id",
    ) == [0, 0, 2]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        " ".join(part) for part in (words, words[:89], other_words, other_words[:88])
    ]
    assert collect_column(
        find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY),
        "component_id",
        "doc_id",
    ) == [0, 0, 2, 3]


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(texts=4)], ids=["whole", "tiled"]
)
def test_components_match_brute_force(spark, block):
    base, chain = prose(0, 200), [prose(1, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [replace_random_words(base, 1 + seed % 6, seed) for seed in range(70)]
    derived_variants = [
        replace_random_words(text, 2, 1000 + seed)
        for seed, text in enumerate(variants[:30])
    ]
    boilerplate = [
        prose(2, 90) + " " + prose(100 + seed, 4 + seed) for seed in range(30)
    ]
    long_text = prose(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        *chain,
        *variants,
        *derived_variants,
        *boilerplate,
        long_text,
        replace_random_words(long_text, 300, 0),
    ]
    random.Random(0).shuffle(texts)
    actual = (
        find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY, block=block)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_components(texts, 85)
    assert [row.component_id for row in actual] == expected
    assert [row.n_shingles for row in actual] == [
        len(shingles_of(text)) for text in texts
    ]
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert all(row.component_size == expected.count(row.component_id) for row in actual)


def test_verification_scales_linearly_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    tile_sizes = []
    original_verify = near_dedup._verify

    def verify_spy(tiles, *args):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("pivot", "tile").count().collect()
        )
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    near_duplicates = [f"{prose(0, 100)} serial{i}" for i in range(2000)]
    shared_passage_texts = [
        prose(1, 100) + " " + prose(10 + i, 12) for i in range(2000)
    ]
    actual = find_near_duplicates(
        documents(spark, near_duplicates + shared_passage_texts),
        STRICT_SIMILARITY,
        block=BlockSize(texts=50),
    )
    assert collect_column(actual, "component_id", "doc_id") == [0] * 2000 + list(
        range(2000, 4000)
    )
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 4 * 4000


def test_dedup_keeps_one_unchanged_row_per_component_with_duplicate_and_null_ids(
    spark, as_if_large
):
    texts = [prose(0), prose(0), prose(1), prose(1) + " more", prose(2), prose(3), None]
    docs = with_conflicting_columns(
        documents(spark, texts, [None], ids=[1, 1, None, 2, None, 1, 3])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.count() == 5
    expected = {
        (1, texts[0]),
        (2, texts[3]),
        (None, texts[4]),
        (1, texts[5]),
        (3, None),
    }
    assert {row[:2] for row in deduplicated.collect()} == expected


def test_dedup_supports_32_bit_ids_without_broadcast_joins(spark, as_if_large):
    texts = [
        *map(prose, range(40)),
        *(prose(seed) + " more" for seed in range(40)),
        prose(0),
    ]
    docs = documents(spark, texts, ids=[*range(80), 0]).selectExpr(
        "int(doc_id) AS doc_id", "text"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(deduplicated.collect()) == list(enumerate(texts[:40]))
