import numpy as np
from pyspark import RDD
from pytest import approx

from foldspar.operators.matrices import Blocks


def test_repeated_large_sums_are_merged_before_collecting_to_driver(spark, monkeypatch):
    collected = []
    original_collect = RDD.collect
    values = np.random.default_rng(0).random(300_000)
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    with Blocks(
        spark.range(0, 60, 1, 6), lambda batch: {"ids": batch["id"].to_numpy()}
    ) as blocks:
        totals = [
            blocks.sum(lambda block: {0: values * len(block["ids"])})[0]
            for _ in range(2)
        ]
    assert (
        len(collected[-1]) == 1
        and np.array_equal(*totals)
        and totals[1].sum() == approx(60 * values.sum())
    )
