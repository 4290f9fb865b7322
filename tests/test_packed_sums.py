import numpy as np
from pyspark import RDD

from foldspar.operators.matrices import sum_batches


def test_sparse_sums_are_compressed_before_collect(spark, monkeypatch):
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    total = sum_batches(
        spark.range(0, 60, 1, 3), lambda batch: {"gram": len(batch) * np.eye(385)}
    )["gram"]
    assert np.array_equal(total, 60 * np.eye(385))
    assert sum(len(payload) for (payload,) in collected[-1]) < total.nbytes / 50
