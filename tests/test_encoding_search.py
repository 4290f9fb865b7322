import numpy as np
import pandas as pd
import pytest
from foldspar.operators.matrices import pivot_to_vectors
from tests.support import settings


def test_pivot_returns_complete_vectors_when_cells_span_batches(spark):
    df = (
        spark.range(200)
        .where("id % 7 > 0")
        .selectExpr("nullif(id DIV 10, 3) AS k", "int(id % 10)", "double(id)")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = pivot_to_vectors(df, 10).collect()
    expected = {
        None if k == 3 else k: [
            n if n % 7 else None for n in range(10 * k, 10 * k + 10)
        ]
        for k in range(20)
    }
    assert len(actual) == 20 and dict(actual) == expected


LIMITS = {
    "in arrays": {},
    "some values hot": {"MAX_ARRAY_CELLS": 10, "MAX_UNSPLIT_ROWS": 18},
    "all values hot, in several words": {
        "MAX_ARRAY_CELLS": 0,
        "MAX_UNSPLIT_ROWS": 2,
        "_WORD_VALUES": 16,
    },
}
