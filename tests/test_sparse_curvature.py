import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from foldspar.models.inputs import Design, Inputs
from foldspar.models.softmax import Curvature


@pytest.mark.parametrize("numeric", [["x"], []])
def test_sparse_indicator_curvature_matches_dense_matrix(numeric):
    rng = np.random.default_rng(0)
    indices = np.arange(0, 300, 2)
    design = Design(
        Inputs(numeric, ["g", "h"]),
        [0.5],
        [2.0],
        {"g": ["a", None, "b"], "h": ["p", "q"]},
        [],
    )
    categoricals = {
        "g": rng.choice(["a", "b", "unseen", None], 300),
        "h": rng.choice([*"pq", None], 300),
    }
    batch = pa.record_batch(
        {
            "x": pa.array(rng.normal(size=300), mask=rng.random(300) < 0.1),
            **categoricals,
        }
    )
    labels = rng.integers(3, size=150)
    coefficients = rng.normal(size=(2, 1 + len(design.features())))
    encoded = {
        name: batch[name].dictionary_encode(null_encoding="encode")
        for name in categoricals
    }
    actual = Curvature.of(
        design.numbers(batch, indices),
        labels,
        coefficients,
        design.indicators(encoded, indices),
    )
    expected = Curvature.of(design.matrix(batch.take(indices)), labels, coefficients)
    assert all(
        vars(actual)[name] == approx(value) for name, value in vars(expected).items()
    )
