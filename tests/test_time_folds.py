import numpy as np
from pytest import approx

from foldspar.models.hooks import only_earlier_folds
from foldspar.models.inputs import Inputs
from foldspar.models.learners import LeastSquares
from foldspar.models.validation import FINAL, Model
from foldspar.operators.splits import with_time_folds
from tests.support import collect_column


def test_time_folds_split_distinct_times_evenly_and_keep_ties_together(
    make, as_if_large
):
    df = make("day int", [90, 1, 2, 2, 2, 3, 4, 10, 11, 11, 50, None])
    assert collect_column(with_time_folds(df, "day", 2), "fold") == [
        1,
        *[None] * 6,
        0,
        0,
        0,
        1,
        None,
    ]
    assert collect_column(with_time_folds(df, "day", 8), "fold") == [None] * 12


def test_each_split_trains_only_on_earlier_rows(make):
    y = np.random.default_rng(0).normal(size=40).cumsum()
    df = with_time_folds(make("y double", y), "id", 3)
    model = Model(LeastSquares(inputs=Inputs(["id"], standardise=False), label="y"))
    predictor, _ = model.fit_splits(df, [0, 1, 2, FINAL], [only_earlier_folds])
    for split, train_size in {0: 10, 1: 20, 2: 30, FINAL: 40}.items():
        assert predictor.learned["models"][split][0] == approx(
            np.polyfit(range(train_size), y[:train_size], 1)[::-1]
        )
