from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foldspar.operators import target_encoding
from foldspar.operators.target_encoding import (
    MomentSmoothed,
    Smoothed,
    TargetEncoder,
    LowVarianceMean,
    VarianceRatio,
)
from tests.support import assert_same_values, collect_column


@pytest.fixture(scope="module")
def data():
    """Build data whose composite keys would collide if their columns were concatenated or nulls were skipped."""
    rng, n = np.random.default_rng(5), 240
    a, b = (
        rng.choice(np.array(["x", "xx", "", None]), n, p=[0.6, 0.2, 0.1, 0.1])
        for _ in range(2)
    )
    columns = {
        "a": a,
        "b": b,
        "c": rng.integers(0, 150, n),
        "y": rng.normal(50, 9, n),
        "fold": np.arange(n) % 3,
    }
    return pd.DataFrame(columns).rename_axis("id")


@pytest.fixture
def rows(spark, data):
    return spark.createDataFrame(data.reset_index())


def refit_per_row(data, keys, formula, extra_excluded_fold=None):
    group_ids = data.groupby(list(keys), dropna=False).ngroup()
    train_masks = {
        fold: ~data.fold.isin([fold, extra_excluded_fold]) for fold in range(3)
    }
    return [
        formula(
            data.y[train_masks[fold] & (group_ids == group_id)],
            data.y[train_masks[fold]],
        )
        for fold, group_id in zip(data.fold, group_ids, strict=True)
    ]


def smoothed(own, everyone, strength=4.0):
    return (own.sum() + strength * everyone.mean()) / (len(own) + strength)


def variance_ratio(own, everyone):
    weight = (
        len(own)
        * everyone.var(ddof=0)
        / (len(own) * everyone.var(ddof=0) + own.var(ddof=0))
    )
    return (
        weight * own.mean() + (1 - weight) * everyone.mean()
        if len(own)
        else everyone.mean()
    )


def trusted(own, _everyone):
    return own.mean() if len(own) >= 2 and own.std() <= 5 else np.nan


@pytest.mark.parametrize(
    ("rule", "formula", "keys"),
    [
        (Smoothed(4.0), smoothed, "ab"),
        (VarianceRatio(), variance_ratio, "ab"),
        (LowVarianceMean(2, 5.0), trusted, "c"),
    ],
)
def test_encodings_match_per_row_refit(rows, data, rule, formula, keys, as_if_large):
    encoded_df = (
        TargetEncoder({"e": list(keys)}, "y", rule, folds=3).fit(rows).transform(rows)
    )
    assert_same_values(encoded_df, e=refit_per_row(data, keys, formula))


def test_nested_encodings_exclude_second_fold(rows, data):
    encoded_df = (
        TargetEncoder({"e": ["a"]}, "y", Smoothed(4.0), folds=3, nested=True)
        .fit(rows)
        .transform(rows)
    )
    expected = [
        refit_per_row(data, "a", smoothed, excluded_fold)
        for excluded_fold in (0, 1, 2, None)
    ]
    assert np.transpose(collect_column(encoded_df, "e")) == approx(np.array(expected))


def test_moment_smoothing_strength_matches_hand_computed_value_and_is_infinite_for_equal_means(
    make,
):
    # Key a has a within-group variance of 2 and a between-group variance of (36 - 2) / 2.
    df = make(
        "a string, b string, y double", [*"ppqq"], [*"pqqp"], [0.0, 2.0, 6.0, 8.0]
    )
    encoded_df = (
        TargetEncoder({"by_a": ["a"], "by_b": ["b"]}, "y", MomentSmoothed())
        .fit(df)
        .transform(df)
    )
    assert_same_values(
        encoded_df, by_a=4 + np.repeat([-3, 3], 2) * 2 / (2 + 2 / 17), by_b=[4] * 4
    )


def test_nested_smoothing_strength_uses_only_remaining_folds(rows):
    encoder = TargetEncoder({"e": ["a"]}, "y + 9 * length(a)", MomentSmoothed())
    nested_df = (
        replace(encoder, folds=3, nested=True)
        .fit(rows)
        .transform(rows.where("fold = 0"))
    )
    expected_df = encoder.fit(rows.where("fold = 2")).transform(rows.where("fold = 0"))
    assert [encodings[1] for encodings in collect_column(nested_df, "e")] == approx(
        collect_column(expected_df, "e")
    )


def test_no_target_leakage_within_fold(rows):
    def encode_first_fold(labelled_df):
        fitted = TargetEncoder({"e": ["a"]}, "y", folds=3).fit(labelled_df)
        return collect_column(fitted.transform(labelled_df.where("fold = 0")), "e")

    assert encode_first_fold(
        rows.withColumn("y", F.expr("if(fold = 0, 1e9, y)"))
    ) == approx(encode_first_fold(rows), rel=1e-12)


def test_new_rows_use_all_labels_and_unseen_keys_use_global_mean(rows, data, make):
    fitted = TargetEncoder({"e": ["a"]}, "y", Smoothed(0.0), folds=3).fit(rows)
    assert_same_values(
        fitted.transform(make("a string", ["x", "new"])),
        e=[data.y[data.a == "x"].mean(), data.y.mean()],
    )


@pytest.mark.parametrize("rule", [Smoothed(4.0), VarianceRatio()])
def test_high_cardinality_key_stores_sums_without_changing_nested_encodings(
    rows, monkeypatch, rule
):
    encoder = TargetEncoder(
        {"few": ["a"], "many": ["b", "c"]}, "y", rule, folds=3, nested=True
    )
    rows = rows.coalesce(1).withColumn("fold", F.expr("if(id % 10 = 0, null, fold)"))
    expected = (
        encoder.fit(rows.where("id < 200")).transform(rows).orderBy("id").collect()
    )
    monkeypatch.setattr(target_encoding, "MAX_TABULATED_VALUES", 10)
    fitted = encoder.fit(rows.where("id < 200"))
    assert [fitted.state[name].columns[-1] for name in encoder.keys] == [
        "_encodings_few",
        "_sums_many",
    ]
    assert fitted.transform(rows).orderBy("id").collect() == expected
