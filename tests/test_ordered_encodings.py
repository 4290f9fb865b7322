from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foldspar.operators import ordering
from foldspar.operators.ordered_categories import (
    OrderCategories,
    category_code,
    declared_orders,
    profile_ordered,
)
from foldspar.operators.ordered_statistics import OrderedTargetEncoder
from tests.support import collect_column, to_pandas

ENCODER = OrderedTargetEncoder(["g"], "y", orders=2, strength=3.0)


@pytest.fixture(scope="module")
def data() -> pd.DataFrame:
    rng = np.random.default_rng(6)
    keys = np.where(
        np.arange(900) % 3, rng.choice([*map(str, range(150)), None], 900), "hot"
    )
    return pd.DataFrame({"id": range(900), "g": keys, "y": rng.normal(5, 2, 900)})


def test_ordered_statistics_match_sequential_loop_and_split_hot_key(
    spark, make, data, as_if_large, monkeypatch
):
    pinned_dfs, original_pin = [], ordering.pin
    monkeypatch.setattr(
        ordering,
        "pin",
        lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1],
    )
    train_df = spark.createDataFrame(data)
    test_df = make("g string", ["hot", "new"]).withColumn("id", F.col("id") + 1000)
    fitted = ENCODER.fit(train_df)
    assert (
        to_pandas(pinned_dfs[0].where("g = 'hot'"))
        .groupby("order_no")["_slab"]
        .nunique()
        .min()
        > 1
    )

    actual = to_pandas(ENCODER.explain(fitted.state, test_df), "order_no", "id")
    wide = to_pandas(
        fitted.transform(train_df.unionByName(test_df, allowMissingColumns=True)), "id"
    )
    for order_no in (1, 2):
        ordered = actual.loc[order_no].sort_values("place")
        seen = defaultdict(list)
        expected = []
        for row in data.loc[ordered.index].itertuples():
            expected.append(
                (
                    len(seen[row.g]),
                    (sum(seen[row.g]) + 3 * data.y.mean()) / (len(seen[row.g]) + 3),
                )
            )
            seen[row.g].append(row.y)
        assert ordered.place.tolist() == list(range(1, 901))
        assert ordered[["earlier", "encoding"]].to_numpy() == approx(np.array(expected))
        assert wide[f"encoding_{order_no}"].to_dict() == approx(
            {**ordered.encoding, **actual.loc[0].encoding}
        )
    assert actual.loc[0].earlier.tolist() == [300, 0] and actual.encoding[
        0, 1001
    ] == approx(data.y.mean())
    assert (
        np.abs(
            np.corrcoef([data.id, actual.place[1], actual.place[2]]) - np.eye(3)
        ).max()
        < 0.1
    )


def test_permutations_are_independent_of_labels_and_partitioning(spark, data):
    def get_positions(df):
        return to_pandas(
            ENCODER.explain(ENCODER.fit(df).state, df.limit(0)), "order_no", "id"
        ).place

    assert get_positions(spark.createDataFrame(data)).equals(
        get_positions(spark.createDataFrame(data[::-1].assign(y=1.0)))
    )


def test_category_order_survives_parquet_round_trip_and_column_rename(
    spark, make, tmp_path
):
    grades = make(
        "g string, grade string", [*"aaabb"], ["high", "low", "high", "LOW", None]
    )
    order = ["low", "middle", "high"]
    OrderCategories({"grade": order}).fit(grades).transform(grades).write.parquet(
        str(tmp_path / "grades")
    )
    reloaded = (
        spark.read.parquet(str(tmp_path / "grades"))
        .where("id >= 0")
        .withColumnRenamed("grade", "level")
    )
    assert declared_orders(reloaded) == {"level": order}
    assert collect_column(
        reloaded.withColumn("code", category_code(reloaded, "level")), "code"
    ) == [2, 0, 2, None, None]
    profile = sorted(map(tuple, profile_ordered(reloaded, ["g"]).collect()))
    assert profile == [
        ("a", "level", 0, 3, 2, "low", "high", 4 / 3),
        ("b", "level", 2, 0, 0, None, None, None),
    ]


def test_rejects_duplicate_categories_and_undeclared_order(make):
    with pytest.raises(ValueError, match="different texts"):
        OrderCategories({"grade": ["low", "low"]})
    with pytest.raises(ValueError, match="no declared order"):
        category_code(make("grade string", ["low"]), "grade")


def test_random_sort_keys_are_not_materialized(spark, data, monkeypatch):
    pinned_columns, original_pin = [], ordering.pin
    monkeypatch.setattr(
        ordering,
        "pin",
        lambda df: pinned_columns.extend(df.columns) or original_pin(df),
    )
    train_df = spark.createDataFrame(data)
    ENCODER.explain(ENCODER.fit(train_df).state, train_df.limit(0))
    assert set(pinned_columns) == {
        "g",
        "id",
        "_y",
        "order_no",
        "_slab",
        "_all",
        "_earlier",
        "_total",
        "place",
    }
