from pytest import approx

from foldspar.operators import moments
from foldspar.operators.materialize import pin


def test_wide_tables_are_joined_per_group_and_shuffles_are_cleaned_up(
    spark, monkeypatch
):
    monkeypatch.setattr(moments, "_NUMBERS_PER_TASK", 100)
    df = pin(
        spark.range(300).selectExpr(
            "id", "int(id % 3) AS fold", "sin(id) AS a", "cos(id) AS b"
        )
    )
    shuffles = (
        spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    )
    initial_shuffle_count = shuffles.size()
    actual = moments.aligned_moments(
        [df.drop("b"), df.drop("a").filter("id > 10")], "id", "fold"
    )
    # The small shuffle used to count the groups may remain.
    assert shuffles.size() <= initial_shuffle_count + 1
    expected = moments.moments_by(df.filter("id > 10"), ["a", "b"], "fold")
    assert {fold: stats.n for fold, stats in actual.items()} == {
        fold: stats.n for fold, stats in expected.items()
    }
    assert all(
        actual[fold].scatter == approx(stats.scatter)
        for fold, stats in expected.items()
    )
