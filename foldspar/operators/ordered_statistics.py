"""Target encoding without folds, using only preceding labels in a random permutation (Prokhorenkova et al., 2018).

Each permutation is defined by a hash of the seed, permutation number and row ID, so it needs no extra shuffle and is
independent of labels and partitioning. Running sums are computed per range bucket, so hot keys are spread across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.operators.joins import lookup, lookup_all
from foldspar.operators.materialize import pin
from foldspar.operators.ordering import Ordering, exclusive_running_sum
from foldspar.operators.splits import DEFAULT_SEED
from foldspar.operators.stages import Stage, State


@dataclass(frozen=True)
class OrderedTargetEncoder(Stage):
    """Add ``<output>_<n>`` for each permutation: the smoothed mean of ``target`` over preceding rows with the same key.

    ``target`` is a SQL expression and ``row_id`` must be unique. Rows not seen with a label during fitting are ordered
    after all labelled rows. Null is a regular key value, and the global mean is a prior with weight ``strength``.
    """

    keys: Sequence[str]
    target: str
    row_id: str = "id"
    orders: int = 4
    strength: float = 1.0
    seed: int = DEFAULT_SEED
    output: str = "encoding"

    def __post_init__(self) -> None:
        if self.orders < 1 or self.strength <= 0:
            raise ValueError("orders and strength must be positive")

    def learn(self, df: DataFrame, by: list[str]) -> State:
        group_cols = [*by, *self.keys]
        labelled_df = df.select(
            *group_cols, self.row_id, F.expr(f"double({self.target}) AS _y")
        ).filter("_y IS NOT NULL")
        key_stats_df = pin(
            labelled_df.groupBy(*group_cols).agg(
                F.count("*").alias("_earlier"), F.sum("_y").alias("_total")
            )
        )
        prior_df = key_stats_df.groupBy(*by).agg(
            F.expr("try_divide(sum(_total), sum(_earlier)) AS _mean")
        )

        exploded_df = labelled_df.withColumn(
            "order_no", F.explode(F.sequence(F.lit(1), F.lit(self.orders)))
        )
        scans = {
            "_earlier": exclusive_running_sum(F.lit(1)),
            "_total": exclusive_running_sum("_y"),
        }
        sums_df = Ordering([self._draw(), self.row_id], [*group_cols, "order_no"]).scan(
            exploded_df, scans
        )
        return {
            "keys": key_stats_df,
            "overall": prior_df,
            "rows": sums_df.select(*by, self.row_id, "order_no", *scans),
        }

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        temp_cols = {name: f"_own{i}" for i, name in enumerate(self.lineage(), 1)}
        aggs = [
            F.expr(f"max(if(order_no = {i}, _own, null)) AS {col}")
            for i, col in enumerate(temp_cols.values(), 1)
        ]
        encoded_df = lookup(state["rows"], state["overall"], by).withColumn(
            "_own", self._encoding()
        )
        pivoted_df = encoded_df.groupBy(*by, self.row_id).agg(*aggs)
        lookups = [
            (pivoted_df, [*by, self.row_id]),
            (state["keys"], [*by, *self.keys]),
            (state["overall"], by),
        ]
        encodings = {
            name: F.coalesce(col, self._encoding()) for name, col in temp_cols.items()
        }
        return (
            lookup_all(df, lookups)
            .withColumns(encodings)
            .drop(*temp_cols.values(), "_earlier", "_total", "_mean")
        )

    def lineage(self) -> dict[str, list[str]]:
        return {
            f"{self.output}_{i}": list(self.keys) for i in range(1, self.orders + 1)
        }

    def explain(self, state: State, new_df: DataFrame) -> DataFrame:
        """Return each row's position (``place``), preceding key count (``earlier``) and ``encoding`` per ``order_no``.

        Requires an ungrouped fit. Each row of ``new_df`` appears once, with ``order_no`` 0 and a null ``place``.
        """
        numbered_df = Ordering([self._draw(), self.row_id], ["order_no"]).number(
            state["rows"], "place"
        )
        new_stats_df = lookup(
            new_df.select(self.row_id, *self.keys), state["keys"], self.keys
        ).withColumn("order_no", F.lit(0))
        combined_df = lookup(
            numbered_df.unionByName(new_stats_df, allowMissingColumns=True),
            state["overall"],
            [],
        )
        preceding_count = F.coalesce("_earlier", F.lit(0)).alias("earlier")
        return combined_df.select(
            self.row_id,
            "order_no",
            "place",
            preceding_count,
            self._encoding().alias("encoding"),
        )

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "order_no", self.row_id)

    def _encoding(self) -> Column:
        return F.expr(
            f"(coalesce(_total, 0) + {self.strength}D * _mean) / (coalesce(_earlier, 0) + {self.strength}D)"
        )
