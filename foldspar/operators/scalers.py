"""Linear feature scaling using fitted statistics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import quoted
from foldspar.functions.statistics import population_std
from foldspar.operators.joins import lookup
from foldspar.operators.ranks import distribution, quantile
from foldspar.operators.reshape import melt
from foldspar.operators.stages import ColumnStage, State


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    agg_expr: Column,
    output_col: str,
    ordered: bool = False,
) -> DataFrame:
    """Return one row per group, with a struct ``output_col`` holding the result of ``agg_expr`` for each column.

    ``agg_expr`` must aggregate the ``value`` column. If ``ordered``, it runs over each column's distribution
    and can therefore be a quantile. Columns are unpivoted first, because Spark runs one narrow aggregation
    much faster than a wide one with hundreds of expressions.
    """
    long_df = melt(df, columns, keep=by, cast="double")
    keys = [*by, "column_name"]
    stats = (
        (distribution(long_df, "value", keys) if ordered else long_df)
        .groupBy(*keys)
        .agg(agg_expr.alias("value"))
    )
    map_df = stats.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(column_name, value))) AS _entries")
    )
    return map_df.select(
        *by,
        F.struct(*[F.col("_entries")[name].alias(name) for name in columns]).alias(
            output_col
        ),
    )


def _scale_params(centre: Column, spread: Column) -> Column:
    return F.struct(centre.alias("centre"), spread.alias("spread"))


_METHODS: dict[str, Callable[[str], Column]] = {
    "standard": lambda name: _scale_params(F.avg(name), population_std(name)),
    "minmax": lambda name: _scale_params(F.min(name), F.max(name) - F.min(name)),
    "robust": lambda name: _scale_params(
        quantile(name, 0.5), quantile(name, 0.75) - quantile(name, 0.25)
    ),
}


@dataclass(frozen=True)
class Scale(ColumnStage):
    """Scale columns as ``(value - centre) / spread``. Values outside the fitted range are not clipped.

    ``standard`` uses the mean and population standard deviation, ``minmax`` the minimum and range, and
    ``robust`` the exact median and interquartile range. A spread of zero is replaced with ``zero_spread``;
    set it to None to return null for constant columns.
    """

    method: str = "standard"
    zero_spread: float | None = 1.0

    def learn(self, df: DataFrame, by: list[str]) -> State:
        agg_expr = _METHODS[self.method]("value")
        return {
            "scales": column_statistics(
                df, self.inputs, by, agg_expr, "_scale", ordered=self.method == "robust"
            )
        }

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        def scale_column(name: str) -> Column:
            params = f"_scale.{quoted(name)}"
            fallback = "null" if self.zero_spread is None else self.zero_spread
            return F.expr(
                f"({quoted(name)} - {params}.centre) / if({params}.spread = 0, {fallback}, {params}.spread)"
            )

        joined_df = lookup(df, state["scales"], by)
        return joined_df.withColumns(
            {out: scale_column(name) for out, name in self.outputs.items()}
        ).drop("_scale")
