"""Ordered categorical columns, such as weekdays or grades.

Values are stored as plain strings for compatibility with any reader. The ordered categories are stored in the column
metadata, which Spark preserves through filters, joins and renames, and writes to the footer of every Parquet file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import constant, quoted
from foldspar.operators.reshape import melt
from foldspar.operators.stages import Stage, State

_ORDER_METADATA_KEY = "ordered_categories"


@dataclass(frozen=True)
class OrderCategories(Stage):
    """Declare each column's categories in ascending order. Values without an exact string match become null."""

    orders: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        for name, categories in self.orders.items():
            if len(set(categories)) < len(categories) or not all(
                isinstance(value, str) for value in categories
            ):
                raise ValueError(f"the order of {name} must list different texts")

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        for name, categories in self.orders.items():
            value = F.col(quoted(name)).cast("string")
            df = df.withColumn(
                name, F.when(value.isin(*categories), value)
            ).withMetadata(name, {_ORDER_METADATA_KEY: list(categories)})
        return df

    def lineage(self) -> dict[str, list[str]]:
        return {name: [name] for name in self.orders}


def declared_orders(df: DataFrame) -> dict[str, list[str]]:
    """Return the categories of each ordered column, keyed by column name."""
    return {
        field.name: field.metadata[_ORDER_METADATA_KEY]
        for field in df.schema
        if _ORDER_METADATA_KEY in field.metadata
    }


def category_code(df: DataFrame, name: str) -> Column:
    """Return each value's zero-based ordinal code. Use it instead of the string to sort, compare or train."""
    categories = declared_orders(df).get(name)
    if categories is None:
        raise ValueError(f"{name} has no declared order")
    return (
        F.nullif(
            F.array_position(
                constant(categories, "array<string>"), F.col(quoted(name))
            ),
            F.lit(0),
        ).cast("int")
        - 1
    )


def profile_ordered(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute null and distinct counts, the min and max category, and the mean code per group and ordered column.

    Rows are counted by code before the shuffle, so a group of any size reduces to at most one row per category.
    """
    orders = {
        name: categories
        for name, categories in declared_orders(df).items()
        if name not in by
    }
    if not orders:
        raise ValueError("the table has no column with a declared order")
    long_df = melt(
        df, {name: category_code(df, name) for name in orders}, by, value="_code"
    )
    counts_df = long_df.groupBy(*by, "column_name", "_code").agg(
        F.count("*").alias("_n"), F.count("_code").alias("_known")
    )
    categories = constant(orders, "map<string, array<string>>")[F.col("column_name")]
    return counts_df.groupBy(*by, "column_name").agg(
        F.expr("sum(_n - _known) AS nulls"),
        F.sum("_known").alias("non_nulls"),
        F.count("_code").alias("n_distinct"),
        F.get(categories, F.min("_code")).alias("min_value"),
        F.get(categories, F.max("_code")).alias("max_value"),
        F.expr("try_divide(sum(_known * _code), sum(_known)) AS mean_code"),
    )
