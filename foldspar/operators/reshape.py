"""Wide-to-long reshaping, so a single narrow query plan can handle any number of columns or column pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    keep: Sequence[str | Column] = (),
    name: str = "column_name",
    value: str = "value",
    cast: str | None = None,
) -> DataFrame:
    """Unpivot columns or named expressions into rows. They must share a type unless ``cast`` is given."""
    named_exprs = (
        columns
        if isinstance(columns, Mapping)
        else {alias: F.col(alias) for alias in columns}
    )
    value_cols = [
        (expr.cast(cast) if cast else expr).alias(alias)
        for alias, expr in named_exprs.items()
    ]
    return df.unpivot(list(keep), value_cols, name, value)


def stack(
    df: DataFrame,
    records: Sequence[Sequence[str]],
    aliases: Sequence[str],
    index_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand each input row into one row per record of SQL expressions, with the record's index in ``index_col``."""
    stack_args = ", ".join(
        ", ".join([str(i), *record]) for i, record in enumerate(records)
    )
    return df.select(
        *keep,
        F.expr(
            f"stack({len(records)}, {stack_args}) AS ({index_col}, {', '.join(aliases)})"
        ),
    )
