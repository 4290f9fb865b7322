"""Event-time window aggregation over a stream of daily readings that may be late or duplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.sources.workspace import Workspace
from foldspar.streaming.upsert import UpsertTable, catch_up

_MAX_WINDOW_DAYS = 63


def maintain_day_windows(
    stream: DataFrame,
    series_cols: Sequence[str],
    day_col: str,
    window_days: int,
    measures: Mapping[str, Column],
    workspace: Workspace,
) -> DataFrame:
    """Maintain the distinct day count (``days``) and each measure's sum and count per series and tumbling window.

    A watermark would drop late rows, and deduplicating without one would require unbounded state.
    Instead, each stored window has a bitmask recording exactly which days it has counted. ``day_col``
    holds day numbers, and rows with the same series and day must be exact duplicates.
    """
    if window_days > _MAX_WINDOW_DAYS:
        raise ValueError(f"a window can have at most {_MAX_WINDOW_DAYS} days")
    keys = [*series_cols, "window_start"]
    offset = F.pmod(day_col, F.lit(window_days))
    state_cols = {
        "seen": F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), offset.cast("int")
        )
    }
    for name, measure in measures.items():
        state_cols |= {
            f"{name}_sum": measure.cast("double"),
            f"{name}_count": measure.isNotNull().cast("bigint"),
        }
    readings_df = stream.select(
        *series_cols,
        (F.col(day_col) - offset).alias("window_start"),
        *[c.alias(n) for n, c in state_cols.items()],
    )
    table = UpsertTable(workspace, "windows", keys, readings_df.schema)

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        deduped_df = pin(batch_df.dropDuplicates([*keys, "seen"]))
        state_df = table.read(deduped_df.select(*keys).distinct())
        joined_df = lookup(
            deduped_df,
            state_df.select(*keys, F.col("seen").alias("_counted")),
            keys,
            skewed=False,
        )
        new_days_df = joined_df.filter("coalesce(_counted, 0) & seen = 0").drop(
            "_counted"
        )
        # The new days' bits are not set yet, so summing the masks is equivalent to a bitwise OR.
        return (
            new_days_df.unionByName(state_df)
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in state_cols])
        )

    catch_up(readings_df, table, merge_batch)
    return (
        table.read().withColumn("days", F.bit_count("seen").cast("bigint")).drop("seen")
    )
