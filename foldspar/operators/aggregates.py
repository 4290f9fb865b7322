"""Counts, modes, crosstabs and other grouped aggregations. Ties are broken by the smallest value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.numeric import add_all, all_known, quoted
from foldspar.functions.statistics import sample_std
from foldspar.operators.joins import lookup, lookup_all, with_group_stats
from foldspar.operators.materialize import distinct_values, pin
from foldspar.operators.ranks import accumulate, quantile


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and within-group ``share`` of each value combination, including nulls."""
    counts = df.groupBy(*by, *columns).agg(F.count("*").alias("n"))
    totals = with_group_stats(counts, by, {"_total": F.sum("n")})
    return totals.withColumn("share", F.col("n") / F.col("_total")).drop("_total")


def most_frequent(value_col: str, count_col: str = "n") -> Column:
    """Return an aggregate expression that selects the most frequent non-null value from value counts."""
    return F.min_by(
        value_col,
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col)),
    )


def group_modes(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's ``mode``, non-null count ``n`` and the mode's relative frequency ``mode_share``."""
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_n"))
    )
    return counts.groupBy(*by).agg(
        most_frequent(value_col, "_n").alias("mode"),
        F.sum("_n").alias("n"),
        (F.max("_n") / F.sum("_n")).alias("mode_share"),
    )


def describe_groups(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute counts, exact quartiles and moments of a numeric column per group in one pass over the input.

    Returns ``nulls``, ``n``, ``n_distinct``, ``mean``, sample ``std``, ``min_value``, ``q25``, ``median``,
    ``q75``, ``max_value`` and the population central moments ``m2``, ``m3`` and ``m4``.
    """
    counts = df.groupBy(*by, F.col(value_col).cast("double").alias("_x")).agg(
        F.count("*").alias("_rows")
    )
    weighted = counts.withColumns(
        {"n": F.expr("if(_x IS NULL, 0, _rows)"), "_sum": F.expr("_rows * _x")}
    )
    cumulative = accumulate(weighted, "_x", by, ["n", "_sum"])

    def central_moment(power: int) -> Column:
        deviations = " * ".join(["(_x - try_divide(_sum_total, n_total))"] * power)
        return F.expr(
            f"if(min(_x) = max(_x), 0D, try_divide(sum(n * {deviations}), sum(n)))"
        )

    return cumulative.groupBy(*by).agg(
        F.expr("sum(_rows - n) AS nulls"),
        F.sum("n").alias("n"),
        F.count("_x").alias("n_distinct"),
        F.try_divide(F.sum("_sum"), F.sum("n")).alias("mean"),
        F.sqrt(F.try_divide(central_moment(2) * F.sum("n"), F.sum("n") - 1)).alias(
            "std"
        ),
        F.min("_x").alias("min_value"),
        quantile("_x", 0.25).alias("q25"),
        quantile("_x", 0.5).alias("median"),
        quantile("_x", 0.75).alias("q75"),
        F.max("_x").alias("max_value"),
        *[central_moment(power).alias(f"m{power}") for power in (2, 3, 4)],
    )


def group_zscores(
    df: DataFrame, value_col: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one z-score column per grouping. The score is null for null keys and zero-variance groups."""
    moments = F.struct(
        F.avg(value_col).alias("mean"), sample_std(value_col).alias("std")
    )
    lookups = [
        (df.filter(all_known(*keys)).groupBy(*keys).agg(moments.alias(name)), keys)
        for name, keys in groupings.items()
    ]
    zscores = {
        name: F.try_divide(F.col(value_col) - F.col(name)["mean"], F.col(name)["std"])
        for name in groupings
    }
    return lookup_all(df, lookups).withColumns(zscores)


def crosstab(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    stats: Mapping[str, Column] | None = None,
    margin_label: str = "All",
) -> DataFrame:
    """Build a long-format crosstab, including empty cells and margins. ``pivot_col`` must have low cardinality.

    ``level`` is ``cell``, ``row``, ``column`` or ``total``, and rolled-up categories are labelled
    ``margin_label``. The output includes ``n``, the ``stats``, ``row_share``, ``column_share`` and ``share``.
    """
    stats = {"n": F.count("*"), **(stats or {})}
    non_null = df.filter(all_known(index_col, pivot_col)).withColumns(
        {c: F.col(c).cast("string") for c in (index_col, pivot_col)}
    )
    cube = pin(
        non_null.cube(index_col, pivot_col).agg(
            *[stat.alias(name) for name, stat in stats.items()]
        )
    )
    pivot_values = F.lit([*distinct_values(cube, pivot_col), None]).cast(
        "array<string>"
    )
    row_totals = cube.filter(F.isnull(pivot_col)).select(
        index_col, F.col("n").alias("_row")
    )
    column_totals = cube.filter(F.isnull(index_col)).select(
        pivot_col, F.col("n").alias("_column")
    )
    total = column_totals.filter(F.isnull(pivot_col)).select(
        F.col("_column").alias("_total")
    )
    grid = row_totals.withColumn(pivot_col, F.explode(pivot_values))
    filled = lookup_all(
        grid,
        [(cube, [index_col, pivot_col]), (column_totals, [pivot_col]), (total, [])],
    ).fillna({"n": 0})
    level = (
        F.when(all_known(index_col, pivot_col), "cell")
        .when(F.isnotnull(index_col), "row")
        .when(F.isnotnull(pivot_col), "column")
        .otherwise("total")
    )
    return filled.select(
        level.alias("level"),
        *[
            F.coalesce(name, F.lit(margin_label)).alias(name)
            for name in (index_col, pivot_col)
        ],
        *stats,
        F.expr("n / _row AS row_share"),
        F.expr("n / _column AS column_share"),
        F.expr("n / _total AS share"),
    )


def pivot_shares(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    agg_expr: Column,
    pivot_values: Sequence | None = None,
) -> DataFrame:
    """Pivot ``agg_expr`` to wide format and normalise each row by its total.

    ``pivot_values`` defaults to the distinct values of ``pivot_col``, which must have low cardinality.
    """
    wide = (
        df.groupBy(*index_cols)
        .pivot(pivot_col, list(pivot_values or distinct_values(df, pivot_col)))
        .agg(agg_expr)
    )
    cells = {
        name: F.coalesce(quoted(name), F.lit(0))
        for name in wide.columns[len(index_cols) :]
    }
    row_total = add_all([F.lit(0), *cells.values()])
    return wide.select(
        *index_cols,
        *[F.try_divide(cell, row_total).alias(name) for name, cell in cells.items()],
    )


def keep_group_minimum(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Keep the rows with their group's minimum value, adding ``group_size`` and the ``dropped`` row count."""
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_n"))
    )
    minima = counts.groupBy(*by).agg(
        F.min(value_col).alias(value_col),
        F.sum("_n").alias("group_size"),
        (F.sum("_n") - F.min_by("_n", value_col)).alias("dropped"),
    )
    return lookup(df, minima, [*by, value_col], "inner")


def keep_most_frequent(df: DataFrame, columns: Sequence[str], k: int = 1) -> DataFrame:
    """Keep the rows whose value combination is among the ``k`` most frequent, including ties."""
    counts = pin(df.groupBy(*columns).agg(F.count("*").alias("_n")))
    min_count = counts.orderBy(F.desc("_n")).limit(k).agg(F.min("_n")).scalar()
    return lookup(
        df, counts.filter(F.col("_n") >= min_count).drop("_n"), columns, "left_semi"
    )


def sum_without_smallest(
    df: DataFrame, by: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return each group's ``total`` and its ``trimmed_total``, which excludes the ``k`` smallest values."""
    non_null = df.filter(F.isnotnull(value_col))
    totals = non_null.groupBy(*by).agg(
        F.sum(value_col).alias("total"), F.count("*").alias("_n")
    )
    # Spark also applies the row_number() limit before the shuffle, so each task sends at most k rows per group.
    ranked = non_null.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*by).orderBy(value_col))
    )
    bottom_k_sums = (
        ranked.filter(F.col("_rank") <= k)
        .groupBy(*by)
        .agg(F.sum(value_col).alias("_smallest"))
    )
    trimmed_total = F.when(
        F.col("_n") > k, F.col("total") - F.col("_smallest")
    ).otherwise(0.0)
    return lookup(totals, bottom_k_sums, by).select(
        *by, "total", trimmed_total.alias("trimmed_total")
    )


def symmetric_matrix(
    pairs: DataFrame, left: str, right: str, value_col: str
) -> DataFrame:
    """Return both orderings of each column pair, with each name's ``total`` and ``position`` by descending total."""
    symmetric = pairs.select(left, right, value_col).union(
        pairs.select(right, left, value_col)
    )
    totals = symmetric.groupBy(left).agg(F.sum(value_col).alias("total"))
    ordered = totals.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("total"), left, "total"))).alias(
            "_names"
        )
    )
    positions = ordered.select(F.posexplode("_names")).select(
        F.col("col")[left].alias(left), "col.total", "pos"
    )
    return (
        lookup(symmetric, positions, [left])
        .withColumn("position", F.col("pos") + 1)
        .drop("pos")
    )


def count_votes(df: DataFrame, array_col: str, output_col: str = "choice") -> DataFrame:
    """Count the rows that contain each distinct element of ``array_col``."""
    return (
        df.select(F.explode(F.array_distinct(array_col)).alias(output_col))
        .groupBy(output_col)
        .agg(F.count("*").alias("votes"))
    )
