"""Column profiles, missing-value patterns and value comparisons between two sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from foldspar.functions.distributions import chi_square_p_value
from foldspar.functions.numeric import add_all
from foldspar.functions.text import recode
from foldspar.operators.aggregates import describe_groups
from foldspar.operators.joins import lookup_all, with_group_stats
from foldspar.operators.materialize import pin
from foldspar.operators.reshape import melt

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
FLOAT32_MAX = 3.4028234663852886e38

# 2**14 registers give a standard error below 1% and use at most 16 KiB per sketch.
_SKETCH_BITS = 14


def fits_signed_int(bits: int) -> Column:
    """Check whether a profile's ``min_value`` and ``max_value`` fit in a signed integer of the given width."""
    return (F.col("min_value") >= -(2 ** (bits - 1))) & (
        F.col("max_value") <= 2 ** (bits - 1) - 1
    )


def narrowest_type(nullable_integers: bool = False) -> Column:
    """Infer a column's narrowest data type from the ``kind``, ``nulls`` and value range in its profile.

    Unless ``nullable_integers`` is set, integer columns with nulls become floats, for compatibility
    with tools that lack nullable integers.
    """
    needs_float = (F.col("kind") == "float") | (
        (F.col("nulls") > 0) & F.lit(not nullable_integers)
    )
    fits_float32 = F.greatest(F.abs("min_value"), F.abs("max_value")) <= FLOAT32_MAX
    type_expr = (
        F.when(F.col("kind") == "text", "string")
        .when(needs_float & fits_float32, "float")
        .when(needs_float, "double")
    )
    for data_type, bits in INTEGER_BITS.items():
        type_expr = type_expr.when(fits_signed_int(bits), data_type)
    return type_expr.otherwise("bigint")


def type_profile(
    df: DataFrame, descriptions: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per column of a typed table, with its counts, value range and narrowest data type."""
    data_types = {field.name: field.dataType for field in df.schema}
    numeric_kinds = {
        name: "integer" if isinstance(data_type, IntegralType) else "float"
        for name, data_type in data_types.items()
        if isinstance(data_type, NumericType)
    }
    long_df = melt(df, df.columns, cast="string")
    counts_df = long_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    numeric_value = F.when(
        F.col("column_name").isin(*numeric_kinds), F.col("value").try_cast("double")
    )
    profile_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(if(value IS NULL, n, 0)) AS nulls"),
        F.expr("sum(if(value IS NULL, 0, n)) AS non_nulls"),
        F.count("*").alias("n_distinct"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    declared_type = recode(
        "column_name",
        {name: data_type.simpleString() for name, data_type in data_types.items()},
    )
    return profile_df.withColumn("kind", recode("column_name", numeric_kinds)).select(
        *profile_df.columns,
        declared_type.alias("data_type"),
        F.when(F.isnull("kind"), declared_type)
        .otherwise(narrowest_type(nullable_integers=True))
        .alias("narrowest_type"),
        recode("column_name", descriptions or {}).cast("string").alias("description"),
    )


def summarise_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`describe_groups` on each column, adding adjusted skewness and kurtosis and the Jarque-Bera test."""
    long_df = melt(df, columns, keep=by, cast="double")
    stats_df = describe_groups(long_df, "value", [*by, "column_name"])
    n = F.col("n").cast("double")
    g1 = F.expr("try_divide(m3, pow(m2, 1.5))")
    g2 = F.expr("try_divide(m4, m2 * m2) - 3")
    summary_df = stats_df.withColumns(
        {
            "skewness": F.try_divide(g1 * F.sqrt(n * (n - 1)), n - 2),
            "kurtosis": F.try_divide(((n + 1) * g2 + 6) * (n - 1), (n - 2) * (n - 3)),
            "jarque_bera": n * (g1 * g1 + g2 * g2 / 4) / 6,
        }
    )
    return summary_df.withColumn(
        "p_value", chi_square_p_value("jarque_bera", F.lit(2))
    ).drop("m2", "m3", "m4")


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count (``nulls``) and null fraction (``null_share``)."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"), F.count_if(F.isnull(name)).alias("nulls")
        )
        for name in df.columns
    ]
    counts_df = df.agg(F.count("*").alias("_rows"), F.array(*entries).alias("_entries"))
    return counts_df.select("_rows", F.inline("_entries")).selectExpr(
        "column_name", "nulls", "try_divide(nulls, _rows) AS null_share"
    )


def null_patterns(
    df: DataFrame, columns: Sequence[str], stats: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count rows for each combination of null columns, along with any extra aggregates in ``stats``.

    ``n_same_count`` is the total row count of all patterns with the same ``null_columns`` value, which
    gives a histogram of nulls per row.
    """
    pattern = F.concat_ws(
        ",", *[F.when(F.isnull(name), name) for name in sorted(columns)]
    )
    null_count = add_all(F.isnull(name).cast("int") for name in columns)
    extra_aggs = [stat.alias(name) for name, stat in (stats or {}).items()]
    counts_df = pin(
        df.groupBy(pattern.alias("pattern"), null_count.alias("null_columns")).agg(
            F.count("*").alias("n"), *extra_aggs
        )
    )
    histogram_df = counts_df.groupBy("null_columns").agg(
        F.sum("n").alias("n_same_count")
    )
    joined_df = lookup_all(
        counts_df,
        [
            (counts_df.agg(F.sum("n").alias("_total")), []),
            (histogram_df, ["null_columns"]),
        ],
    )
    return joined_df.select(
        "pattern",
        "null_columns",
        "n",
        F.expr("n / _total AS share"),
        "n_same_count",
        *(stats or {}),
    )


def compare_domains(
    df: DataFrame, columns: Sequence[str], source_col: str = "src"
) -> DataFrame:
    """Count each non-null value of the given columns in the train and test sets.

    ``side`` indicates which sets contain the value. ``unseen_share`` is the fraction of the column's non-null
    test values that never occur in the train set, and so are unknown to a model.
    """
    train_test_df = df.filter(F.col(source_col).isin("train", "test"))
    is_test = (F.col(source_col) == "test").alias("_test")
    long_df = melt(train_test_df, columns, keep=[is_test], cast="string")
    counts_df = (
        long_df.filter(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            F.expr("count_if(NOT _test) AS train_n"),
            F.expr("count_if(_test) AS test_n"),
        )
    )
    side = F.expr(
        "CASE WHEN test_n = 0 THEN 'train_only' WHEN train_n = 0 THEN 'test_only' ELSE 'both' END"
    )
    unseen_share = F.expr("try_divide(sum(if(train_n = 0, test_n, 0)), sum(test_n))")
    return with_group_stats(
        counts_df.withColumn("side", side),
        ["column_name"],
        {"unseen_share": unseen_share},
    )


def profile_duplicates(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Count ``groups`` of identical inputs by size (``copies``), and how many of them have conflicting targets."""
    groups_df = df.groupBy(*columns).agg(
        F.count("*").alias("copies"), (F.max(target) - F.min(target)).alias("_range")
    )
    return groups_df.groupBy("copies").agg(
        F.count("*").alias("groups"),
        F.count_if(F.col("_range") > 0).alias("conflicting_groups"),
        F.avg("_range").alias("mean_target_range"),
    )


def key_sketches(
    df: DataFrame, key_sets: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count ``n`` and a mergeable HyperLogLog ``sketch`` of distinct keys per group and key set."""
    key_cols = list(
        dict.fromkeys(name for columns in key_sets.values() for name in columns)
    )
    # Hash each value once. xxhash64 skips nulls, so include a null flag to treat null as a distinct value.
    hashed_df = df.select(
        *by,
        *[
            F.xxhash64(F.isnull(name), name).alias(f"_{i}")
            for i, name in enumerate(key_cols)
        ],
    )
    key_hashes = {
        label: F.expr(
            f"xxhash64({', '.join(f'_{key_cols.index(name)}' for name in columns)})"
        )
        for label, columns in key_sets.items()
    }
    sketches = [
        F.struct(
            F.lit(label).alias("key_set"),
            F.hll_sketch_agg(key_hash, _SKETCH_BITS).alias("sketch"),
        )
        for label, key_hash in key_hashes.items()
    ]
    sketches_df = hashed_df.groupBy(*by).agg(
        F.count("*").alias("n"), F.array(*sketches).alias("_sketches")
    )
    return sketches_df.select(*by, "n", F.inline("_sketches"))


def estimate_distinct_keys(sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge :func:`key_sketches` to estimate distinct keys per ``by`` group. Keys in multiple sketches count once."""
    distinct_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_df.groupBy("key_set", *by).agg(
        F.sum("n").alias("n"), distinct_count.alias("distinct_keys")
    )
