"""Association tests for many column pairs in a single query plan, optionally stratified with ``by``.

All tests drop nulls pairwise, and rank tests assign tied values their average rank.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.distributions import (
    chi_square_p_value,
    correlation_p_value,
    f_p_value,
    normal_p_value,
)
from foldspar.functions.numeric import all_known, quoted
from foldspar.functions.statistics import correlation, varies
from foldspar.operators.joins import lookup_all, with_group_stats
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.operators.ranks import distribution, mid_rank, with_column_ranks
from foldspar.operators.reshape import stack


def _attach_pair_names(
    results: DataFrame, pairs: Sequence[tuple[str, str]], left: str, right: str
) -> DataFrame:
    """Replace the ``_pair`` index with the pair's two names. Pairs without results get a row of nulls."""
    records = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pair_names = create_small_dataframe(
        results.sparkSession, records, f"_pair int, {left} string, {right} string"
    )
    return pair_names.join(results, "_pair", "left").drop("_pair")


def _with_paired_ranks(
    df: DataFrame,
    measures: Sequence[str],
    paired_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add ``_ranks<i>``, holding the rank of measure ``i`` among each paired column's non-null rows.

    Ranks are centred on zero. They are computed on distinct values with one count per paired column, so
    the number of sorts and joins does not scale with the number of pairs.
    """
    not_null_flags = {
        f"_with{i}": F.isnotnull(name) for i, name in enumerate(paired_cols)
    }
    centred = F.array(
        *[mid_rank(name) - (F.col(f"{name}_total") + 1) / 2 for name in not_null_flags]
    )
    numeric = df.withColumns({name: F.col(name).cast("double") for name in measures})
    return with_column_ranks(
        numeric,
        {f"_ranks{i}": c for i, c in enumerate(measures)},
        by,
        not_null_flags,
        centred,
    )


def correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson and Spearman correlations with two-sided p-values for every column pair."""
    columns = sorted(columns)
    pairs = list(combinations(range(len(columns)), 2))
    pair_exprs = [
        (quoted(columns[a]), quoted(columns[b]), f"_ranks{a}[{b}]", f"_ranks{b}[{a}]")
        for a, b in pairs
    ]
    ranked = _with_paired_ranks(df, columns, columns, by)
    stacked = stack(ranked, pair_exprs, ["_a", "_b", "_rank_a", "_rank_b"], "_pair", by)
    results = (
        stacked.filter(all_known("_a", "_b"))
        .groupBy(*by, "_pair")
        .agg(
            F.count("*").alias("n"),
            correlation("_a", "_b").alias("pearson"),
            correlation("_rank_a", "_rank_b").alias("spearman"),
        )
    )
    named = _attach_pair_names(
        results, list(combinations(columns, 2)), "column_a", "column_b"
    ).fillna({"n": 0})
    stat_cols = [
        col
        for r in ("pearson", "spearman")
        for col in (r, correlation_p_value(r, "n").alias(f"{r}_p"))
    ]
    return named.select(*by, "column_a", "column_b", "n", *stat_cols)


def chi_square_tests(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run a chi-square test of independence on every column pair, with Yates' correction for 2 x 2 tables.

    Only non-empty cells are materialised. Empty cells contribute their expected counts, which sum to
    the total minus the expected counts of the non-empty cells.
    """
    pairs = list(combinations(sorted(columns), 2))
    pair_keys = [*by, "_pair"]
    string_cols = [F.col(name).cast("string").alias(name) for name in columns]
    counts = df.groupBy(*by, *string_cols).agg(F.count("*").alias("_n"))
    stacked = stack(
        counts,
        [(quoted(a), quoted(b)) for a, b in pairs],
        ["_a", "_b"],
        "_pair",
        [*by, "_n"],
    )
    cells = pin(
        stacked.filter(all_known("_a", "_b"))
        .groupBy(*pair_keys, "_a", "_b")
        .agg(F.sum("_n").alias("_seen"))
    )
    margin_keys = {
        "_row": [*pair_keys, "_a"],
        "_column": [*pair_keys, "_b"],
        "_all": pair_keys,
    }
    totals = [
        (cells.groupBy(*keys).agg(F.expr(f"double(sum(_seen)) AS {name}")), keys)
        for name, keys in margin_keys.items()
    ]
    expected = lookup_all(cells, totals).withColumn(
        "_expected", F.expr("_row * _column / _all")
    )
    # In a 2 x 2 table, |observed - expected| is the same for all cells, so any cell gives the statistic.
    yates_sql = """try_divide(
        pow(greatest(abs(_seen - _expected) - 0.5, 0), 2) * pow(_all, 3),
        _row * (_all - _row) * _column * (_all - _column))"""
    results = expected.groupBy(*pair_keys).agg(
        F.sum("_seen").alias("n"),
        F.expr("(count(DISTINCT _a) - 1) * (count(DISTINCT _b) - 1) AS dof"),
        F.expr(
            "sum(pow(_seen - _expected, 2) / _expected) + greatest(sum(_seen - _expected), 0) AS _plain"
        ),
        F.expr(f"max({yates_sql}) AS _corrected"),
    )
    named = _attach_pair_names(results, pairs, "column_a", "column_b").fillna({"n": 0})
    chi2 = F.expr("CASE dof WHEN 0 THEN 0 WHEN 1 THEN _corrected ELSE _plain END")
    test_stats = named.select(
        *by, "column_a", "column_b", "n", "dof", chi2.alias("chi2")
    )
    return test_stats.withColumn("p_value", chi_square_p_value("chi2", "dof"))


def kruskal_tests(
    df: DataFrame,
    categories: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a tie-corrected Kruskal-Wallis test for every pair of categorical column and measure."""
    ranked = _with_paired_ranks(df, measures, categories, by)
    pairs = product(enumerate(categories), range(len(measures)))
    pair_exprs = [
        (f"string({quoted(category)})", f"_ranks{m}[{c}]") for (c, category), m in pairs
    ]
    stacked = stack(ranked, pair_exprs, ["_group", "_rank"], "_pair", by).filter(
        all_known("_group", "_rank")
    )
    rank_sums = stacked.groupBy(*by, "_pair", "_group").agg(
        F.expr("count(*) AS _n"),
        F.expr("sum(_rank) AS _sum"),
        F.expr("sum(_rank * _rank) AS _squares"),
    )
    # H is (n - 1) times the between-group share of the rank variance. This form already corrects for ties.
    results = rank_sums.groupBy(*by, "_pair").agg(
        F.expr("sum(_n) AS n"),
        F.expr("count(*) AS n_groups"),
        F.expr(
            "if(count(*) > 1, (sum(_n) - 1) * try_divide(sum(_sum * _sum / _n), sum(_squares)), null) AS h_stat"
        ),
    )
    named = _attach_pair_names(
        results,
        list(product(categories, measures)),
        "category_column",
        "measure_column",
    )
    p_value = chi_square_p_value("h_stat", F.col("n_groups") - 1)
    return named.fillna({"n": 0, "n_groups": 0}).withColumn("p_value", p_value)


def class_moments(
    df: DataFrame, value_col: str, class_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean`` and the ``within`` sum of squares per non-null class for :func:`one_way_anova`."""
    ss_within = F.when(
        varies(value_col), F.var_pop(value_col) * F.count(value_col)
    ).otherwise(0.0)
    grouped = df.filter(F.isnotnull(class_col)).groupBy(*by, class_col)
    return grouped.agg(
        F.count(value_col).alias("n"),
        F.avg(value_col).alias("mean"),
        ss_within.alias("within"),
    )


def one_way_anova(class_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run a one-way ANOVA on :func:`class_moments` output; null for one class or zero within-class variance.

    ``class_stats`` is read twice, so materialise it with :func:`pin` if it is expensive to compute.
    """
    with_grand_mean = with_group_stats(
        class_stats, by, {"_grand": F.expr("try_divide(sum(n * mean), sum(n))")}
    )
    sums = with_grand_mean.groupBy(*by).agg(
        F.expr("sum(n) AS n"),
        F.expr("int(count(mean)) AS classes"),
        F.expr("sum(n * pow(mean - _grand, 2)) AS _between"),
        F.expr("sum(within) AS _within"),
    )
    f_stat = F.expr(
        "try_divide(try_divide(_between, classes - 1), try_divide(_within, n - classes)) AS f_stat"
    )
    p_value = f_p_value("f_stat", F.expr("classes - 1"), F.expr("n - classes"))
    return sums.select(*by, "n", "classes", f_stat).withColumn("p_value", p_value)


def mann_whitney_tests(
    df: DataFrame, flags: Mapping[str, Column], features: Sequence[str]
) -> DataFrame:
    """Run a Mann-Whitney U test of flagged versus unflagged rows for every flag and feature.

    ``u_stat`` counts the pairs in which the flagged value is greater, with ties counted as 0.5. The p-value
    uses the two-sided normal approximation with tie and continuity corrections.
    """
    flag_cols = {f"_flag{i}": flag for i, flag in enumerate(flags.values())}
    feature_exprs = [[f"double({quoted(name)})"] for name in features]
    stacked = stack(
        df.withColumns(flag_cols), feature_exprs, ["value"], "_feature", list(flag_cols)
    )
    value_dist = distribution(
        stacked, "value", ["_feature"], {name: F.count_if(name) for name in flag_cols}
    )
    count_cols = [(name, f"{name}_upto") for name in flag_cols]
    per_flag = stack(
        value_dist, count_cols, ["_a", "_a_upto"], "_flag", ["_feature", "n", "n_upto"]
    )
    results = per_flag.groupBy(
        F.expr(f"_flag * {len(features)} + _feature AS _pair")
    ).agg(
        F.expr("sum(_a) AS n_flagged"),
        F.expr("sum(n - _a) AS n_other"),
        F.expr("sum(_a * (n_upto - _a_upto - (n - _a) / 2)) AS u_stat"),
        F.expr(
            "if(count(*) > 1, sum(n) + 1 - try_divide(sum(pow(n, 3) - n), pow(sum(n), 2) - sum(n)), 0) AS _untied"
        ),
    )
    named = _attach_pair_names(
        results, list(product(flags, features)), "flag", "feature"
    ).fillna(0)
    n_pairs_sql = "double(n_flagged) * n_other"
    z = F.expr(
        f"try_divide(abs(u_stat - {n_pairs_sql} / 2) - 0.5, sqrt({n_pairs_sql} / 12 * _untied))"
    )
    return named.withColumn("p_value", normal_p_value(z)).drop("_untied")
