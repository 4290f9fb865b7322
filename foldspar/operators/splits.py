"""Deterministic fold assignment and sampling, based only on row keys and a seed.

Unlike ``rand()``, ``sample`` and ``randomSplit``, the results are reproducible across runs, clusters
and task retries.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import constant, quoted
from foldspar.operators.joins import lookup, with_group_stats
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.operators.ordering import Ordering

DEFAULT_SEED = 123


def _uniform_draw_sql(keys: Sequence[str], seed: int, salt: str) -> str:
    hash_args = ", ".join([f"xxhash64('{salt} {int(seed)}')", *map(quoted, keys)])
    return f"shiftrightunsigned(xxhash64({hash_args}), 11) / {2**53}D"


def uniform_draw(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a hash-based pseudo-random number in [0, 1). Different salts give independent draws."""
    return F.expr(_uniform_draw_sql(keys, seed, salt))


def early_stopping_condition(
    keys: Sequence[str], fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> str:
    """Return a predicate that holds out a reproducible fraction of rows for early stopping.

    The predicate is a SQL string so that it can be saved with a model.
    """
    return f"{_uniform_draw_sql(keys, seed, 'stopping')} < {fraction}D"


def modulo_fold(row_id: str | Column, folds: int) -> Column:
    """Return the ID modulo the number of folds. Only suitable for IDs that carry no information."""
    return F.pmod(row_id, F.lit(folds)).cast("int")


def random_fold(keys: Sequence[str], folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign rows to pseudo-random folds of roughly equal size.

    Rows with equal keys get the same fold, so using a group key keeps each group in a single fold.
    """
    return F.floor(uniform_draw(keys, seed, "fold") * folds).cast("int")


def in_sample(keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that samples roughly ``fraction`` of the rows. Its negation selects the exact complement."""
    return uniform_draw(keys, seed, "sample") < fraction


def holdout_flags(
    keys: Sequence[str], n_repeats: int, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return an independent holdout flag per repeat, true for roughly ``fraction`` of rows overall and per stratum."""
    return F.array(
        *[
            uniform_draw(keys, seed, f"holdout {repeat}") < fraction
            for repeat in range(n_repeats)
        ]
    )


def cutoff_fold(time_col: str, cutoff: object) -> Column:
    """Return a single time-based split: fold 0 at or after the cutoff, and null (training only) before it."""
    return F.when(F.col(time_col) >= F.lit(cutoff), 0)


def with_time_folds(
    df: DataFrame, time_col: str, folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Split the distinct times into ``folds + 1`` consecutive periods, numbering all but the first from 0.

    The first period includes the remainder. Rows in that period or with a null time get a null fold (training only).
    No folds are assigned if there are too few distinct times. Use the ``only_earlier_folds`` hook to prevent
    leakage from future data.
    """
    times_df = pin(df.select(time_col).dropna().distinct())
    size, remainder = divmod(times_df.count(), folds + 1)
    fold = F.expr(
        f"int(if(_place > {size + remainder}, (_place - {size + remainder} - 1) DIV {max(size, 1)}, null))"
    )
    return lookup(
        df,
        Ordering([time_col])
        .number(times_df, "_place")
        .select(time_col, fold.alias(fold_col)),
        [time_col],
    )


def _with_shuffled_row_number(
    df: DataFrame, keys: Sequence[str], strata: Sequence[str], seed: int
) -> DataFrame:
    """Add ``_place``, the row number within each stratum in a seeded pseudo-random order."""
    keyed_df = df.withColumn("_draw", uniform_draw(keys, seed, "order"))
    return Ordering(["_draw", *keys], strata).number(keyed_df, "_place").drop("_draw")


def with_stratified_folds(
    df: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    folds: int,
    seed: int = DEFAULT_SEED,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign rows to folds round-robin, so fold sizes within each stratum differ by at most one."""
    # Offset the starting fold per stratum; otherwise the first folds would get every stratum's remainder.
    fold = modulo_fold(F.col("_place") + random_fold(strata, folds, seed), folds)
    return (
        _with_shuffled_row_number(df, keys, strata, seed)
        .withColumn(fold_col, fold)
        .drop("_place")
    )


def with_exact_sample(
    df: DataFrame,
    keys: Sequence[str],
    size: int | float,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    flag_col: str = "sampled",
) -> DataFrame:
    """Flag an exact-size sample of each stratum. ``size`` is a row count if an int, otherwise a fraction (rounded)."""
    numbered_df = _with_shuffled_row_number(df, keys, strata, seed)
    if isinstance(size, int):
        return numbered_df.withColumn(flag_col, F.col("_place") <= size).drop("_place")
    quota_df = with_group_stats(
        numbered_df, strata, {"_quota": F.round(F.count("*") * size)}
    )
    return quota_df.withColumn(flag_col, F.expr("_place <= _quota")).drop(
        "_place", "_quota"
    )


def with_group_folds(
    df: DataFrame, group_col: str, folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Greedily assign whole groups, largest first, to the fold with the fewest rows. Also adds ``<fold_col>_size``.

    Ties are broken by the smaller group key and the lower fold index. The algorithm is sequential, but groups
    of equal size are assigned in a repeating pattern. Only the distinct sizes (at most sqrt(2n) for n rows)
    are therefore collected to the driver, and each group looks up its fold in the pattern for its size.
    """
    groups_df = pin(df.groupBy(group_col).agg(F.count("*").alias("_size")))
    sizes = (
        groups_df.groupBy("_size")
        .count()
        .toArrow()
        .sort_by([("_size", "descending")])
        .to_pydict()
    )
    fold_sizes = [0] * folds
    patterns = [
        (size, list(_assign_groups_to_folds(fold_sizes, size, count)))
        for size, count in zip(sizes["_size"], sizes["count"], strict=True)
    ]
    patterns_df = create_small_dataframe(
        df.sparkSession,
        patterns,
        "_size bigint, _runs array<struct<start: bigint, cycle: array<int>>>",
    )
    joined_df = lookup(
        Ordering([group_col], ["_size"]).number(groups_df, "_place"),
        patterns_df,
        ["_size"],
    )
    joined_df = joined_df.withColumn(
        "_run", F.expr("element_at(filter(_runs, run -> run.start <= _place), -1)")
    )
    folds_df = joined_df.select(
        group_col,
        F.expr("_run.cycle[int((_place - _run.start) % size(_run.cycle))]").alias(
            fold_col
        ),
    )
    return lookup(df, folds_df, [group_col]).withColumn(
        f"{fold_col}_size", constant(fold_sizes, "array<bigint>")[F.col(fold_col)]
    )


def _assign_groups_to_folds(
    fold_sizes: list[int], group_size: int, n_groups: int
) -> Iterator[dict]:
    """Assign equal-sized groups to folds, updating ``fold_sizes`` in place and yielding each round-robin run.

    A run cycles through the folds with the lowest ``fold_size // group_size`` until they reach the next lowest.
    """
    n_assigned = 0
    while n_assigned < n_groups:
        levels = [fold_size // group_size for fold_size in fold_sizes]
        min_level = min(levels)
        cycle = sorted(
            (f for f, level in enumerate(levels) if level == min_level),
            key=lambda f: (fold_sizes[f], f),
        )
        n_rounds = min(
            (level - min_level for level in levels if level > min_level),
            default=math.inf,
        )
        run_length = min(n_groups - n_assigned, n_rounds * len(cycle))
        for offset, fold in enumerate(cycle):
            fold_sizes[fold] += group_size * len(range(offset, run_length, len(cycle)))
        yield {"start": n_assigned + 1, "cycle": cycle}
        n_assigned += run_length
