"""Out-of-fold target encoding of categorical columns, which avoids target leakage.

One aggregation computes each key's count, sum and sum of squares *excluding* each fold, and over all folds.
Every cross-fitted encoding is then derived from those sums once per key, so the rows are
aggregated once and joined once regardless of the number of folds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import all_known, bin_index, quoted, round_even
from foldspar.operators.binning import quantile_edges
from foldspar.operators.joins import lookup, lookup_all, with_group_stats
from foldspar.operators.materialize import pin
from foldspar.operators.ranks import accumulate
from foldspar.operators.stages import Stage, State
from foldspar.session import map_concurrently
from foldspar.sources.saved import Saveable

# Nested encodings are precomputed per key value up to this cardinality, and computed per row above it.
MAX_TABULATED_VALUES = 20_000


class TargetSums(NamedTuple):
    """Sufficient statistics of the target over the rows that an encoding may use."""

    n: Column
    total: Column
    squares: Column | None = None
    tuning: Column | None = None

    @property
    def mean(self) -> Column:
        return F.try_divide(self.total, self.n)

    @property
    def scatter(self) -> Column:
        """The sum of squared deviations from the mean."""
        return F.greatest(self.squares - self.total * self.mean, F.lit(0.0))


class Rule(Saveable):
    """Strategy for combining per-key and overall target statistics into an encoding."""

    sums: ClassVar[tuple[str, ...]] = ("n", "total", "squares")
    null_is_a_value: ClassVar[bool] = True

    def matters(self, key: TargetSums) -> Column:
        """Return false if the key can be pruned because every subset of its rows encodes it like an unseen key."""
        return F.lit(True)

    def tuning(self, key: TargetSums) -> Column | None:
        """Return an optional aggregate over all keys that estimates a hyperparameter, exposed as ``overall.tuning``."""
        return None

    def encode(self, key: TargetSums, overall: TargetSums) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class Smoothed(Rule):
    """Additive smoothing: the key's mean with ``strength`` pseudo-observations at the overall mean."""

    strength: float
    sums: ClassVar[tuple[str, ...]] = ("n", "total")

    def encode(self, key: TargetSums, overall: TargetSums) -> Column:
        return F.coalesce(
            F.try_divide(
                key.total + self.strength * overall.mean, key.n + self.strength
            ),
            overall.mean,
        )


@dataclass(frozen=True)
class VarianceRatio(Rule):
    """Empirical Bayes shrinkage: keys with more rows and lower variance are shrunk less towards the overall mean."""

    def encode(self, key: TargetSums, overall: TargetSums) -> Column:
        signal = key.n * F.try_divide(overall.scatter, overall.n)
        weight = F.try_divide(signal, signal + F.try_divide(key.scatter, key.n))
        return F.coalesce(weight * key.mean + (1 - weight) * overall.mean, overall.mean)


@dataclass(frozen=True)
class MomentSmoothed(Rule):
    """:class:`Smoothed` with its strength set automatically to the ratio of within-key to between-key variance.

    Both are estimated by the method of moments (Bühlmann and Straub, 1970). If keys differ no more than expected
    by chance, or no key has at least two rows, every key gets the overall mean.
    """

    def tuning(self, key: TargetSums) -> Column:
        n, num_keys = F.sum(key.n), F.count_if(key.n > 0)
        within_var = F.try_divide(F.sum(key.scatter), n - num_keys)
        between_ss = F.sum(key.total * key.mean) - F.try_divide(
            F.sum(key.total) ** 2, n
        )
        between_var = F.try_divide(
            between_ss - (num_keys - 1) * within_var,
            n - F.try_divide(F.sum(key.n**2), n),
        )
        return F.when(between_var > 0, within_var / between_var)

    def encode(self, key: TargetSums, overall: TargetSums) -> Column:
        return Smoothed(overall.tuning).encode(key, overall)


@dataclass(frozen=True)
class LowVarianceMean(Rule):
    """The unsmoothed mean for keys with enough rows and low target variance, and null for all others."""

    min_count: int = 2
    max_std: float = 1.0
    null_is_a_value: ClassVar[bool] = False

    def matters(self, key: TargetSums) -> Column:
        return key.n >= self.min_count

    def encode(self, key: TargetSums, overall: TargetSums) -> Column:
        std = round_even(F.sqrt(F.try_divide(key.scatter, key.n - 1)), 6)
        return F.when((key.n >= self.min_count) & (std <= self.max_std), key.mean)


@dataclass(frozen=True)
class FoldSums:
    """Out-of-fold sum columns ``<prefix><sum><f>``. Each excludes fold ``f``; ``f = folds`` includes all rows."""

    prefix: str
    folds: int
    sums: Sequence[str]

    def aggregates(self, target: str, fold: str) -> list[Column]:
        terms = {
            "n": "1L",
            "total": f"double({target})",
            "squares": f"pow(double({target}), 2)",
        }
        exclusions = [
            *(f"{quoted(fold)} = {fold_id}" for fold_id in range(self.folds)),
            "false",
        ]
        return [
            F.expr(
                f"sum(if({condition}, 0, {terms[name]})) AS {self._column(name, fold_id)}"
            )
            for name in self.sums
            for fold_id, condition in enumerate(exclusions)
        ]

    def zeros(self) -> dict[str, Column]:
        """Return zero-valued sum columns, representing an unseen key."""
        return {
            self._column(name, fold_id): F.lit(0.0)
            for name in self.sums
            for fold_id in range(self.folds + 1)
        }

    def without(self, *excluded_folds: int) -> TargetSums:
        """Return the sums excluding the given folds."""
        first, *others = sorted(set(excluded_folds) - {self.folds}) or [self.folds]

        def out_of_fold_sum(name: str) -> Column:
            in_fold_sums = [
                f"({self._column(name, self.folds)} - {self._column(name, other)})"
                for other in others
            ]
            return F.expr(" - ".join([self._column(name, first), *in_fold_sums]))

        return TargetSums(*map(out_of_fold_sum, self.sums))

    def arrays(self) -> Column:
        """Pack the columns into a struct with one array per sum, indexed by fold."""
        columns = {
            name: [self._column(name, fold_id) for fold_id in range(self.folds + 1)]
            for name in self.sums
        }
        return F.struct(
            *[F.array(*fold_cols).alias(name) for name, fold_cols in columns.items()]
        )

    def without_in_arrays(self, struct_col: str, fold: str, other: int) -> TargetSums:
        """Apply :meth:`without` to an :meth:`arrays` column, excluding the fold in column ``fold`` and fold ``other``.

        A null struct represents no rows and gives zero sums.
        """
        first = f"least({fold}, {other})"
        second = f"if({fold} = {other}, {self.folds}, greatest({fold}, {other}))"
        sums = (f"{struct_col}.{name}" for name in self.sums)
        return TargetSums(
            *[
                F.expr(
                    f"coalesce({s}[{first}] - ({s}[{self.folds}] - {s}[{second}]), 0)"
                )
                for s in sums
            ]
        )

    def _column(self, name: str, fold_id: int) -> str:
        return f"{self.prefix}{name}{fold_id}"


def _tuning_name(excluded_folds: Sequence[int]) -> str:
    return "_".join(["_tuning", *map(str, excluded_folds)])


@dataclass(frozen=True)
class TargetEncoder(Stage):
    """Add target encodings of the SQL expression ``target``. ``keys`` maps each output column to its key columns.

    A row whose ``fold`` column is between 0 and ``folds - 1`` is encoded from the other folds. If the fold
    is null or the column is missing, the row is encoded from all training rows. The state stores
    those encodings per key, in that order.

    With ``nested``, each encoding is an array whose element ``s`` also excludes fold ``s``, and whose last
    element excludes no additional fold. This prevents leakage in cross-validation, where a training row must
    not use labels from its own fold or from the validation fold. For high-cardinality keys, the state then
    stores the sums instead, which are far smaller than an encoding for every pair of folds.
    """

    keys: Mapping[str, Sequence[str]]
    target: str
    rule: Rule = VarianceRatio()
    folds: int = 0
    fold: str = "fold"
    nested: bool = False

    def learn(self, rows: DataFrame, by: list[str]) -> State:
        labelled = rows.filter(F.expr(self.target).isNotNull())
        per_key = FoldSums("_key_", self.folds, self.rule.sums)
        overall = FoldSums("_all_", self.folds, self.rule.sums)
        encodings = self._encodings(per_key, overall)
        totals = pin(
            labelled.groupBy(*by).agg(*overall.aggregates(self.target, self.fold))
        )
        tuning_aggs = self._tunings(per_key)
        unseen_defaults = per_key.zeros() | dict.fromkeys(tuning_aggs, F.lit(None))
        state = {
            "_unseen": totals.withColumns(unseen_defaults).select(
                *by, encodings.alias("_unseen")
            )
        }
        for name, keys in self.keys.items():
            valid = (
                labelled
                if self.rule.null_is_a_value
                else labelled.filter(all_known(*keys))
            )
            sums = valid.groupBy(*by, *keys).agg(
                *per_key.aggregates(self.target, self.fold)
            )
            sums = with_group_stats(pin(sums), by, tuning_aggs) if tuning_aggs else sums
            pruned_sums = sums.filter(self.rule.matters(per_key.without()))
            state[name] = pruned_sums

        def build_lookup_table(name: str) -> DataFrame:
            sums = state[name]
            join_keys = [*by, *self.keys[name]]
            if self.nested and not tuning_aggs:
                sums = pin(sums, compression="zstd")
                if sums.count() > MAX_TABULATED_VALUES:
                    return sums.select(
                        *join_keys, per_key.arrays().alias(f"_sums_{name}")
                    )
            return lookup(sums, totals, by).select(
                *join_keys, encodings.alias(f"_encodings_{name}")
            )

        state |= zip(
            self.keys,
            map_concurrently(rows.sparkSession, build_lookup_table, self.keys),
            strict=True,
        )
        if self._summed(state):
            state["_overall"] = totals.select(*by, overall.arrays().alias("_overall"))
        return state

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        row_fold = F.lit(self.folds)
        if self.folds and self.fold in rows.columns:
            row_fold = F.coalesce(self.fold, row_fold)
        key_lookups = [(state[name], [*by, *keys]) for name, keys in self.keys.items()]
        keys_with_sums = self._summed(state)
        overall_lookups = [
            (state[name], by) for name in ("_unseen", "_overall") if name in state
        ]
        joined = lookup_all(rows, [*key_lookups, *overall_lookups]).withColumn(
            "_own_fold", row_fold
        )

        def build_encoding(name: str) -> Column:
            if name not in keys_with_sums:
                return F.coalesce(f"_encodings_{name}", "_unseen")[F.col("_own_fold")]
            get_sums = FoldSums("", self.folds, self.rule.sums).without_in_arrays
            sum_cols = (quoted(f"_sums_{name}"), "_overall")
            fold_ids = range(self.folds + 1)
            nested = F.array(
                *[
                    self.rule.encode(
                        *[get_sums(col, "_own_fold", i) for col in sum_cols]
                    )
                    for i in fold_ids
                ]
            )
            return F.when(F.isnotnull("_overall"), nested)

        encoded = joined.withColumns({name: build_encoding(name) for name in self.keys})
        temp_cols = [
            f"_sums_{name}" if name in keys_with_sums else f"_encodings_{name}"
            for name in self.keys
        ]
        return encoded.drop("_unseen", "_overall", "_own_fold", *temp_cols)

    def _summed(self, state: State) -> list[str]:
        """Return the keys whose lookup tables store sums instead of precomputed encodings."""
        return [name for name in self.keys if f"_sums_{name}" in state[name].columns]

    def lineage(self) -> dict[str, list[str]]:
        return {name: list(keys) for name, keys in self.keys.items()}

    def _tunings(self, per_key: FoldSums) -> dict[str, Column]:
        """The rule's tuning for every choice of left-out folds, so that it is cross-fitted like the sums."""
        if self.rule.tuning(per_key.without()) is None:
            return {}
        fold_sets = [
            folds
            for size in range(1, 2 + self.nested)
            for folds in combinations(range(self.folds + 1), size)
        ]
        return {
            _tuning_name(folds): self.rule.tuning(per_key.without(*folds))
            for folds in fold_sets
        }

    def _encodings(self, per_key: FoldSums, overall: FoldSums) -> Column:
        @cache
        def encode_excluding(*excluded_folds: int) -> Column:
            overall_sums = overall.without(*excluded_folds)._replace(
                tuning=F.col(_tuning_name(excluded_folds))
            )
            return self.rule.encode(per_key.without(*excluded_folds), overall_sums)

        fold_ids = range(self.folds + 1)
        if self.nested:
            return F.array(
                *[
                    F.array(*[encode_excluding(*sorted({i, j})) for j in fold_ids])
                    for i in fold_ids
                ]
            )
        return F.array(*map(encode_excluding, fold_ids))


def class_rate_encoders(
    keys: Mapping[str, Sequence[str]], label: str, classes: int, rule: Rule, folds: int
) -> list[TargetEncoder]:
    """Build a one-vs-rest encoder for each class of a zero-based label, with output columns ``<name>_<class>``."""
    return [
        TargetEncoder(
            {f"{name}_{idx}": cols for name, cols in keys.items()},
            f"({label}) = {idx}",
            rule,
            folds,
        )
        for idx in range(classes)
    ]


def explode_classes(rows: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    """Explode each row by ``class``, adding an ``is_class`` indicator that is 1, 0, or null for unlabelled rows.

    Fitting a :class:`TargetEncoder` on ``is_class`` grouped by ``class`` then gives the rate of every class.
    """
    exploded = rows.withColumn(
        "class", F.explode(F.lit(list(classes)).cast("array<string>"))
    )
    return exploded.withColumn("is_class", (F.col(label) == F.col("class")).cast("int"))


def encode_quantile_bins(
    rows: DataFrame, value: str, target: str, bins: int, folds: int, fold: str = "fold"
) -> DataFrame:
    """Add a numeric column's quantile ``bin`` and that bin's mean target ``encoding``, both fitted out of fold.

    Nulls go in bin -1. A bin that is empty in the other folds falls back to their overall mean. All steps after
    the first aggregation run on distinct values, and the rows are joined once.
    """
    sums = FoldSums("_", folds, Smoothed.sums)
    per_value = (
        rows.filter(F.expr(target).isNotNull())
        .groupBy(value)
        .agg(*sums.aggregates(target, fold))
    )
    oof_sums = {fold_id: sums.without(fold_id) for fold_id in range(folds)}
    entries = [
        F.struct(F.lit(i).alias(fold), s.n.alias("n"), s.total.alias("total"))
        for i, s in oof_sums.items()
    ]
    oof_stats = pin(per_value.select(value, F.inline(F.array(*entries))))

    counts = oof_stats.filter(F.isnotnull(value) & (F.col("n") > 0)).drop("total")
    edges = quantile_edges(
        accumulate(counts, value, [fold], ["n"]),
        value,
        [i / bins for i in range(1, bins)],
        [fold],
    )
    bin_id = F.when(F.isnull(value), -1).otherwise(
        F.coalesce(bin_index(value, F.col("edges")), F.lit(0))
    )
    binned = pin(
        lookup(oof_stats, pin(edges), [fold]).withColumn("bin", bin_id).drop("edges")
    )

    mean = F.try_divide(F.sum("total"), F.sum("n"))
    bin_means = binned.groupBy(fold, "bin").agg(mean.alias("_bin"))
    fold_means = binned.groupBy(fold).agg(mean.alias("_all"))
    means = lookup_all(binned, [(bin_means, [fold, "bin"]), (fold_means, [fold])])
    return lookup(
        rows,
        means.select(fold, value, "bin", F.coalesce("_bin", "_all").alias("encoding")),
        [fold, value],
    )
