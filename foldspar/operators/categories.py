"""Cleaning of categorical columns. Rules are evaluated on distinct values and joined back to the input."""

import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.text import cross_key, recode
from foldspar.operators.aggregates import group_modes, most_frequent
from foldspar.operators.joins import lookup, lookup_all, with_group_stats
from foldspar.operators.materialize import pin
from foldspar.operators.ordering import Ordering, last_non_null, next_non_null
from foldspar.operators.stages import ColumnStage, Stage, State


def map_distinct(
    df: DataFrame,
    input_col: str,
    output_col: str,
    func: Callable[[object], object],
    return_type: str,
) -> DataFrame:
    """Add the result of a Python function, calling it once per distinct non-null value instead of once per row."""

    @F.pandas_udf(return_type)
    def map_values(values: pd.Series) -> pd.Series:
        return values.map(func)

    distinct_df = df.where(F.isnotnull(input_col)).select(input_col).distinct()
    mapped = lookup(
        df, distinct_df.withColumn("_mapped", map_values(input_col)), [input_col]
    )
    return mapped.withColumn(output_col, F.col("_mapped")).drop("_mapped")


def fingerprint(text: str) -> str:
    """Return the sorted distinct words, ignoring case, accents and punctuation. Spark cannot strip accents."""
    normalised = "".join(
        c
        for c in unicodedata.normalize("NFKD", text.casefold())
        if not unicodedata.combining(c)
    )
    return " ".join(sorted(set(re.findall(r"[^\W_]+", normalised))))


def spelling_clusters(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null string with its count ``n``, ``fingerprint`` and most frequent spelling."""
    counts = (
        df.where(F.isnotnull(column)).groupBy(*by, column).agg(F.count("*").alias("n"))
    )
    fingerprinted = map_distinct(
        pin(counts), column, "fingerprint", fingerprint, "string"
    )
    return with_group_stats(
        fingerprinted,
        [*by, "fingerprint"],
        {"usual_spelling": most_frequent(column, "n")},
    )


def _frequent(
    df: DataFrame, column: str, by: Sequence[str], min_count: int
) -> DataFrame:
    counts = (
        df.where(F.isnotnull(column))
        .groupBy(*by, column)
        .agg(F.count("*").alias(f"_count_{column}"))
    )
    return counts.where(F.col(f"_count_{column}") >= min_count)


@dataclass(frozen=True)
class Cross(Stage):
    """Concatenate categorical columns into feature crosses, named by the keys of ``crosses``."""

    crosses: Mapping[str, Sequence[str]]
    separator: str = "__"
    null_as: str | None = None

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return df.withColumns(
            {
                name: cross_key(columns, self.separator, self.null_as)
                for name, columns in self.crosses.items()
            }
        )

    def lineage(self) -> dict[str, list[str]]:
        return {name: list(columns) for name, columns in self.crosses.items()}


@dataclass(frozen=True)
class Recode(ColumnStage):
    """Replace values using a mapping. Unmapped values are kept if ``keep_unmapped`` is set, otherwise nulled."""

    mapping: Mapping
    keep_unmapped: bool = True

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return df.withColumns(
            {
                out: recode(
                    name, self.mapping, F.col(name) if self.keep_unmapped else None
                )
                for out, name in self.outputs.items()
            }
        )


@dataclass(frozen=True)
class MergeRare(ColumnStage):
    """Replace values in fewer than ``min_count`` training rows with ``rare``, and nulls with ``missing``.

    The default count of one restricts a column to the values seen during fitting. Values in ``aliases`` are
    replaced regardless of their count.
    """

    min_count: int = 1
    rare: object = None
    missing: object = None
    aliases: Mapping = field(default_factory=dict)

    def learn(self, df: DataFrame, by: list[str]) -> State:
        return {name: _frequent(df, name, by, self.min_count) for name in self.inputs}

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        def replace_rare(column: str) -> Column:
            fallback = F.when(F.isnull(column), F.lit(self.missing)).when(
                F.isnull(f"_count_{column}"), self.replacement(column)
            )
            return recode(column, self.aliases, fallback.otherwise(F.col(column)))

        joined = lookup_all(df, [(state[name], [*by, name]) for name in self.inputs])
        joined = joined.withColumns(
            {out: replace_rare(name) for out, name in self.outputs.items()}
        )
        return joined.drop(*[f"_count_{name}" for name in self.inputs])

    def replacement(self, column: str) -> Column:
        """Return the replacement for rare values in ``column``. Subclasses may derive it from the value."""
        return F.lit(self.rare)


@dataclass(frozen=True)
class UnseenToFirst(MergeRare):
    """Replace unseen values with the first non-null training value, ordered by ``first_by``."""

    first_by: str = "id"

    def learn(self, df: DataFrame, by: list[str]) -> State:
        first_values = [
            F.min_by(c, F.when(F.isnotnull(c), F.col(self.first_by))).alias(c)
            for c in self.inputs
        ]
        return {
            **super().learn(df, by),
            "_first": df.groupBy(*by).agg(F.struct(*first_values).alias("_first")),
        }

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return super().apply(lookup(df, state["_first"], by), state, by).drop("_first")

    def replacement(self, column: str) -> Column:
        return F.col("_first")[column]


@dataclass(frozen=True)
class NearestFrequent(ColumnStage):
    """Replace each number with the nearest value found in at least ``min_count`` training rows.

    Ties resolve to the smaller value. Frequent and input values are unioned and sorted, then forward- and
    backward-filled to find the neighbours on each side. This avoids a cross join.
    """

    min_count: int

    def learn(self, df: DataFrame, by: list[str]) -> State:
        return {name: _frequent(df, name, by, self.min_count) for name in self.inputs}

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        joined = lookup_all(
            df,
            [
                (self._nearest(df, state[name], name, by), [*by, name])
                for name in self.inputs
            ],
        )
        joined = joined.withColumns(
            {out: F.col(f"_nearest_{name}") for out, name in self.outputs.items()}
        )
        return joined.drop(*[f"_nearest_{name}" for name in self.inputs])

    @staticmethod
    def _nearest(
        df: DataFrame, frequent: DataFrame, column: str, by: list[str]
    ) -> DataFrame:
        value = F.col(column)
        lower = F.col("_below")
        upper = F.col("_above")
        non_null = df.where(value.isNotNull()).select(*by, column)
        merged = frequent.select(*by, column, value.alias("_frequent")).unionByName(
            non_null, allowMissingColumns=True
        )
        distinct_df = merged.groupBy(*by, column).agg(
            F.max("_frequent").alias("_frequent")
        )
        neighbours = Ordering([column], by).scan(
            distinct_df,
            {
                "_below": last_non_null("_frequent"),
                "_above": next_non_null("_frequent"),
            },
        )
        nearest = F.when(upper - value < value - lower, upper).otherwise(
            F.coalesce(lower, upper)
        )
        return neighbours.select(*by, column, nearest.alias(f"_nearest_{column}"))


@dataclass(frozen=True)
class PrefixGroups(Stage):
    """Group names by the longest prefix of up to ``depth`` words that they share with another name.

    Names with no shared prefix, or not seen during fitting, are left unchanged.
    """

    column: str
    output: str
    depth: int = 5

    def learn(self, df: DataFrame, by: list[str]) -> State:
        def get_prefix(n_words: Column) -> Column:
            return F.array_join(F.slice(F.split(self.column, " "), 1, n_words), " ")

        names = df.where(F.isnotnull(self.column)).select(*by, self.column).distinct()
        exploded = names.withColumn(
            "_depth", F.explode(F.sequence(F.lit(1), F.lit(self.depth)))
        )
        prefixes = pin(exploded.withColumn("_prefix", get_prefix(F.col("_depth"))))
        shared = with_group_stats(
            prefixes, [*by, "_depth", "_prefix"], {"_names": F.count("*")}
        ).where("_names > 1")
        groups = shared.groupBy(*by, self.column).agg(
            get_prefix(F.count("*").cast("int")).alias("_group")
        )
        return {"groups": groups}

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        joined = lookup(df, state["groups"], [*by, self.column])
        return joined.withColumn(self.output, F.coalesce("_group", self.column)).drop(
            "_group"
        )

    def lineage(self) -> dict[str, list[str]]:
        return {self.output: [self.column]}


@dataclass(frozen=True)
class MostFrequentParent(Stage):
    """Assign each row the most frequent ``parent`` for its ``child`` value, such as the brand of a model.

    Rows whose child is null or was not seen during fitting keep their original parent.
    """

    parent: str
    child: str
    output: str

    def learn(self, df: DataFrame, by: list[str]) -> State:
        modes = group_modes(
            df.where(F.isnotnull(self.child)), self.parent, [*by, self.child]
        )
        return {"parents": modes.select(*by, self.child, F.col("mode").alias("_usual"))}

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        joined = lookup(df, state["parents"], [*by, self.child])
        return joined.withColumn(self.output, F.coalesce("_usual", self.parent)).drop(
            "_usual"
        )

    def lineage(self) -> dict[str, list[str]]:
        return {self.output: [self.parent, self.child]}
