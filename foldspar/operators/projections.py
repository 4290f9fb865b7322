"""Stateless stages that let simple column transformations be chained and saved with fitted stages."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.text import encode_yes_no
from foldspar.operators.stages import ColumnStage, Stage, State


def derive(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using named SQL expressions, in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


@dataclass(frozen=True)
class Derive(Stage):
    """Derive columns from named SQL expressions. Each is evaluated against the input row, not the other results.

    Expressions can reference the names in ``parameters`` as constants. If ``keep_input`` is false, only the
    grouping and derived columns are returned.
    """

    expressions: Mapping[str, str]
    parameters: Mapping[str, object] = field(default_factory=dict)
    keep_input: bool = True

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        if self.parameters:
            if conflicts := set(self.parameters) & {*df.columns, *self.expressions}:
                raise ValueError(
                    f"parameters {sorted(conflicts)} are also column names"
                )
            df = df.withColumns(
                {name: F.lit(value) for name, value in self.parameters.items()}
            )
        derived_df = derive(df, self.expressions)
        return (
            derived_df.drop(*self.parameters)
            if self.keep_input
            else derived_df.select(*by, *self.expressions)
        )

    def lineage(self) -> dict[str, list[str]]:
        """Map each output to its SQL expression in place of its source columns."""
        return {name: [sql] for name, sql in self.expressions.items()}


@dataclass(frozen=True)
class Cast(ColumnStage):
    """Cast columns to ``data_type``. Values that cannot be cast become null."""

    data_type: str

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return df.withColumns(
            {
                output: F.col(name).try_cast(self.data_type)
                for output, name in self.outputs.items()
            }
        )


@dataclass(frozen=True)
class LowerCase(ColumnStage):
    """Convert strings to lowercase so that they compare case-insensitively."""

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return df.withColumns(
            {output: F.lower(name) for output, name in self.outputs.items()}
        )


@dataclass(frozen=True)
class MissingFlags(ColumnStage):
    """Add null indicator columns to preserve information that imputation would remove."""

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return df.withColumns(
            {output: F.isnull(name) for output, name in self.outputs.items()}
        )


@dataclass(frozen=True)
class Ternary(ColumnStage):
    """Encode yes as 1, no as -1, and anything else, including null, as 0."""

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return df.withColumns(
            {output: encode_yes_no(name) for output, name in self.outputs.items()}
        )


@dataclass(frozen=True)
class CleanNames(Stage):
    """Trim column names and replace each remaining space or tab with an underscore."""

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        return df.toDF(*[re.sub(r"[ \t]", "_", name.strip()) for name in df.columns])
