"""Fit/transform pipeline stages that learn statistics from training data and apply them to any DataFrame.

A stage is an immutable configuration. Fitting returns a :class:`Fitted`, whose state consists of ordinary
DataFrames and can be saved with :mod:`foldspar.sources.saved`. Any stage can be fitted ``by`` groups, which
learns a separate state for each group, usually within the same Spark jobs. Cross-validation relies on this to fit
all its splits at once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import all_of
from foldspar.operators.materialize import (
    collect_bounded,
    is_file_scan,
    pin,
    create_small_dataframe,
)
from foldspar.session import map_concurrently
from foldspar.sources.saved import Saveable, load_or_build
from foldspar.sources.workspace import Workspace

State = dict[str, Any]

_MAX_SEPARATE_FITS = 100

CATALOG_SCHEMA = "feature string, output_column string, position int, stage string, sources array<string>"


class Stage(Saveable):
    """Base class for pipeline stages.

    Subclasses are frozen dataclasses that implement :meth:`apply` and, if stateful, :meth:`learn`.
    """

    # False if the stage ignores ``by``. It is then fitted once per group, so the number of groups must be small.
    handles_groups: ClassVar[bool] = True

    def learn(self, df: DataFrame, by: list[str]) -> State:
        """Compute the state for :meth:`apply`. Its DataFrames include the ``by`` columns and may be left lazy."""
        return {}

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        """Add or replace columns, preserving every row."""
        raise NotImplementedError

    def lineage(self) -> dict[str, list[str]]:
        """Map each output column to its source columns."""
        return {}

    def catalog(self, spark: SparkSession, state: State) -> DataFrame:
        """List the output features. ``position`` is set for features that are elements of an array column."""
        records = [
            (name, name, None, type(self).__name__, sources)
            for name, sources in self.lineage().items()
        ]
        return create_small_dataframe(spark, records, CATALOG_SCHEMA)

    def fit(self, df: DataFrame, by: Sequence[str] = ()) -> "Fitted":
        """Fit on ``df`` only and materialize the state, so the result no longer depends on ``df``."""
        if by and not self.handles_groups:
            return PerGroup(self).fit(df, by)
        state = self.learn(df, list(by))
        lazy_keys = [
            name
            for name, value in state.items()
            if isinstance(value, DataFrame) and not is_file_scan(value)
        ]
        materialized = map_concurrently(
            df.sparkSession, lambda name: pin(state[name]), lazy_keys
        )
        return Fitted(
            self, {**state, **dict(zip(lazy_keys, materialized, strict=True))}, list(by)
        )

    def fit_stored(
        self, df: DataFrame, workspace: Workspace, name: str, by: Sequence[str] = ()
    ) -> "Fitted":
        """Load the fitted stage from the workspace, first fitting and saving it if none has the same settings."""

        def build() -> Fitted:
            # Saving evaluates the state's DataFrames, so there is no need to materialize them first.
            stage = PerGroup(self) if by and not self.handles_groups else self
            return Fitted(stage, stage.learn(df, list(by)), list(by))

        return load_or_build(workspace, name, build, recipe=[self, by])


@dataclass(frozen=True)
class Fitted(Saveable):
    """A stage together with its fitted state."""

    stage: Stage
    state: State
    by: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.stage.apply(df, self.state, self.by)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """List each output feature with the stage and source columns that produce it."""
        return self.stage.catalog(spark, self.state)


@dataclass(frozen=True)
class ColumnStage(Stage):
    """A stage that transforms each column independently.

    ``columns`` is either a list of columns to overwrite or a mapping from output name to input name.
    """

    columns: Sequence[str] | Mapping[str, str]

    @property
    def outputs(self) -> dict[str, str]:
        return (
            dict(self.columns)
            if isinstance(self.columns, Mapping)
            else {name: name for name in self.columns}
        )

    @property
    def inputs(self) -> list[str]:
        return list(dict.fromkeys(self.outputs.values()))

    def lineage(self) -> dict[str, list[str]]:
        return {output: [source] for output, source in self.outputs.items()}


def output_column_mapping(
    columns: Sequence[str], prefix: str = "", suffix: str = ""
) -> dict[str, str]:
    """Build an output-to-input mapping so a :class:`ColumnStage` adds new columns without overwriting its inputs."""
    return {f"{prefix}{name}{suffix}": name for name in columns}


@dataclass(frozen=True)
class Chain(Stage):
    """A sequential pipeline in which each stage is fitted on the output of the previous stages."""

    stages: Sequence[Stage]

    def learn(self, df: DataFrame, by: list[str]) -> State:
        fitted_stages: list[Fitted] = []
        for stage in self.stages:
            df = fitted_stages[-1].transform(df) if fitted_stages else df
            fitted_stages.append(stage.fit(df, by))
        return {"parts": fitted_stages}

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        for fitted in state["parts"]:
            df = fitted.transform(df)
        return df

    def lineage(self) -> dict[str, list[str]]:
        """Trace each output column through intermediate columns back to the chain's input columns."""
        resolved: dict[str, list[str]] = {}
        for stage in self.stages:
            resolved |= {
                output: list(
                    dict.fromkeys(
                        root
                        for source in sources
                        for root in resolved.get(source, [source])
                    )
                )
                for output, sources in stage.lineage().items()
            }
        return resolved

    def catalog(self, spark: SparkSession, state: State) -> DataFrame:
        catalog_df = create_small_dataframe(spark, [], CATALOG_SCHEMA)
        for fitted in state["parts"]:
            catalog_df = catalog_df.unionByName(fitted.catalog(spark))
        return catalog_df


@dataclass(frozen=True)
class Parallel(Chain):
    """A pipeline whose stages are fitted concurrently on the same input and then applied in order."""

    def learn(self, df: DataFrame, by: list[str]) -> State:
        return {
            "parts": map_concurrently(
                df.sparkSession, lambda stage: stage.fit(df, by), self.stages
            )
        }


@dataclass(frozen=True)
class PerGroup(Stage):
    """Fit a stage once per group, concurrently. Meant for a small number of groups, such as cross-validation splits."""

    stage: Stage

    def learn(self, df: DataFrame, by: list[str]) -> State:
        group_keys = collect_bounded(
            df.select(*by).distinct(), "groups to fit separately", _MAX_SEPARATE_FITS
        )
        fits = map_concurrently(
            df.sparkSession,
            lambda key: self.stage.fit(df.filter(_in_group(by, key))),
            group_keys,
        )
        return {
            "groups": [list(key) for key in group_keys],
            "fits": fits or [self.stage.fit(df)],
        }

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        # With no groups, the state holds a single fit on empty input, which still adds the stage's output columns.
        group_filters = [_in_group(by, key) for key in state["groups"]] or [F.lit(True)]
        result_df = df.filter(all_of(~group_filter for group_filter in group_filters))
        for group_filter, fitted in zip(group_filters, state["fits"], strict=True):
            result_df = result_df.unionByName(
                fitted.transform(df.filter(group_filter)), allowMissingColumns=True
            )
        return result_df

    def lineage(self) -> dict[str, list[str]]:
        return self.stage.lineage()


def _in_group(by: Sequence[str], key: Sequence) -> Column:
    return all_of(
        F.col(name).eqNullSafe(value) for name, value in zip(by, key, strict=True)
    )
