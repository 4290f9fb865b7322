"""A persistent, extensible registry of named feature definitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldspar.operators.materialize import create_small_dataframe
from foldspar.operators.projections import derive
from foldspar.sources.saved import Saveable, load, save
from foldspar.sources.workspace import Workspace


@dataclass(frozen=True)
class Step(Saveable):
    """A feature definition: the column ``name``, computed by a SQL ``expression`` over the ``inputs`` columns."""

    name: str
    expression: str
    inputs: Sequence[str]
    description: str = ""


class FeatureRegistry:
    """A collection of feature steps, which may depend on each other and be registered in any order.

    The order of the steps determines the order of the output columns.
    """

    def __init__(self, steps: Iterable[Step] = ()):
        self.steps = {step.name: step for step in steps}

    @classmethod
    def load_or_create(
        cls, workspace: Workspace, name: str = "registry"
    ) -> "FeatureRegistry":
        return cls(load(workspace, name) if workspace.latest(name) else ())

    def save(self, workspace: Workspace, name: str = "registry") -> None:
        save(workspace, name, list(self.steps.values()))

    def add(self, step: Step) -> None:
        """Register a step, replacing any existing step with the same name."""
        self.steps[step.name] = step

    def remove(self, name: str) -> None:
        del self.steps[name]

    def reorder(self, step_names: Sequence[str]) -> None:
        """Move the named steps to the front, in the given order."""
        self.steps = {name: self.steps[name] for name in [*step_names, *self.steps]}

    def depths(self, columns: Iterable[str]) -> dict[str, int]:
        """Return the dependency depth of each column derivable from ``columns``, which have depth 0."""
        depths = dict.fromkeys(columns, 0)
        if conflicts := sorted(depths.keys() & self.steps.keys()):
            raise ValueError(f"steps {conflicts} would replace input columns")
        while ready := [
            s
            for s in self.steps.values()
            if s.name not in depths and depths.keys() >= set(s.inputs)
        ]:
            depths |= {
                step.name: 1 + max(map(depths.get, step.inputs), default=0)
                for step in ready
            }
        return depths

    def unresolved(self, columns: Iterable[str]) -> list[str]:
        """Return the names of steps that cannot run because of a missing input or a circular dependency."""
        depths = self.depths(columns)
        return [name for name in self.steps if name not in depths]

    def run(self, df: DataFrame) -> DataFrame:
        """Add a column for every resolvable step, using one projection per dependency depth."""
        input_cols = df.columns
        depths = self.depths(df.columns)
        resolved_steps = [step for step in self.steps.values() if step.name in depths]
        for depth in sorted({depths[step.name] for step in resolved_steps}):
            df = derive(
                df,
                {
                    step.name: step.expression
                    for step in resolved_steps
                    if depths[step.name] == depth
                },
            )
        return df.select(*input_cols, *[step.name for step in resolved_steps])

    def catalog(self, features_df: DataFrame) -> DataFrame:
        """Summarize the output of :meth:`run`, with one row per step and per input column that a step references."""
        input_cols = [name for name in features_df.columns if name not in self.steps]
        depths = self.depths(input_cols)
        referenced_cols = {name for step in self.steps.values() for name in step.inputs}
        records = [
            (name, "original", 0, None, None)
            for name in input_cols
            if name in referenced_cols
        ]
        records += [
            (
                name,
                "built" if name in depths else "unresolved",
                depths.get(name),
                name,
                step.expression,
            )
            for name, step in self.steps.items()
        ]
        schema = "feature string, status string, depth int, source_step string, expression string"
        numeric_cols = {
            field.name
            for field in features_df.schema
            if isinstance(field.dataType, NumericType)
        }
        stat_structs = [
            F.struct(
                F.lit(name).alias("feature"),
                F.count_if(F.isnull(name)).alias("nulls"),
                F.count(name).alias("non_nulls"),
                (F.min(name) if name in numeric_cols else F.lit(None))
                .cast("double")
                .alias("min_value"),
                (F.max(name) if name in numeric_cols else F.lit(None))
                .cast("double")
                .alias("max_value"),
            )
            for name in features_df.columns
        ]
        stats_df = features_df.agg(F.array(*stat_structs).alias("entries")).select(
            F.inline("entries")
        )
        return create_small_dataframe(features_df.sparkSession, records, schema).join(
            stats_df, "feature", "left"
        )
