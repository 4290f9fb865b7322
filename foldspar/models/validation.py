"""Models and their preprocessing, fitted once or for every cross-validation split.

The ``fold`` column identifies the split that holds each row out: either a number, or an array with one flag per
split for repeated hold-out samples. Rows with a null fold are in every training set. Instead of looping over
splits, each row is replicated for the splits that train on it, and all fitting is grouped by split.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldspar.functions.numeric import constant
from foldspar.models.learners import Callback, Learner
from foldspar.operators.materialize import is_file_scan, pin, spread
from foldspar.operators.projections import derive
from foldspar.operators.stages import Chain, Fitted, Stage, State
from foldspar.operators.target_encoding import TargetEncoder
from foldspar.session import map_concurrently
from foldspar.sources.saved import Saveable, load_or_build
from foldspar.sources.workspace import Workspace

FOLD = "fold"
SPLIT = "split"

# Flags each split's held-out rows for learners that monitor a validation set.
HELD_OUT = "_held_out"

# The split that trains on all rows. Its model is used to predict new data.
FINAL = -1

# Transforms training rows only, e.g. to filter them or derive the label. Must handle each SPLIT independently.
Hook = Callable[[DataFrame], DataFrame]


def held_out(df: DataFrame, split: Column | None = None) -> Column:
    """Return whether each row is held out by ``split``, which defaults to the row's ``split`` column."""
    split = F.col(SPLIT) if split is None else split
    if FOLD not in df.columns:
        return F.lit(False)
    if isinstance(df.schema[FOLD].dataType, ArrayType):
        return F.coalesce(F.get(FOLD, split), F.lit(False))
    return F.col(FOLD).eqNullSafe(split)


def explode_splits(df: DataFrame, splits: Sequence[int]) -> DataFrame:
    """Repeat every row once per split."""
    return df.withColumn(SPLIT, F.explode(constant(list(splits), "array<int>")))


@dataclass(frozen=True)
class Model(Saveable):
    """A pipeline of preprocessing, a learner and postprocessing, applied in the order described below.

    ``derive`` adds columns from SQL expressions. ``encoders`` and ``stages`` are fitted on each training set,
    and a training row's encoding also excludes its own fold. ``finish`` adds SQL expressions after the
    learner, typically to invert the label transform, and may reference any column.
    """

    learner: Learner
    derive: Mapping[str, str] = field(default_factory=dict)
    encoders: Sequence[TargetEncoder] = ()
    stages: Sequence[Stage] = ()
    finish: Mapping[str, str] = field(default_factory=dict)

    def fit(self, df: DataFrame, hooks: Sequence[Hook] = ()) -> "Predictor":
        """Fit on all rows."""
        return self.fit_splits(df, [FINAL], hooks)[0]

    def fit_stored(
        self, df: DataFrame, workspace: Workspace, name: str, refit: bool = False
    ) -> "Predictor":
        """Load the predictor from the workspace, fitting it first unless one with the same settings is stored."""
        return load_or_build(
            workspace, name, lambda: self.fit(df), recipe=self, rebuild=refit
        )

    def fit_splits(
        self,
        df: DataFrame,
        splits: Sequence[int],
        hooks: Sequence[Hook] = (),
        callback: Callback | None = None,
    ) -> tuple["Predictor", DataFrame]:
        """Fit one model per split on that split's training rows.

        Also returns the output of :meth:`Predictor.prepare`, so it can be scored without repeating the joins.
        """
        for encoder in self.encoders:
            if encoder.fold != FOLD or max(splits, default=FINAL) >= encoder.folds:
                raise ValueError(
                    f"a target encoder must be cross-fitted over all the folds in the column {FOLD!r}"
                )
        derived_df = derive(df, self.derive)
        nested_encoders = [replace(encoder, nested=True) for encoder in self.encoders]
        encoders = map_concurrently(
            df.sparkSession, lambda encoder: encoder.fit(derived_df), nested_encoders
        )
        skip_prepare = is_file_scan(df) and not (self.derive or encoders)
        prepared_df = (
            df
            if skip_prepare
            else pin(_prepare(spread(df), self, encoders), compression="zstd")
        )

        exploded_df = explode_splits(prepared_df, splits)
        if encoders or hooks or self.stages or self.learner.watches_held_out:
            train_df = reduce(
                DataFrame.transform,
                hooks,
                _select_split_encodings(
                    exploded_df.filter(~held_out(exploded_df)), self
                ),
            )
        else:
            # Rows are identical across splits, so the learner can replicate them within its tasks.
            train_splits = F.filter(
                constant(list(splits), "array<int>"),
                lambda split: ~held_out(prepared_df, split),
            )
            train_df = prepared_df.withColumn(SPLIT, train_splits)
        stages = Chain(self.stages).fit(train_df, [SPLIT])
        if self.learner.watches_held_out:
            validation_df = _select_split_encodings(
                exploded_df.filter(held_out(exploded_df)), self
            ).withColumn(HELD_OUT, F.lit(True))
            train_df = train_df.unionByName(validation_df, allowMissingColumns=True)
        fitted_steps = [
            *stages.state["parts"],
            self.learner.fit(stages.transform(train_df), [SPLIT], callback),
        ]
        pipeline = Fitted(
            Chain([*self.stages, self.learner]), {"parts": fitted_steps}, [SPLIT]
        )
        return Predictor(self, list(splits), encoders, pipeline), prepared_df

    def input_names(self) -> dict[str, str]:
        """Map learner inputs to display names. Encodings are named after their key columns; others are unchanged."""
        key_names = {
            name: "__".join(columns)
            for encoder in self.encoders
            for name, columns in encoder.keys.items()
        }
        return {
            name: key_names.get(name, name)
            for name in self.learner.lineage()[self.learner.output]
        }


def _prepare(df: DataFrame, model: Model, encoders: Sequence[Fitted]) -> DataFrame:
    df = derive(df, model.derive)
    for encoder in encoders:
        df = encoder.transform(df)
    return df


def _select_split_encodings(df: DataFrame, model: Model) -> DataFrame:
    """Replace each array of nested encodings with the element for the row's split."""
    fold_counts = {
        name: encoder.folds for encoder in model.encoders for name in encoder.keys
    }
    return df.withColumns(
        {
            name: F.get(name, F.expr(f"if({SPLIT} = {FINAL}, {num_folds}, {SPLIT})"))
            for name, num_folds in fold_counts.items()
        }
    )


@dataclass(frozen=True)
class Predictor(Saveable):
    """A model fitted for a set of splits. A saved predictor contains everything needed for inference."""

    model: Model
    splits: Sequence[int]
    encoders: Sequence[Fitted]
    steps: Fitted

    @property
    def folds(self) -> list[int]:
        return [split for split in self.splits if split != FINAL]

    @property
    def learned(self) -> State:
        """The learner's fitted state, used to report coefficients and feature importances."""
        return self.steps.state["parts"][-1].state

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the learner's ``importance`` per ``split`` and ``feature``, summed over each column's encodings."""
        named_df = self.model.learner.importances(spark, self.learned).replace(
            self.model.input_names(), subset="feature"
        )
        return named_df.groupBy(SPLIT, "feature").agg(
            F.sum("importance").alias("importance")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add predictions from the model fitted on all rows."""
        return self.predict_prepared(explode_splits(self.prepare(df), [FINAL])).drop(
            SPLIT
        )

    def predict_per_fold(self, prepared_df: DataFrame) -> DataFrame:
        """Score every row with every fold model."""
        return self.predict_prepared(explode_splits(prepared_df, self.folds))

    def predict_out_of_fold(self, prepared_df: DataFrame) -> DataFrame:
        """Score each row with every fold model that held it out."""
        exploded_df = explode_splits(prepared_df, self.folds)
        return self.predict_prepared(exploded_df.filter(held_out(exploded_df)))

    def predict_in_fold(self, prepared_df: DataFrame) -> DataFrame:
        """Score each row with every fold model that was trained on it."""
        exploded_df = explode_splits(prepared_df, self.folds)
        return self.predict_prepared(exploded_df.filter(~held_out(exploded_df)))

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the preprocessing shared by all splits: derived columns and target encoder joins."""
        return _prepare(df, self.model, self.encoders)

    def learner_inputs(self, df: DataFrame) -> DataFrame:
        """Return the preprocessed input to the learner fitted on all rows."""
        encoded_df = _select_split_encodings(
            explode_splits(self.prepare(df), [FINAL]), self.model
        )
        return reduce(
            lambda acc, stage: stage.transform(acc),
            self.steps.state["parts"][:-1],
            encoded_df,
        ).drop(SPLIT)

    def predict_prepared(self, df: DataFrame) -> DataFrame:
        """Score each prepared row with the model identified by its ``split`` column."""
        return derive(
            self.steps.transform(_select_split_encodings(df, self.model)),
            self.model.finish,
        )
