"""Resumable cross-validation experiments with persisted results."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.models.learners import Callback
from foldspar.models.validation import FINAL, FOLD, SPLIT, Hook, Model, Predictor
from foldspar.session import run_concurrently
from foldspar.sources.saved import describe, load, save
from foldspar.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Aggregates predictions into one row of scores per fold.
Scorer = Callable[[DataFrame], DataFrame]


def per_fold_scorer(**scores: Column) -> Scorer:
    """Build a scorer from named aggregate expressions."""
    return lambda predictions: predictions.groupBy(FOLD).agg(
        *[score.alias(name) for name, score in scores.items()]
    )


class ExperimentResult(NamedTuple):
    """The outputs of an experiment, loaded from its workspace."""

    predictor: Predictor
    out_of_fold: DataFrame
    fold_scores: DataFrame
    test_predictions: DataFrame

    @property
    def predictions(self) -> DataFrame:
        """The union of the out-of-fold and test predictions."""
        return self.out_of_fold.unionByName(
            self.test_predictions, allowMissingColumns=True
        )


@dataclass(frozen=True)
class Experiment:
    """Configuration for cross-validating a model and persisting the results.

    ``columns`` are stored with the fold for every prediction, and must include those that ``score`` reads. Test
    rows are predicted by a model refitted on all rows and get a null fold. If ``bagged`` is set, they are
    predicted by every fold's model instead, for the caller to average. ``train_scores`` also scores each
    model on its own training rows to reveal overfitting. ``progress`` is called for each phase of the run, and
    ``callback`` for each split and training round.
    """

    model: Model
    folds: Sequence[int]
    columns: Sequence[str]
    score: Scorer
    hooks: Sequence[Hook] = ()
    bagged: bool = False
    train_scores: bool = False
    progress: Callable[[str], None] = log.info
    callback: Callback | None = None

    def run(
        self,
        workspace: Workspace,
        train_df: DataFrame,
        test_df: DataFrame,
        rerun: bool = False,
    ) -> ExperimentResult:
        """Run the experiment and store ``predictor``, ``out_of_fold``, ``fold_scores`` and ``test_predictions``.

        A completed run of the same model on the same folds is reused. Set ``rerun`` after changing the data,
        the hooks or the scorer, as those changes cannot be detected.
        """
        status = workspace.latest("status")
        fingerprint = describe(
            [self.model, self.folds, self.columns, self.bagged, self.train_scores]
        )
        if rerun or status is None or status.facts["finished"] != fingerprint:
            # Clear the completion marker so that tables that may come from different fits are not reused.
            workspace.write_facts("status", finished=None)
            self.progress(f"fitting {len(self.folds)} folds for {workspace.root.path}")
            splits = list(self.folds) if self.bagged else [*self.folds, FINAL]
            predictor, prepared_df = self.model.fit_splits(
                train_df, splits, self.hooks, self.callback
            )
            run_concurrently(
                workspace.spark,
                lambda: self._score_folds(workspace, predictor, prepared_df),
                lambda: self._predict_test(workspace, predictor, test_df),
            )
            workspace.write_facts("status", finished=fingerprint)
        self.progress(f"finished {workspace.root.path}")
        tables = [
            workspace.read(name)
            for name in ("out_of_fold", "fold_scores", "test_predictions")
        ]
        return ExperimentResult(load(workspace, "predictor"), *tables)

    def _score_folds(
        self, workspace: Workspace, predictor: Predictor, prepared_df: DataFrame
    ) -> None:
        self.progress(f"scoring the folds for {workspace.root.path}")
        columns = [F.col(SPLIT).alias(FOLD), *self.columns]
        scores = self.score(
            workspace.write(
                "out_of_fold",
                predictor.predict_out_of_fold(prepared_df).select(columns),
            )
        )
        if self.train_scores:
            in_fold_scores = self.score(
                predictor.predict_in_fold(prepared_df).select(columns)
            )
            renames = {
                name: f"train_{name}" for name in in_fold_scores.columns if name != FOLD
            }
            scores = scores.join(in_fold_scores.withColumnsRenamed(renames), FOLD)
        workspace.write("fold_scores", scores)

    def _predict_test(
        self, workspace: Workspace, fitted: Predictor, test_df: DataFrame
    ) -> None:
        """Predict test rows with the saved and reloaded predictor, verifying that its files suffice for inference."""
        save(workspace, "predictor", fitted)
        predictor = load(workspace, "predictor")
        if self.bagged:
            predictions = predictor.predict_per_fold(
                predictor.prepare(test_df)
            ).withColumn(FOLD, F.col(SPLIT))
        else:
            predictions = predictor.predict(test_df).withColumn(
                FOLD, F.lit(None).cast("int")
            )
        available_columns = [
            name for name in self.columns if name in predictions.columns
        ]
        workspace.write(
            "test_predictions", predictions.select(FOLD, *available_columns)
        )
