"""Store the fold scores and out-of-fold predictions of each model's best cross-validation run."""

from collections import defaultdict
from functools import reduce
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldspar.operators.joins import lookup
from foldspar.operators.materialize import collect_bounded, pin, create_small_dataframe
from foldspar.session import map_concurrently
from foldspar.sources.folders import Folder, ManagedFolder
from foldspar.sources.workspace import Workspace

_RUN_KEYS = ["model_name", "run_no"]
_MAX_FOLD_SCORES = 1_000_000
_TABLE_SCHEMAS = {
    "scores": "model_name string, run_no int, fold int, score double",
    "predictions": "model_name string, run_no int, fold int",
}

# Batches written by this application, keyed by unique batch name.
_WRITTEN: dict[str, ManagedFolder] = {}


class ExperimentStore:
    """A run store that writes tables first, then commits them with an atomic update to a small catalog.

    A model's scores and predictions are therefore replaced together, and an interrupted :meth:`offer` has
    no effect. Files of replaced or deleted runs are removed if any store instance in this application wrote
    them. Those left by earlier applications are never read again and are listed by :meth:`obsolete`.
    """

    def __init__(self, workspace: Workspace, greater_is_better: bool = False):
        self.workspace = workspace
        self.greater_is_better = greater_is_better

    def offer(self, predictions: DataFrame, score: Column, rerun: bool = False) -> None:
        """Evaluate runs in ``run_no`` order and store each model's best run by mean fold score.

        ``predictions`` must contain ``model_name``, ``run_no`` and ``fold``; ``score`` is an aggregate expression.
        A run replaces the stored run unless it scores worse with the same fold count, since scores from different
        fold counts are not comparable. Previously submitted runs are skipped unless ``rerun`` is set.
        """
        catalog = self._catalog()
        scores = pin(predictions.groupBy(*_RUN_KEYS, "fold").agg(score.alias("score")))
        run_scores = defaultdict(list)
        for row in collect_bounded(
            scores.filter("score IS NOT NULL"), "fold scores", _MAX_FOLD_SCORES
        ):
            run_scores[row.model_name, row.run_no].append(row.score)
        offered = {tuple(run) for run in catalog["offered"]}
        pending_runs = sorted(
            run_scores.keys() if rerun else run_scores.keys() - offered
        )

        best_runs: dict[str, dict] = {}
        for model, run_no in pending_runs:
            entry = {
                "run_no": run_no,
                "folds": len(run_scores[model, run_no]),
                "score": fmean(run_scores[model, run_no]),
            }
            if self._replaces(
                entry, best_runs.get(model) or catalog["models"].get(model)
            ):
                best_runs[model] = entry
        if best_runs:
            self._write(best_runs, {"scores": scores, "predictions": predictions})
        if pending_runs:
            self._commit(
                catalog,
                {**catalog["models"], **best_runs},
                sorted(offered | set(pending_runs)),
            )

    def models(self) -> list[str]:
        """List the models that have both scores and predictions stored."""
        return sorted(self._complete())

    def scores(self, model: str | None = None) -> DataFrame:
        """Return fold scores for the given model, or for all models by default."""
        return self._read("scores", model)

    def predictions(self, model: str | None = None) -> DataFrame:
        """Return out-of-fold predictions for the given model, or for all models by default."""
        return self._read("predictions", model)

    def summary(self) -> DataFrame:
        """Summarize the stored tables per model: run, number of ``folds``, mean ``score`` and row count ``n``."""
        scores = (
            self.scores()
            .groupBy(*_RUN_KEYS)
            .agg(F.count("*").cast("int").alias("folds"), F.avg("score").alias("score"))
        )
        return scores.join(
            self.predictions().groupBy(*_RUN_KEYS).agg(F.count("*").alias("n")),
            _RUN_KEYS,
        )

    def delete(self, model: str) -> None:
        """Remove a model and its run submission history from the catalog."""
        catalog = self._catalog()
        remaining_models = {
            name: entry for name, entry in catalog["models"].items() if name != model
        }
        self._commit(
            catalog,
            remaining_models,
            [run for run in catalog["offered"] if run[0] != model],
        )

    def obsolete(self) -> list[str]:
        """List run directories that the catalog no longer references, for external cleanup."""
        root = self.workspace.root
        entries = self._catalog()["models"].values()
        tables = [
            root / batch / table
            for batch in root.children()
            if batch.startswith("runs-")
            for table in _TABLE_SCHEMAS
        ]
        paths = {
            (table / name).path
            for table in tables
            for name in table.children()
            if name.startswith("slot=")
        }
        return sorted(
            paths
            - {
                self._folder(entry, table).path
                for entry in entries
                for table in _TABLE_SCHEMAS
            }
        )

    def _replaces(self, new: dict, old: dict | None) -> bool:
        if old is None or old["folds"] != new["folds"]:
            return True
        # Round so that runs with identical predictions tie regardless of floating-point summation order.
        score_diff = round(new["score"] - old["score"], 12)
        return score_diff >= 0 if self.greater_is_better else score_diff <= 0

    def _catalog(self) -> dict:
        latest = self.workspace.latest("catalog")
        return latest.facts if latest else {"models": {}, "offered": []}

    def _write(self, best_runs: dict[str, dict], tables: dict[str, DataFrame]) -> None:
        """Write the best runs in one pass, one partition per run, and record each location in its catalog entry."""
        batch = ManagedFolder(self.workspace.root, "runs")
        _WRITTEN[batch.name] = batch
        schemas = {key: table.schema.jsonValue() for key, table in tables.items()}
        for slot, entry in enumerate(best_runs.values()):
            entry.update(batch=batch.name, slot=slot, schemas=schemas)
        records = [
            (model, entry["run_no"], entry["slot"])
            for model, entry in best_runs.items()
        ]
        slots_df = create_small_dataframe(
            self.workspace.spark, records, "model_name string, run_no int, slot int"
        )
        map_concurrently(
            self.workspace.spark,
            lambda key: (batch / key).write_table(
                lookup(tables[key], slots_df, _RUN_KEYS, "inner"), ["slot"]
            ),
            tables,
        )

    def _commit(self, before: dict, models: dict[str, dict], offered: list) -> None:
        self.workspace.write_facts("catalog", models=models, offered=offered)
        for model, entry in before["models"].items():
            if models.get(model) != entry and entry["batch"] in _WRITTEN:
                for table in _TABLE_SCHEMAS:
                    _WRITTEN[entry["batch"]].remove(
                        f"{table}/slot={int(entry['slot'])}"
                    )

    def _folder(self, entry: dict, table: str) -> Folder:
        return self.workspace.root / entry["batch"] / table / f"slot={entry['slot']}"

    def _complete(self) -> dict[str, dict]:
        entries = self._catalog()["models"].items()
        return {
            name: entry
            for name, entry in entries
            if all(self._folder(entry, table).exists() for table in _TABLE_SCHEMAS)
        }

    def _read(self, table: str, model: str | None) -> DataFrame:
        entries = (
            self._complete().values() if model is None else [self._complete()[model]]
        )
        run_dfs = [
            self._folder(entry, table).read_table(
                StructType.fromJson(entry["schemas"][table])
            )
            for entry in entries
        ]
        if not run_dfs:
            return create_small_dataframe(
                self.workspace.spark, [], _TABLE_SCHEMAS[table]
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), run_dfs
        )
