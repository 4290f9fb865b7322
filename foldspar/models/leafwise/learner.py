"""Leaf-wise gradient-boosted trees, trained for all folds in shared passes, and the resulting model tables.

Each row's binned features are stored once, alongside its score for every model. A pass needs no shuffle: Spark tasks
aggregate histograms, whose size depends on the number of bins rather than rows. For a categorical column, the driver
holds a few statistics per category per leaf, and tasks receive one bit per category per tree split.
"""

import math
from collections.abc import Generator, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from foldspar.models.leafwise.bins import BINNED, MISSING, Bins, bin_matrix
from foldspar.models.leafwise.growth import GrownTree, TreeGrower
from foldspar.models.leafwise.histograms import (
    TrainingTask,
    SplitNode,
    Grid,
    Histogram,
    Tree,
    add_trees,
)
from foldspar.models.learners import (
    Callback,
    Learner,
    Progress,
    group_key_column,
    explode_groups,
)
from foldspar.models.softmax import class_probabilities
from foldspar.models.validation import HELD_OUT
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import (
    collect_bounded,
    create_small_dataframe,
    spread,
)
from foldspar.operators.matrices import (
    Arrays,
    Blocks,
    from_matrix,
    membership_mask,
    group_row_indices,
)
from foldspar.operators.splits import DEFAULT_SEED
from foldspar.operators.stages import State
from foldspar.session import run_concurrently

# Every pass replays the trees added since the scores were stored. After this many replays, a refresh is worth its cost.
_REPLAYS_PER_REFRESH = 400

# Histograms are allocated and merged per block, so blocks must be large enough to amortise that overhead.
_BLOCK_ROWS = 1 << 16

# A conservative upper bound on residuals, as a multiple of the label range.
_RESIDUAL_RANGES = 4

_NODE_KEYS = ["split", "round_no", "node"]
_NODE_SCHEMA = """split int, round_no int, node int, n bigint, values array<double>,
    feature string, gain double, threshold double, left_bins binary, null_left boolean, left_child int"""
_HISTORY_SCHEMA = (
    "split int, round_no int, train_loss double, stop_loss double, rounds int"
)


def _bitset_to_indices(bitset: bytes) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(bitset, np.uint8), bitorder="little")
    )


@dataclass
class _TrainingRun:
    """Training state for one model. The blocks' scores already include the first ``stored`` of its ``trees``."""

    key: Hashable
    slot: int
    grid: Grid
    stored: int = 0
    trees: list[Tree] = field(default_factory=list)
    records: list[list[tuple]] = field(default_factory=list)
    losses: list[tuple[float | None, float | None]] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The earliest round with the lowest validation loss, or the last round if there are no validation rows."""
        validation_losses = [loss for _, loss in self.losses if loss is not None]
        return (
            int(np.argmin(validation_losses)) + 1
            if validation_losses
            else len(self.losses)
        )


@dataclass(frozen=True, kw_only=True)
class LeafwiseTrees(Learner):
    """Gradient-boosted trees that minimise squared error, or log loss if ``classes`` is set.

    The optional ``by`` column must be an integer column. ``categorical`` inputs of any cardinality need no encoding,
    and nulls need no imputation. Each tree samples ``row_share`` of the rows, by hashing the unique SQL expression
    ``row_id``, and ``column_share`` of the inputs. The same rows and ``seed`` give the same trees regardless of
    partitioning.

    Rows matching the SQL condition ``stop_on`` are used only for validation; ``HELD_OUT`` selects each split's held-out
    fold. Training stops early after ``patience`` rounds without a lower validation loss, and the model is truncated
    to the earliest best round.
    """

    classes: int = 0
    growth: TreeGrower = TreeGrower()
    max_rounds: int = 100
    learning_rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    bins: int = 254
    row_id: str = "id"
    seed: int = DEFAULT_SEED
    stop_on: str = "false"
    patience: int | None = None

    def __post_init__(self) -> None:
        if self.inputs.vectors or self.inputs.interactions or self.classes == 1:
            raise ValueError(
                "trees take numeric and categorical inputs only, and a classifier has two or more classes"
            )
        if not (
            0 < self.row_share <= 1
            and 0 < self.column_share <= 1
            and min(self.max_rounds, self.bins) > 0
        ):
            raise ValueError(
                "the shares must be above 0 and at most 1, and max_rounds and bins positive"
            )

    @property
    def watches_held_out(self) -> bool:
        return self.stop_on == HELD_OUT

    def examples(
        self, rows: DataFrame, by: list[str], *extra_cols: Column
    ) -> DataFrame:
        row_hash = F.expr(
            f"xxhash64({self.row_id if self.row_share < 1 else 0}) AS _row_hash"
        )
        return super().examples(
            rows,
            by,
            F.expr(f"({self.stop_on}) <=> true AS _stops"),
            row_hash,
            *extra_cols,
        )

    def teaching(self, examples: DataFrame) -> DataFrame:
        return examples.filter("NOT _stops")

    def learn(
        self, rows: DataFrame, by: list[str], callback: Callback | None = None
    ) -> State:
        spark = rows.sparkSession
        examples = self.examples(rows, by)
        label_aggs = [
            "min(double(_label)) AS low",
            "max(double(_label)) AS high",
            "count(*) AS n",
        ]
        label_stats_df = (
            explode_groups(self.teaching(examples))
            .groupBy("_group")
            .agg(*map(F.expr, label_aggs))
        )
        label_stats, bins = run_concurrently(
            spark,
            lambda: collect_bounded(label_stats_df, "models"),
            lambda: Bins.fit(
                self.teaching(examples),
                self.inputs,
                self.bins,
                self.growth.min_category_rows,
            ),
        )
        runs = [
            _TrainingRun(
                key, slot, Grid.for_sums(_RESIDUAL_RANGES * (high - low) or 1.0, n)
            )
            for slot, (key, low, high, n) in enumerate(label_stats)
        ]
        base_scores = (
            self._train(
                spread(examples), bins, label_stats, runs, callback or (lambda _: None)
            )
            if runs
            else []
        )
        cutoffs = [
            (run, run.best_round if self.patience else len(run.trees)) for run in runs
        ]
        nodes = [
            record
            for run, rounds in cutoffs
            for tree in run.records[:rounds]
            for record in tree
        ]
        history = [
            (run.key, i, *losses, rounds)
            for run, rounds in cutoffs
            for i, losses in enumerate(run.losses, 1)
        ]
        return {
            "bins": bins,
            "bases": {
                run.key: base_score
                for run, base_score in zip(runs, base_scores, strict=True)
            },
            "nodes": create_small_dataframe(spark, nodes, _NODE_SCHEMA),
            "history": create_small_dataframe(spark, history, _HISTORY_SCHEMA),
        }

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        base_scores = state["bases"]
        edges = state["bins"].edges
        num_outputs = max(self.classes, 1)
        forests = _load_forests(state["nodes"], state["bins"].features)

        @F.arrow_udf("array<double>")
        def predict(keys: pa.Array, prepared: pa.Array) -> pa.Array:
            bins = bin_matrix(prepared, edges)
            scores = np.full((num_outputs, len(keys)), np.nan)
            for key, indices in group_row_indices(keys):
                if key in base_scores:
                    scores[:, indices] = base_scores[key][:, None]
                    scores = add_trees(scores, forests[key], bins, indices)
            return from_matrix(
                (class_probabilities(scores) if num_outputs > 1 else scores).T
            )

        result = predict(group_key_column(by), BINNED)
        return (
            state["bins"]
            .prepare(rows)
            .withColumn(self.output, result if self.classes else result[0])
            .drop(BINNED)
        )

    def history(self, spark: SparkSession, state: State) -> DataFrame:
        """Return training and validation loss (RMSE or log loss) per model and round, with the retained round count."""
        return state["history"]

    def importances(self, spark: SparkSession, state: State) -> DataFrame:
        """Return each input column's fraction of the split gain in a model's retained trees, or 0 without splits."""
        zero_gains = [
            (key, name, 0.0)
            for key in state["bases"]
            for name in state["bins"].features
        ]
        gains = (
            state["nodes"]
            .filter("feature IS NOT NULL")
            .select("split", "feature", "gain")
        )
        gains = gains.union(
            create_small_dataframe(
                spark, zero_gains, "split int, feature string, gain double"
            )
        )
        gain_fraction = F.try_divide(
            F.sum("gain"), F.sum(F.sum("gain")).over(Window.partitionBy("split"))
        )
        return gains.groupBy("split", "feature").agg(
            F.coalesce(gain_fraction, F.lit(0.0)).alias("importance")
        )

    @staticmethod
    def export(state: State) -> DataFrame:
        """Return one row per tree node, with its sampled row count ``n``.

        An internal node routes a row to ``left_child`` if its value is at most ``threshold``, is in ``left_values``, or
        is null with ``null_left`` set. All other rows go to ``left_child + 1``. A leaf has one entry in ``values`` per
        output. A row's score is the model's base score plus the values of the leaves it reaches.
        """

        @F.arrow_udf("array<bigint>")
        def decode_bitsets(bitsets: pa.Array) -> pa.Array:
            return pa.array(
                map(_bitset_to_indices, bitsets.to_pylist()), pa.list_(pa.int64())
            )

        nodes = state["nodes"]
        is_categorical = F.col("feature").isin(*state["bins"].inputs.categorical)
        left_bin = F.explode_outer(decode_bitsets("left_bins")).alias("bin")
        left_bins_df = nodes.filter(is_categorical).select(
            *_NODE_KEYS, "feature", left_bin
        )
        decoded_df = lookup(left_bins_df, state["bins"].categories, ["feature", "bin"])
        left_values_df = decoded_df.groupBy(*_NODE_KEYS).agg(
            F.sort_array(F.collect_list("value")).alias("left_values")
        )
        return nodes.drop("left_bins").join(left_values_df, _NODE_KEYS, "left")

    def _train(
        self,
        examples: DataFrame,
        bins: Bins,
        labels: Sequence[Row],
        runs: Sequence[_TrainingRun],
        callback: Callback,
    ) -> np.ndarray:
        """Train each run in place and return the base scores, indexed by (model, output)."""
        edges = bins.edges
        keys = [run.key for run in runs]

        def to_arrays(batch: pa.RecordBatch) -> Arrays:
            return {
                "bins": bin_matrix(batch[BINNED], edges),
                "members": membership_mask(batch["_group"], keys),
                "labels": batch["_label"].to_numpy(),
                "stops": batch["_stops"].to_numpy(zero_copy_only=False),
                "row_hashes": batch["_row_hash"].to_numpy(),
            }

        select_exprs = [
            BINNED,
            "_group",
            "double(_label) AS _label",
            "_stops",
            "_row_hash",
        ]
        with Blocks(
            bins.prepare(examples).selectExpr(*select_exprs), to_arrays, _BLOCK_ROWS
        ) as blocks:
            base_scores = self._bases(
                blocks, [row.low for row in labels], [run.grid for run in runs]
            )
            blocks.update(
                lambda block: {
                    "scores": base_scores[:, :, None].repeat(
                        len(block["labels"]), axis=2
                    )
                }
            )
            _train_jointly(
                blocks, runs, [self._boost(run, bins, callback) for run in runs]
            )
        return base_scores

    def _bases(
        self, blocks: Blocks, min_labels: Sequence[float], grids: Sequence[Grid]
    ) -> np.ndarray:
        """Compute each model's base score: the mean label, or the log of the smoothed class counts."""
        num_classes = self.classes

        def aggregate_labels(block: Arrays) -> dict[str, np.ndarray]:
            labels = [
                block["labels"][group_mask & ~block["stops"]]
                for group_mask in block["members"]
            ]
            if num_classes:
                return {
                    "sums": np.array(
                        [
                            np.bincount(y.astype(int), minlength=num_classes)
                            for y in labels
                        ]
                    )
                }
            return {
                "sums": np.array(
                    [
                        [grid.snap(y - low).sum(), len(y)]
                        for y, low, grid in zip(labels, min_labels, grids)
                    ]
                )
            }

        sums = blocks.sum(aggregate_labels)["sums"]
        return (
            np.log(sums + 0.5)
            if num_classes
            else (min_labels + sums[:, 0] / sums[:, 1])[:, None]
        )

    def _boost(
        self, run: _TrainingRun, bins: Bins, callback: Callback
    ) -> Generator[TrainingTask, list[Histogram], None]:
        """Yield one model's training tasks. The first task of each round also computes the previous round's loss."""
        callback(Progress("start", run.key))
        num_features = max(round(self.column_share * len(bins.sizes)), 1)
        for round_no in count(1):
            round_seed = (self.seed, round_no)
            feature_ids = sorted(
                np.random.default_rng(round_seed)
                .permutation(len(bins.sizes))[:num_features]
                .tolist()
            )
            tree_builder = self.growth.grow(
                {feature: bins.sizes[feature] for feature in feature_ids},
                len(bins.edges),
            )
            task = TrainingTask(
                run.slot, (), run.grid, round_seed, self.row_share, next(tree_builder)
            )
            losses, *histograms = yield task
            if run.trees:
                run.losses.append(self._mean_losses(losses))
                callback(Progress("round", run.key, len(run.trees)))
                if len(run.trees) == self.max_rounds or len(
                    run.trees
                ) - run.best_round >= (self.patience or math.inf):
                    callback(Progress("end", run.key))
                    return
            try:
                while True:
                    _, *histograms = yield task._replace(
                        question=tree_builder.send(histograms)
                    )
            except StopIteration as stop:
                tree = stop.value
            values = self.learning_rate * np.array(
                [self.growth.steps(node.sums) for node in tree.nodes]
            )
            run.trees.append(Tree(tree.forks, values))
            run.records.append(
                [
                    (run.key, round_no, *node)
                    for node in _node_records(tree, values, bins)
                ]
            )

    def _mean_losses(self, losses: Histogram) -> tuple[float | None, float | None]:
        means = losses.sums[0] / losses.sums[1]
        loss_by_subset = dict(
            zip(losses.cells, means if self.classes else np.sqrt(means), strict=True)
        )
        return loss_by_subset.get(0), loss_by_subset.get(1)


def _train_jointly(
    blocks: Blocks, runs: Sequence[_TrainingRun], boosters: Sequence[Generator]
) -> None:
    """Train all models together. Each pass runs the next task of every unfinished model, regardless of its round."""
    pending = dict(enumerate(map(next, boosters)))
    replays = 0
    while pending:
        tasks = [
            task._replace(newer=runs[slot].trees[runs[slot].stored :])
            for slot, task in pending.items()
        ]
        replays += max(len(task.newer) for task in tasks)
        if replays > _REPLAYS_PER_REFRESH:
            _store_scores(blocks, tasks)
            replays = 0
            for run in runs:
                run.stored = len(run.trees)
            continue
        for slot, histograms in _compute_histograms(blocks, tasks).items():
            try:
                pending[slot] = boosters[slot].send(histograms)
            except StopIteration:
                del pending[slot]


def _compute_histograms(
    blocks: Blocks, tasks: Sequence[TrainingTask]
) -> dict[int, list[Histogram]]:
    def aggregate_block(block: Arrays) -> dict[tuple[int, int], Histogram]:
        return {
            (task.slot, i): histogram
            for task in tasks
            for i, histogram in enumerate(task.run(block))
        }

    merged = blocks.sum(aggregate_block, Histogram)
    return {
        slot: [merged[key] for key in keys]
        for slot, keys in groupby(sorted(merged), itemgetter(0))
    }


def _store_scores(blocks: Blocks, tasks: Sequence[TrainingTask]) -> None:
    def recompute_scores(block: Arrays) -> Arrays:
        updated_scores = {task.slot: task.scores(block) for task in tasks}
        return {
            "scores": np.array(
                [
                    updated_scores.get(slot, scores)
                    for slot, scores in enumerate(block["scores"])
                ]
            )
        }

    blocks.update(recompute_scores)


def _node_records(tree: GrownTree, values: np.ndarray, bins: Bins) -> Iterator[tuple]:
    left_children = {
        split_node.node: 2 * k - 1 for k, split_node in enumerate(tree.forks, 1)
    }
    for node_id, node in enumerate(tree.nodes):
        if node_id not in left_children:
            yield node_id, int(node.sums[-1]), values[node_id].tolist(), *[None] * 6
            continue
        gain, feature, left_bins, _ = node.split
        left_indices = _bitset_to_indices(left_bins)
        threshold = (
            bins.edges[feature][left_indices[-1] - 1]
            if feature < len(bins.edges)
            else None
        )
        split_fields = (
            bins.features[feature],
            gain,
            threshold,
            left_bins,
            bool(left_indices[0] == MISSING),
        )
        yield node_id, int(node.sums[-1]), None, *split_fields, left_children[node_id]


def _load_forests(
    nodes: DataFrame, features: Sequence[str]
) -> dict[Hashable, list[Tree]]:
    """Collect the node table and rebuild each model's trees. The row count is at most models * rounds * 2 * leaves."""
    forests = {}
    records = (
        nodes.toArrow()
        .sort_by([(name, "ascending") for name in _NODE_KEYS])
        .to_pylist()
    )
    for (key, _), [*tree_nodes] in groupby(records, itemgetter("split", "round_no")):
        internal = sorted(
            (node for node in tree_nodes if node["left_child"]),
            key=itemgetter("left_child"),
        )
        splits = [
            SplitNode(node["node"], features.index(node["feature"]), node["left_bins"])
            for node in internal
        ]
        zeros = [0.0] * len(tree_nodes[-1]["values"])
        forests.setdefault(key, []).append(
            Tree(splits, np.array([node["values"] or zeros for node in tree_nodes]))
        )
    return forests
