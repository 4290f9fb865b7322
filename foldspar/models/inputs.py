"""Conversion of a learner's input columns into its design matrix."""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import quoted
from foldspar.functions.statistics import population_std
from foldspar.operators.materialize import collect_bounded
from foldspar.operators.matrices import to_matrix
from foldspar.operators.reshape import melt
from foldspar.session import run_concurrently
from foldspar.sources.saved import Saveable

# Limit on collected statistics (models x inputs, or models x indicator columns). Neither depends on the row count.
_MAX_STATISTICS = 1_000_000

MAX_INDICATORS = 2000


@dataclass(frozen=True)
class Inputs(Saveable):
    """A learner's input columns.

    ``numeric`` columns are imputed with the training mean if ``fill`` is set, and standardised if ``standardise``
    is set. ``categorical`` columns are one-hot encoded over their training values, so they suit small, fixed sets
    such as weekdays; more than ``MAX_INDICATORS`` values raise an error. If cardinality grows with the data, use
    a ``TargetEncoder``, or ``LeafwiseTrees`` or ``GeneralisedLinear``, which keep all categories in a DataFrame.
    ``interactions`` maps a categorical column to numeric columns that get a separate slope per category. ``vectors``
    are array columns, used as is.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    vectors: Sequence[str] = ()
    interactions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    standardise: bool = True
    fill: bool = True

    def columns(self) -> list[Column]:
        """Return the input columns, cast to the types that :meth:`Design.matrix` expects."""
        dtypes = {
            "double": self.numeric,
            "string": self.categorical,
            "array<double>": self.vectors,
        }
        return [
            F.expr(f"CAST({quoted(n)} AS {dtype}) AS {quoted(n)}")
            for dtype, cols in dtypes.items()
            for n in cols
        ]

    def fit(self, examples: DataFrame, group: str) -> dict[Hashable, "Design"]:
        """Fit one design per group, using only that group's rows."""
        stats, categories = run_concurrently(
            examples.sparkSession,
            lambda: self._moments(examples, group),
            lambda: self._values(examples, group),
        )
        return {
            key: Design(
                self,
                mean=[group_stats[name].mean or 0.0 for name in self.numeric],
                scale=[group_stats[name].std or 1.0 for name in self.numeric],
                categories={name: categories[key, name] for name in self.categorical},
                vector_widths=[
                    round(group_stats[name].mean or 0) for name in self.vectors
                ],
            )
            for key, group_stats in stats.items()
        }

    def _moments(self, examples: DataFrame, group: str) -> dict[Hashable, dict]:
        """Compute the per-group mean and standard deviation of each numeric column and each vector's length.

        If there are no such columns, a constant placeholder keeps every group in the result.
        """
        exprs = {name: F.col(name) for name in self.numeric} | {
            name: F.array_size(name) for name in self.vectors
        }
        grouped = melt(examples, exprs or {"constant": F.lit(0.0)}, [group]).groupBy(
            group, "column_name"
        )
        mean = F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean")
        stats = defaultdict(dict)
        for row in collect_bounded(
            grouped.agg(mean, population_std("value").alias("std")),
            "means",
            _MAX_STATISTICS,
        ):
            stats[row[group]][row.column_name] = row
        return stats

    def _values(
        self, examples: DataFrame, group: str
    ) -> dict[tuple[Hashable, str], list]:
        categories = defaultdict(list)
        if self.categorical:
            distinct = melt(examples, self.categorical, [group]).distinct()
            for key, name, value in sorted(
                collect_bounded(distinct, "indicator columns", _MAX_STATISTICS),
                key=repr,
            ):
                categories[key, name].append(value)
                if len(categories[key, name]) > MAX_INDICATORS:
                    raise ValueError(
                        f"{name} has over {MAX_INDICATORS} values; use a TargetEncoder or a sparse model"
                    )
        return categories


@dataclass(frozen=True)
class Design(Saveable):
    """:class:`Inputs` with the statistics fitted on one training set."""

    inputs: Inputs
    mean: Sequence[float]
    scale: Sequence[float]
    categories: Mapping[str, Sequence[str | None]]
    vector_widths: Sequence[int]

    def scaled(self, index: int, values: np.ndarray) -> np.ndarray:
        """Impute and standardise the values of the numeric input at ``index``, as configured."""
        imputed = np.where(
            np.isfinite(values),
            values,
            self.mean[index] if self.inputs.fill else np.nan,
        )
        return (
            (imputed - self.mean[index]) / self.scale[index]
            if self.inputs.standardise
            else imputed
        )

    def matrix(self, batch: pa.RecordBatch | Mapping[str, pa.Array]) -> np.ndarray:
        """Build the design matrix for a batch. Entries are finite, or NaN where nulls are not imputed."""
        numeric = {
            name: self.scaled(i, batch[name].to_numpy(zero_copy_only=False))
            for i, name in enumerate(self.inputs.numeric)
        }
        columns = list(numeric.values())
        for name, values in self.categories.items():
            codes = pc.index_in(
                batch[name], pa.array(values, batch[name].type)
            ).fill_null(-1)
            one_hot = (
                np.arange(len(values), dtype=np.int32)[:, None] == codes.to_numpy()
            )
            columns += [
                one_hot,
                *(
                    one_hot * numeric[other]
                    for other in self.inputs.interactions.get(name, ())
                ),
            ]
        for name, width in zip(self.inputs.vectors, self.vector_widths, strict=True):
            columns.append(np.nan_to_num(to_matrix(batch[name], width)).T)
        return np.vstack(columns, dtype=float).T

    def numbers(self, batch: pa.RecordBatch, row_idx: np.ndarray) -> np.ndarray:
        """Return the numeric features of the selected rows, which are the leading columns of the design matrix."""
        columns = enumerate(
            batch[name].take(row_idx).to_numpy(zero_copy_only=False)
            for name in self.inputs.numeric
        )
        return np.reshape(
            [self.scaled(i, values) for i, values in columns], (-1, len(row_idx))
        ).T

    def indicators(
        self, encoded: Mapping[str, pa.DictionaryArray], row_idx: np.ndarray
    ) -> list[np.ndarray]:
        """Return the one-hot column index of each selected row, for each categorical input.

        Unseen values map to one past the last column. This avoids materialising a mostly zero matrix, and only
        applies to designs with just numeric and categorical inputs.
        """
        offsets = np.cumsum(
            [len(self.inputs.numeric), *map(len, self.categories.values())]
        )
        col_idx = []
        for (name, values), offset in zip(
            self.categories.items(), offsets, strict=False
        ):
            distinct = encoded[name].dictionary
            codes = (
                pc.index_in(distinct, pa.array(values, distinct.type))
                .fill_null(-1)
                .to_numpy()
            )
            col_idx.append(
                np.where(codes < 0, offsets[-1], offset + codes)[
                    encoded[name].indices.to_numpy()[row_idx]
                ]
            )
        return col_idx

    def features(self) -> list[tuple[str, str]]:
        """Return the feature name and source column of each design matrix column."""
        features = [(name, name) for name in self.inputs.numeric]
        for name, values in self.categories.items():
            for suffix in [
                "",
                *(f" * {other}" for other in self.inputs.interactions.get(name, ())),
            ]:
                features += [(f"{name}={value}{suffix}", name) for value in values]
        for name, width in zip(self.inputs.vectors, self.vector_widths, strict=True):
            features += [(f"{name}[{i}]", name) for i in range(width)]
        return features
