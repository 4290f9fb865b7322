"""Column means and co-moments, and least squares regression based on them.

A single pass over the data produces a matrix whose size depends only on the number of columns. Any regression
on those columns, and its error on any other summarised dataset, can then be computed without another scan.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import all_known, all_of, weighted_sum
from foldspar.functions.statistics import varies
from foldspar.operators.joins import join_and_coalesce
from foldspar.operators.materialize import collect_bounded
from foldspar.operators.matrices import group_row_indices, sum_batches, to_matrix

# Directions in which the standardised inputs have less variance than this are treated as having zero variance.
RANK_TOLERANCE = 1e-12

# Target number of values sorted per task in a wide join. Tasks shrink to use idle cores, down to the minimum row count.
_NUMBERS_PER_TASK = 1 << 23
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class LinearFit:
    """A linear model ``target = intercept + inputs @ weights``, with columns given by their index in the moments."""

    inputs: list[int]
    target: int | list[int]
    intercept: float | np.ndarray
    weights: np.ndarray
    unique: bool

    def expression(self, columns: Sequence[str]) -> Column:
        """Build the prediction expression for a single target, given the names of the summarised columns."""
        return weighted_sum(
            {columns[i]: w for i, w in zip(self.inputs, self.weights, strict=True)},
            self.intercept,
        )


@dataclass(frozen=True)
class Moments:
    """Row count, column means and ``scatter`` matrix (the summed products of deviations from the means)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        # Subtract the first row so that a constant column gets an exact mean and exactly zero scatter.
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(matrix), matrix[0] + offset, shifted.T @ shifted)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two datasets (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / self.n)

    def least_squares(
        self, inputs: Sequence[int], target: int | list[int], ridge: float = 0.0
    ) -> LinearFit:
        """Fit a linear model with an intercept. ``ridge`` is the L2 penalty on the standardised weights.

        If the solution is not unique, return the one whose standardised weights have the minimum norm.
        """
        inputs = list(inputs)
        scale = np.where(self.std[inputs] > 0, self.std[inputs], 1.0)
        normal_matrix = self.scatter[np.ix_(inputs, inputs)] / np.outer(
            scale, scale
        ) + ridge * np.eye(len(inputs))
        eigvals, eigvecs = np.linalg.eigh(normal_matrix)
        nonzero = eigvals > RANK_TOLERANCE * self.n
        eigvecs = eigvecs[:, nonzero] / scale[:, None]
        weights = (eigvecs / eigvals[nonzero]) @ (
            eigvecs.T @ self.scatter[inputs][:, target]
        )
        return LinearFit(
            inputs,
            target,
            self.mean[target] - self.mean[inputs] @ weights,
            weights,
            bool(nonzero.all()),
        )

    def rmse(self, fit: LinearFit) -> float:
        """Return the RMSE of a single-target model on this dataset. The model may have been fitted on other data."""
        residual_weights = np.zeros(len(self.mean))
        residual_weights[fit.inputs] = -fit.weights
        residual_weights[fit.target] = 1.0
        bias = residual_weights @ self.mean - fit.intercept
        return float(
            np.sqrt(
                max(residual_weights @ self.scatter @ residual_weights, 0.0) / self.n
                + bias**2
            )
        )


def moments_by(
    rows: DataFrame, columns: Sequence[Column | str], group_col: Column | str
) -> dict[Hashable, Moments]:
    """Compute moments per group for a small number of groups, such as folds. Rows containing nulls are skipped.

    Array columns are expanded to one column per element.
    """

    def summarise_batch(batch: pa.RecordBatch) -> dict[Hashable, Moments]:
        batch = batch.filter(
            np.logical_and.reduce([np.asarray(c.is_valid()) for c in batch.columns[1:]])
        )
        matrix = np.hstack([to_matrix(values) for values in batch.columns[1:]])
        is_complete = ~np.isnan(matrix).any(axis=1)
        groups = (
            (key, indices[is_complete[indices]])
            for key, indices in group_row_indices(batch.column(0))
        )
        return {
            key: Moments.of(matrix[indices]) for key, indices in groups if len(indices)
        }

    selected_df = rows.select(group_col, *columns)
    return sum_batches(
        selected_df.toDF(*[f"_{i}" for i in range(len(selected_df.columns))]),
        summarise_batch,
        Moments,
    )


def moments(rows: DataFrame, columns: Sequence[Column | str]) -> Moments | None:
    """Return the moments of all complete rows, or None if there are none."""
    return moments_by(rows, columns, F.lit(0)).get(0)


def aligned_moments(
    tables: Sequence[DataFrame], key: str, group_col: str
) -> dict[Hashable, Moments]:
    """Join stored tables on ``key`` and apply :func:`moments_by` to all columns except ``key`` and ``group_col``.

    Each key must belong to the same group in every table. Wide tables are joined one group at a time to limit
    shuffle disk usage, in tasks small enough to sort in memory.
    """
    value_cols = [
        name for table in tables for name in table.drop(key, group_col).columns
    ]
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    group_moments = {}
    for value, count in collect_bounded(
        tables[0].groupBy(group_col).count().orderBy(group_col), "groups"
    ):
        num_tasks = max(
            count * len(value_cols) // _NUMBERS_PER_TASK + 1,
            min(count // _MIN_ROWS_PER_TASK, num_cores),
        )
        dfs = [
            df.filter(F.col(group_col).eqNullSafe(value))
            .drop(group_col)
            .repartition(num_tasks, key)
            for df in tables
        ]
        joined_df = join_and_coalesce([df.hint("merge") for df in dfs], [key], "inner")
        group_moments |= moments_by(
            joined_df,
            [F.array(*value_cols)],
            F.lit(value).cast(tables[0].schema[group_col].dataType),
        )
    return group_moments


def pool_moments(
    groups: Mapping[Hashable, Moments], exclude: Sequence[Hashable] = ()
) -> Moments | None:
    """Merge the moments of all groups except ``exclude``, such as a held-out fold. Return None if no groups remain."""
    included = [
        group_moments for key, group_moments in groups.items() if key not in exclude
    ]
    return sum(included[1:], included[0]) if included else None


def with_out_of_fold_fit(
    rows: DataFrame, inputs: Sequence[str], target: str, fold: str, output: str
) -> DataFrame:
    """Add an out-of-fold least squares prediction to each row, or null if the other folds are empty.

    The prediction is a plain column expression, so it can serve as the first stage of a residual model.
    """
    fold_moments = moments_by(rows, [*inputs, target], fold)
    prediction = F.lit(None).cast("double")
    for fold_id in fold_moments:
        if train_moments := pool_moments(fold_moments, [fold_id]):
            fit = train_moments.least_squares(range(len(inputs)), len(inputs))
            prediction = F.when(
                F.col(fold) == fold_id, fit.expression(inputs)
            ).otherwise(prediction)
    return rows.withColumn(output, prediction)


def group_least_squares(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    by: Sequence[str],
    min_rows: int = 0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit one small linear model per group, for any number of groups of any size.

    Returns ``n``, ``intercept``, ``weights`` in the order of ``inputs``, and ``r2``. The fit is null if the
    group has fewer than ``min_rows`` rows, or if an input is constant or collinear (the preceding inputs leave
    less than a fraction ``tolerance`` of its variance unexplained). Co-moments are aggregated before the
    shuffle, and the normal equations are solved with column expressions.
    """
    columns, n_inputs = [*inputs, target], len(inputs)
    pairs = list(combinations_with_replacement(range(n_inputs + 1), 2))
    equations_df = (
        rows.filter(all_known(*columns))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            all_of([F.count("*") >= min_rows, *map(varies, inputs)]).alias("_solvable"),
            varies(target).alias("_target_varies"),
            *[F.avg(name).alias(f"_mean{i}") for i, name in enumerate(columns)],
            *[
                F.covar_pop(columns[i], columns[j]).alias(f"_a{i}_{j}")
                for i, j in pairs
            ],
        )
    )
    equations_df = equations_df.withColumns(
        {
            f"_a{j}_{i}" if i < j else f"_variance{i}": F.col(f"_a{i}_{j}")
            for i, j in pairs
        }
    )
    # Gauss-Jordan elimination on the covariance matrix _a<row>_<column>, with the target in the last column.
    for k in range(n_inputs):
        updates = {
            "_solvable": f"_solvable AND _a{k}_{k} >= {tolerance!r}D * _variance{k}"
        }
        for j in range(k + 1, n_inputs + 1):
            ratio = f"try_divide(_a{k}_{j}, _a{k}_{k})"
            updates |= {
                f"_a{i}_{j}": ratio if i == k else f"_a{i}_{j} - _a{i}_{k} * {ratio}"
                for i in range(n_inputs + 1)
            }
        equations_df = equations_df.withColumns(
            {name: F.expr(sql) for name, sql in updates.items()}
        )
    weight_cols = [f"_a{i}_{n_inputs}" for i in range(n_inputs)]
    weighted_sum_sql = " + ".join(
        f"{weight} * _mean{i}" for i, weight in enumerate(weight_cols)
    )
    return equations_df.select(
        *by,
        "n",
        F.expr(
            f"if(_solvable, _mean{n_inputs} - ({weighted_sum_sql}), null) AS intercept"
        ),
        F.expr(f"if(_solvable, array({', '.join(weight_cols)}), null) AS weights"),
        F.expr(
            f"if(_solvable AND _target_varies, 1 - try_divide(_a{n_inputs}_{n_inputs}, _variance{n_inputs}), null) AS r2"
        ),
    )
