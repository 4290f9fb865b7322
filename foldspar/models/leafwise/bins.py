"""Feature binning: quantile bins for numeric columns and an index lookup table for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.models.inputs import Inputs
from foldspar.operators.joins import lookup_all
from foldspar.operators.materialize import (
    collect_bounded,
    pin,
    release,
    create_small_dataframe,
)
from foldspar.operators.ordering import MAX_UNSPLIT_ROWS, Ordering
from foldspar.operators.ranks import distribution, quantile_arrays
from foldspar.operators.reshape import melt
from foldspar.session import run_concurrently
from foldspar.sources.saved import Saveable

# Every column reserves the MISSING bin. Categorical columns also reserve UNSEEN, and their values are indexed after it.
MISSING = 0
UNSEEN = 1

BINNED = "_binned"


def _quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> list[np.ndarray]:
    if not columns:
        return []
    finite_df = melt(df, columns).filter("abs(value) < double('inf')")
    probs = [i / n_bins for i in range(n_bins + 1)]
    quantiles_df = quantile_arrays(
        distribution(finite_df, "value", ["column_name"]),
        "value",
        probs,
        ["column_name"],
    )
    quantiles = dict(collect_bounded(quantiles_df, "numeric inputs"))
    return [np.unique(quantiles.get(name, [])) for name in columns]


def _index_categories(
    df: DataFrame, columns: Sequence[str], min_rows: int
) -> tuple[DataFrame, list[int]]:
    if not columns:
        return (
            create_small_dataframe(
                df.sparkSession, [], "feature string, value string, bin bigint"
            ),
            [],
        )
    counts_df = (
        melt(df, columns, name="feature")
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .count()
    )
    frequent_df = pin(counts_df.filter(F.col("count") >= min_rows).drop("count"))
    sizes = dict(
        collect_bounded(frequent_df.groupBy("feature").count(), "category inputs")
    )
    indexed_df = Ordering(
        ["value"], ["feature"], max(sizes.values(), default=0) > MAX_UNSPLIT_ROWS
    ).number(frequent_df, "bin")
    lookup_df = pin(indexed_df.withColumn("bin", F.col("bin") + UNSEEN))
    release(frequent_df)
    return lookup_df, [sizes.get(name, 0) for name in columns]


@dataclass(frozen=True)
class Bins(Saveable):
    """Fitted feature bins. Numeric bin i covers ``(edges[i - 2], edges[i - 1]]``; non-finite values are missing.

    ``categories`` has the columns ``feature``, ``value`` and ``bin``. It stays a DataFrame to support any cardinality.
    """

    inputs: Inputs
    edges: Sequence[np.ndarray]
    categories: DataFrame
    category_counts: Sequence[int]

    @classmethod
    def fit(
        cls, df: DataFrame, inputs: Inputs, n_bins: int, min_category_rows: int
    ) -> "Bins":
        """Fit bins without using labels, so all folds can share them. Categories too rare to split on get no bin."""
        edges, (categories_df, cardinalities) = run_concurrently(
            df.sparkSession,
            lambda: _quantile_edges(df, inputs.numeric, n_bins),
            lambda: _index_categories(df, inputs.categorical, min_category_rows),
        )
        return cls(inputs, edges, categories_df, cardinalities)

    @property
    def features(self) -> list[str]:
        return [*self.inputs.numeric, *self.inputs.categorical]

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [count + 2 for count in [*map(len, self.edges), *self.category_counts]]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the ``BINNED`` struct of raw numeric values and categorical bin indices for :func:`bin_matrix`."""
        typed_cols = self.inputs.columns()
        n_numeric = len(self.edges)
        join_keys = {
            f"_text{i}": typed_cols[n_numeric + i]
            for i in range(len(self.category_counts))
        }
        lookups = [
            (
                self.categories.filter(F.col("feature") == name)
                .select("value", "bin")
                .toDF(key, f"{key}_bin"),
                [key],
            )
            for key, name in zip(join_keys, self.inputs.categorical, strict=True)
        ]
        bin_cols = [
            F.expr(
                f"if({key} IS NULL, {MISSING}, coalesce({key}_bin, {UNSEEN})) AS {key}"
            )
            for key in join_keys
        ]
        joined_df = lookup_all(
            df.withColumns(join_keys), lookups, parts_of=self.categories
        )
        return joined_df.select(
            *df.columns, F.struct(*typed_cols[:n_numeric], *bin_cols).alias(BINNED)
        )


def bin_matrix(prepared: pa.StructArray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return a batch's bin indices as a (feature, row) matrix with the smallest dtype that fits."""
    columns = [col.to_numpy(zero_copy_only=False) for col in prepared.flatten()]
    numeric_bins = [
        np.isfinite(col) * (col_edges.searchsorted(col) + 1)
        for col, col_edges in zip(columns, edges)
    ]
    matrix = np.array(numeric_bins + columns[len(edges) :])
    return matrix.astype(np.min_scalar_type(matrix.max(initial=0)))
