"""Row-wise statistics over array columns. The arrays must not contain null elements."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.numeric import ColumnOrName, column, constant


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``body``. Inlined in a lambda, it would be evaluated once per element."""
    return F.transform(F.array(value), body)[0]


def vector_sum(
    values: ColumnOrName, term_fn: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``term_fn`` to each element and sum the results."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + term_fn(x))


def vector_dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of the same length."""
    return vector_sum(F.zip_with(left, right, lambda x, y: x * y))


def _central_moment(values: ColumnOrName, order: int) -> Column:
    size = F.array_size(values)
    return (
        _let(
            vector_sum(values) / size,
            lambda mean: vector_sum(values, lambda x: (x - mean) ** order),
        )
        / size
    )


def _zero_if_constant(values: ColumnOrName, statistic: Column) -> Column:
    low = F.array_min(values)
    high = F.array_max(values)
    return F.when(low < high, statistic).when(low == high, 0.0)


def vector_std(values: ColumnOrName) -> Column:
    """Return the sample standard deviation of the elements, or 0 if they are all equal."""
    n = F.array_size(values)
    return _zero_if_constant(values, F.sqrt(_central_moment(values, 2) * n / (n - 1)))


def vector_skewness(values: ColumnOrName) -> Column:
    """Return the bias-corrected sample skewness of the elements, or 0 if they are all equal."""
    n = F.array_size(values)
    biased_skewness = F.try_divide(
        _central_moment(values, 3), _central_moment(values, 2) ** 1.5
    )
    return _zero_if_constant(
        values, biased_skewness * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    )


def vector_ranks(values: ColumnOrName) -> Column:
    """Replace each element with its one-based ascending rank. Ties get their average rank."""

    def compute_ranks(sorted_arrays: Column) -> Column:
        asc, desc = sorted_arrays[0], sorted_arrays[1]
        return F.transform(
            values,
            lambda x: (
                F.array_position(asc, x)
                + F.array_size(asc)
                + 1
                - F.array_position(desc, x)
            )
            / 2,
        )

    return _let(
        F.array(F.sort_array(values), F.sort_array(values, asc=False)), compute_ranks
    )


def rank_correlation(left_ranks: ColumnOrName, right_ranks: ColumnOrName) -> Column:
    """Return the Pearson correlation of two :func:`vector_ranks` arrays, or null if either is constant.

    Ranks are multiples of 0.5 with a known mean, so these sums are exact.
    """

    def correlate(pair: Column) -> Column:
        n = F.array_size(pair[0]).cast("double")
        mean_correction = n * (n + 1) * (n + 1) / 4
        left_sum_sq, right_sum_sq = (
            vector_sum(pair[side], lambda x: x * x) - mean_correction for side in (0, 1)
        )
        return F.try_divide(
            vector_dot(pair[0], pair[1]) - mean_correction,
            F.sqrt(left_sum_sq * right_sum_sq),
        )

    return _let(F.array(left_ranks, right_ranks), correlate)


def vector_spearman(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Spearman correlation of two arrays, or null if either is constant."""
    return rank_correlation(vector_ranks(left), vector_ranks(right))


def softmax(scores: ColumnOrName) -> Column:
    """Return probabilities proportional to the exponentials of the scores."""
    weights = _let(
        F.array_max(scores),
        lambda max_score: F.transform(scores, lambda x: F.exp(x - max_score)),
    )
    return _let(
        weights,
        lambda w: _let(
            vector_sum(w), lambda total: F.transform(w, lambda x: x / total)
        ),
    )


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def label_position(label: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``labels``, or null if it is not found."""
    position = F.array_position(constant(list(labels), "array<string>"), column(label))
    return F.when(position > 0, position - 1).cast("int")


def top_labels(scores: ColumnOrName, labels: Sequence[str], k: int) -> Column:
    """Return the top ``k`` labels by descending score, breaking ties by position in ``labels``."""
    ranked = F.sort_array(
        F.transform(
            scores, lambda x, i: F.struct((0.0 - x).alias("cost"), i.alias("at"))
        )
    )
    label_array = constant(list(labels), "array<string>")
    return F.transform(F.slice(ranked, 1, k), lambda entry: label_array[entry["at"]])


def reciprocal_rank(ranked: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return ``1 / rank`` of the actual label, or 0 if it is absent. The mean over rows is MAP@k."""
    rank = F.array_position(ranked, column(actual))
    return F.when(rank > 0, 1 / rank).when(rank == 0, 0.0)


def mean_vector(values: ColumnOrName, length: int) -> Column:
    """Aggregate a group's arrays into their element-wise mean."""
    return F.array(*[F.avg(column(values)[position]) for position in range(length)])
