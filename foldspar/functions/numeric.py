"""Arithmetic that propagates nulls and never raises on division by zero or out-of-domain input."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Use a linear scan for up to this many bin edges, and binary search for more.
_MAX_LINEAR_SEARCH_EDGES = 32


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call. ``F.lit`` needs one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def add_all(terms: Iterable[Column]) -> Column:
    """Return the sum of the columns, or null if any of them is null."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_known(*values: ColumnOrName) -> Column:
    """Check that all values are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return all_of(F.isnotnull(value) for value in values)


def weighted_sum(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return the weighted sum of the named columns plus ``intercept``."""
    terms = [f"{float(weight)!r}D * {quoted(name)}" for name, weight in weights.items()]
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def clip(
    value: ColumnOrName,
    low: Column | float | None = None,
    high: Column | float | None = None,
) -> Column:
    """Clip a value to a range. Null values stay null, and null bounds are ignored."""
    value = column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def rescale(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip to ``[low, high]`` and min-max scale to ``[0, 1]``."""
    return (clip(value, low, high) - low) / (high - low)


def round_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even in floating point, which is far cheaper per row than the decimal-based ``F.bround``."""
    scale = 10.0**digits
    return F.rint(column(value) * scale) / scale + 0.0


def logit(probability: ColumnOrName) -> Column:
    """Return the log odds of a probability, or null outside the open interval (0, 1)."""
    probability = column(probability)
    return F.log(F.try_divide(probability, 1 - probability))


def expit(log_odds: ColumnOrName) -> Column:
    """Return the logistic sigmoid, the inverse of :func:`logit`."""
    return 1 / (1 + F.exp(-column(log_odds)))


def bin_index(
    value: ColumnOrName, edges: Column | Sequence[float], closed: str = "right"
) -> Column:
    """Return a value's zero-based bin index given ascending inner edges, or null for a null value.

    ``closed="right"`` puts a value equal to an edge in the bin below it, ``"left"`` in the bin above.
    The outer bins are unbounded. Pass an array column as ``edges`` to use different edges per row.
    """
    value = column(value)
    is_past_edge = {"right": operator.gt, "left": operator.ge}[closed]
    if not isinstance(edges, Column):
        if len(edges) <= _MAX_LINEAR_SEARCH_EDGES:
            start = F.when(value.isNotNull(), 0)
            return add_all(
                [start, *(is_past_edge(value, edge).cast("int") for edge in edges)]
            )
        edges = constant(list(edges), "array<double>")

    def advance_search(index: Column, bit: Column) -> Column:
        probe = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(is_past_edge(value, F.get(edges, probe - 1)), probe).otherwise(
            index
        )

    top_bit = F.ceil(F.log2(F.array_size(edges) + 1)).cast("int")
    return F.when(
        value.isNotNull(),
        F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), advance_search),
    )
