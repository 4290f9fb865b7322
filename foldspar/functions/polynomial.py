"""Families of generated features. Each is a mapping of feature name to SQL, in lexicographic term order.

A term with a null input, a zero divisor, or a logarithm or root of a non-positive number is null.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement, permutations, product

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.numeric import quoted

Terms = dict[str, str]


def _product_name(factors: Sequence[str]) -> str:
    return "_mul_".join(factors)


def _product_sql(factors: Sequence[str]) -> str:
    return " * ".join(f"double({quoted(factor)})" for factor in factors) or "1D"


def _quotient_sql(numerator: Sequence[str], denominator: Sequence[str]) -> str:
    return f"try_divide({_product_sql(numerator)}, {_product_sql(denominator)})"


def _divide_by_sqrt_sql(numerator: Sequence[str], sqrt_col: str) -> str:
    return f"if({quoted(sqrt_col)} > 0, {_product_sql(numerator)} / sqrt({quoted(sqrt_col)}), null)"


def identity_terms(columns: Sequence[str]) -> Terms:
    """Generate ``a``, cast to double, for each column."""
    return {a: _product_sql([a]) for a in columns}


def reciprocals(columns: Sequence[str]) -> Terms:
    """Generate ``1 / a`` for each column."""
    return {f"{a}_inv": _quotient_sql([], [a]) for a in columns}


def logs(columns: Sequence[str]) -> Terms:
    """Generate ``ln(a)`` for each column."""
    return {f"{a}_log": f"ln({quoted(a)})" for a in columns}


def inverse_roots(columns: Sequence[str]) -> Terms:
    """Generate ``1 / sqrt(a)`` for each column."""
    return {f"{a}_inv_sqrt": _divide_by_sqrt_sql([], a) for a in columns}


def product_terms(
    columns: Sequence[str], degree: int = 2, powers: bool = True
) -> Terms:
    """Generate products of ``degree`` columns. With ``powers``, a column may repeat within a product."""
    combine = combinations_with_replacement if powers else combinations
    return {
        _product_name(factors): _product_sql(factors)
        for factors in combine(columns, degree)
    }


def ratios(columns: Sequence[str]) -> Terms:
    """Generate ``a / b`` for each ordered pair of distinct columns."""
    return {
        f"{a}_div_{b}": _quotient_sql([a], [b]) for a, b in permutations(columns, 2)
    }


def product_ratios(columns: Sequence[str]) -> Terms:
    """Generate ``a * b / c``, where ``c`` differs from both ``a`` and ``b``."""
    terms = product(combinations_with_replacement(columns, 2), columns)
    return {
        f"{_product_name(pair)}_div_{c}": _quotient_sql(pair, [c])
        for pair, c in terms
        if c not in pair
    }


def ratio_products(columns: Sequence[str]) -> Terms:
    """Generate ``a / (b * c)``, where ``a`` differs from both ``b`` and ``c``."""
    terms = product(columns, combinations_with_replacement(columns, 2))
    return {
        f"{a}_div_{b}_div_{c}": _quotient_sql([a], [b, c])
        for a, (b, c) in terms
        if a not in (b, c)
    }


def root_ratios(columns: Sequence[str]) -> Terms:
    """Generate ``a / sqrt(b)`` for each ordered pair of columns, including self-pairs."""
    return {
        f"{a}_div_sqrt_{b}": _divide_by_sqrt_sql([a], b)
        for a, b in product(columns, repeat=2)
    }


def category_interaction_terms(
    columns: Sequence[str], condition: str, label: str
) -> Terms:
    """Multiply each column by a 0/1 indicator for the SQL ``condition``, then do the same for its negation."""
    predicates = {label: f"({condition})", f"not_{label}": f"not ({condition})"}
    return {
        f"{a}_if_{suffix}": f"{_product_sql([a])} * double({sql})"
        for suffix, sql in predicates.items()
        for a in columns
    }


def term_columns(terms: Terms) -> list[Column]:
    """Return one named column per term."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in terms.items()]


def term_arrays(families: Mapping[str, Terms]) -> list[Column]:
    """Return one array column per feature family, to be selected in the same projection.

    Whole-stage code generation would put hundreds of terms into one method, too large for the JVM
    to compile. A lambda anywhere in a projection makes Spark generate many short methods instead, which
    run faster, so the smallest family is wrapped in an identity ``transform``.
    """
    arrays = {
        name: f"array({', '.join(terms.values())})" for name, terms in families.items()
    }
    smallest = min(families, key=lambda name: len(families[name]))
    arrays[smallest] = f"transform({arrays[smallest]}, term -> term)"
    return [F.expr(sql).alias(name) for name, sql in arrays.items()]
