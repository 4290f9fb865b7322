"""Text column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.numeric import quoted

# In Java regexes, whitespace matches only the ASCII space and code points 9 to 13.
WORD = r"\S+"
WHITE_SPACE = r"\s+"


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Extract all leftmost, non-overlapping matches of a regex."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, word_pattern: str = WORD) -> Column:
    """Return the number of words as a bigint."""
    return F.regexp_count(text, F.lit(word_pattern)).cast("bigint")


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return F.regexp_replace(text, WHITE_SPACE, "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines a named column wherever it is used, including in higher-order function lambdas and
    filters. Without this binding, an array of words would be recomputed for each of its elements.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
