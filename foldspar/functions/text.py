"""Extract numbers, codes and keys from free text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.numeric import ColumnOrName, all_known, column

DIGITS = r"\A[0-9]+\z"
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``F.trim`` removes spaces only."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def clean_name(name: ColumnOrName) -> Column:
    """Normalize a header to a column name: strip it and replace each remaining space or tab with an underscore."""
    return F.translate(strip(name), " \t", "__")


def parse_digits(
    text: ColumnOrName, ignore: Sequence[str] = (), data_type: str = "int"
) -> Column:
    """Parse text like ``$12,600`` after removing ``ignore`` substrings; null on other non-digits or overflow."""
    text = column(text)
    for substring in ignore:
        text = F.replace(text, F.lit(substring))
    return F.when(text.rlike(DIGITS), text.try_cast(data_type))


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return the first regex match, or null if there is none."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_numbers(text: ColumnOrName) -> Column:
    """Extract all sequences of ASCII digits as an array of doubles."""
    return F.regexp_extract_all(text, F.lit("[0-9]+"), 0).cast("array<double>")


def recode(
    value: ColumnOrName, mapping: Mapping, default: Column | str | float | None = None
) -> Column:
    """Look up a value in a small literal mapping, returning ``default`` for null or unmapped values."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *[F.lit(item) for pair in mapping.items() for item in pair]
    )
    return F.coalesce(F.try_element_at(lookup_map, column(value)), F.lit(default))


def encode_yes_no(answer: ColumnOrName, yes: str = "yes", no: str = "no") -> Column:
    """Encode yes as 1, no as -1 and anything else (including null) as 0, ignoring the answer's case."""
    return recode(F.lower(answer), {yes: 1, no: -1}, default=0)


def cross_key(
    values: Sequence[ColumnOrName], separator: str = "__", null_as: str | None = None
) -> Column:
    """Concatenate categories into a composite key. A null part makes the key null unless ``null_as`` replaces it."""
    parts = [
        F.coalesce(column(value).cast("string"), F.lit(null_as)) for value in values
    ]
    return F.when(all_known(*parts), F.concat_ws(separator, *parts))


def parse_code_labels(description: ColumnOrName) -> Column:
    """Parse ``(code, label)`` pairs from a description such as ``1 - by day 0 - after hours``."""
    entries = F.split(description, "(?<= )(?=[0-9]++ [-–] )")
    entry_pattern = r"(?s)\A([0-9]++) [-–] (.*)"
    pairs = F.transform(
        entries,
        lambda entry: F.struct(
            F.regexp_extract(entry, entry_pattern, 1).try_cast("bigint").alias("code"),
            strip(F.regexp_extract(entry, entry_pattern, 2)).alias("label"),
        ),
    )
    return F.filter(pairs, lambda pair: pair["code"].isNotNull())
