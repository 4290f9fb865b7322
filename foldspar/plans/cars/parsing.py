"""Parse the free-text fields of car listings into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.text import extract_first_match, parse_digits, recode

UNKNOWN = "Unknown"

# Units, currency symbols and separators allowed in a mileage or price.
NUMBER_FORMAT_TOKENS = [" mi.", "$", ","]

# Regex patterns for fuel phrases in engine descriptions. The valve count pattern also matches the rest of the text.
ENGINE_FUELS = [
    "Gasoline Fuel",
    "Flex Fuel Capability",
    "Diesel Fuel",
    "Gasoline/Mild Electric Hybrid",
    "Gas/Electric Hybrid",
    "Plug-In Electric/Gas",
    "Electric Fuel System",
    "(?<![0-9])[0-9]++V (?s:.*)",
    "DOHC Turbo",
    "Turbo",
]

# Map alternative spellings of automatic and manual transmissions to canonical values.
GEARBOX_ALIASES = {
    "AUTOMATIC": "A/T",
    "AT": "A/T",
    "MANUAL": "M/T",
    "MT": "M/T",
    "": UNKNOWN,
}

# The lookbehinds anchor matches to the start of a number or word, so matching takes linear time on long strings.
_NUMBER_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++)?"
_ENGINE_TYPE_PATTERN = (
    "(?<![^ ])[^ ]++(?= Cylinder Engine)|Electric Motor|(?<= )[VI][0-9]++(?= )"
)
_SPEEDS_PATTERN = r"\A([0-9]++)[- ]SPEED"


def _extract_number_before(unit_pattern: str) -> Column:
    return extract_first_match(
        "engine_text", f"{_NUMBER_PATTERN}(?={unit_pattern})"
    ).cast("double")


def parse_listings(listings: DataFrame) -> DataFrame:
    """Add numeric mileage and price, engine attributes, gearbox type and speed count, and a clean title flag."""
    transmission = F.trim(F.upper(F.coalesce("transmission", F.lit(""))))
    gearbox = F.trim(F.regexp_replace(transmission, _SPEEDS_PATTERN, ""))
    return listings.withColumns(
        {
            "miles": parse_digits("milage", NUMBER_FORMAT_TOKENS),
            "price_value": parse_digits("price", NUMBER_FORMAT_TOKENS),
            "hp": _extract_number_before("HP "),
            "displacement": _extract_number_before("L| Liter"),
            "engine_type": F.coalesce(
                extract_first_match("engine_text", _ENGINE_TYPE_PATTERN), F.lit(UNKNOWN)
            ),
            "engine_fuel": F.coalesce(
                extract_first_match("engine_text", "|".join(ENGINE_FUELS)),
                F.lit(UNKNOWN),
            ),
            "speed": F.coalesce(
                F.regexp_extract(transmission, _SPEEDS_PATTERN, 1).try_cast("int"),
                F.lit(0),
            ),
            "gearbox": recode(gearbox, GEARBOX_ALIASES, gearbox),
            "has_title": F.col("clean_title").eqNullSafe("Yes"),
        }
    )
