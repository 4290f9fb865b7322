"""Data dictionary generation and schema inference for a set of related CSV files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldspar.functions.numeric import quoted
from foldspar.functions.text import DECIMAL, clean_name, strip
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import collect_bounded
from foldspar.sources.csv_files import parse_codebook_entries, count_values

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def fill_missing_headers(lines: DataFrame, prefix: str = "train_") -> DataFrame:
    """Add a header to each ``.csv`` file missing line 1, copied from the first file named with ``prefix``, if any."""
    csv_lines = lines.filter(F.col("file_name").endswith(".csv"))
    headers = csv_lines.filter(
        F.col("file_name").startswith(prefix) & (F.col("line_no") == 1)
    )
    headerless_files = (
        csv_lines.groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
        .filter("line_no > 1")
    )
    copied_headers = lookup(
        headerless_files,
        headers.agg(F.min_by("line_text", "file_name").alias("line_text")),
        [],
    )
    return lines.select(copied_headers.columns).union(
        copied_headers.withColumn("line_no", F.lit(1)).dropna()
    )


def catalog_variables(
    lines: DataFrame, category_limit: int = 20, text_columns: Collection[str] = ()
) -> DataFrame:
    """Return one row per source and variable with its counts, codebook description and inferred ``kind``.

    ``kind`` is the first match among empty, number, date, category (at most ``category_limit`` distinct values) and
    text. ``text_columns`` are always classified as text, e.g. to preserve leading zeros in codes.
    """
    group_keys = [
        F.substring_index("file_name", "_", 1).alias("src"),
        F.col("column_name").alias("variable_name"),
    ]
    value_counts = (
        count_values(lines, strip)
        .groupBy(*group_keys, "value")
        .agg(F.sum("n").alias("n"))
    )
    value = F.col("value")
    kind = (
        F.when(F.col("variable_name").isin(*text_columns), "text")
        .when(F.count(value) == 0, "empty")
        .when(F.bool_and(value.rlike(DECIMAL)), "number")
        .when(
            F.bool_and(
                value.isNull()
                | (value.rlike(_ISO_DATE) & value.try_cast("date").isNotNull())
            ),
            "date",
        )
        .when(F.count(value) <= category_limit, "category")
    )
    variables = value_counts.groupBy("src", "variable_name").agg(
        kind.otherwise("text").alias("kind"),
        F.expr("sum(if(value IS NULL, n, 0)) AS nulls"),
        F.expr("sum(if(value IS NULL, 0, n)) AS non_nulls"),
        F.count(value).alias("n_distinct"),
    )
    descriptions = (
        parse_codebook_entries(lines)
        .groupBy("variable_name")
        .agg(F.min("description").alias("description"))
    )
    catalog = lookup(variables, descriptions, ["variable_name"])
    return catalog.select(
        "src",
        "variable_name",
        "description",
        "kind",
        "nulls",
        "non_nulls",
        "n_distinct",
    )


def infer_schema_from_catalog(catalog: DataFrame) -> StructType:
    """Infer a schema for ``read_typed``: double or date where all non-empty sources agree, otherwise string."""
    kinds = F.collect_set(F.nullif("kind", F.lit("empty")))
    data_type = (
        F.when(kinds == F.lit(["number"]), "double")
        .when(kinds == F.lit(["date"]), "date")
        .otherwise("string")
    )
    columns = collect_bounded(
        catalog.groupBy(clean_name("variable_name")).agg(data_type), "variables"
    )
    return StructType.fromDDL(
        f"struct<{', '.join(f'{quoted(name)}: {dtype}' for name, dtype in sorted(columns))}>"
    )
