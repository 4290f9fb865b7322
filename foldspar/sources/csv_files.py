"""Ingest CSV datasets whose delimiters, headers and column orders vary between files.

Spark's CSV reader maps columns by position and supports one delimiter per read, so files are read as
text and each line is parsed against its own file's header. Line 1 is the header; the delimiter is
``;`` if the header contains one, otherwise ``,``. Quoting follows RFC 4180, but multiline records are not
supported. Empty fields become null; all other values, including ``NA``, are preserved.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from foldspar.functions.numeric import quoted
from foldspar.functions.text import (
    DECIMAL,
    INTEGER,
    clean_name,
    parse_code_labels,
    parse_digits,
    recode,
    strip,
)
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import collect_bounded, pin, spread
from foldspar.operators.ordering import Ordering
from foldspar.operators.profile import narrowest_type
from foldspar.session import run_concurrently
from foldspar.sources.workspace import Workspace


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a directory or list of text files into ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are split across tasks. Line numbers are derived from per-block line counts to avoid
    shuffling the text.
    """
    text_df = spark.read.text(paths if isinstance(paths, str) else list(paths))
    name_counts = Counter(path.rpartition("/")[2] for path in text_df.inputFiles())
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"files of one family need different names, but {duplicates} repeat"
        )
    # These IDs depend on input partitioning, which can change between scans, so they must be materialized.
    line_id = F.monotonically_increasing_id().alias("at")
    lines = pin(
        text_df.select(
            "_metadata.file_name", "_metadata.file_block_start", line_id, "value"
        )
    )
    blocks = lines.groupBy("file_name", "file_block_start").agg(
        F.max("at").alias("last"), F.count("*").alias("n")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = pin(
        blocks.select(
            "file_name",
            "file_block_start",
            (running_count - F.col("last")).alias("shift"),
        )
    )
    joined_df = lookup(lines, offsets, ["file_name", "file_block_start"])
    return joined_df.selectExpr(
        "file_name", "at + shift AS line_no", "value AS line_text"
    )


def read_with_schema(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    delimiter: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read files that share a known schema, such as headerless or tab-separated files, with Spark's CSV reader.

    The raw text of malformed records is stored in ``rejected_line``.
    """
    options = {
        "sep": delimiter,
        "header": header,
        "escape": '"',
        "columnNameOfCorruptRecord": "rejected_line",
    }
    return spark.read.csv(paths, f"{schema}, rejected_line string", **options)


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    field_pattern = f'"[^"]*+(?:""[^"]*+)*+"|[^"{delimiter}]*+'
    terminated = F.concat(line, F.lit(delimiter))
    tokens = F.regexp_extract_all(terminated, F.lit(f"({field_pattern}){delimiter}"))

    def unquote(text: Column) -> Column:
        unescaped = F.replace(
            F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(text.startswith('"'), unescaped).otherwise(text)

    fast_path = F.when(~line.contains('"'), F.split(line, delimiter))
    return fast_path.when(
        terminated.rlike(rf"\A(?:(?:{field_pattern}){delimiter})++\z"),
        F.transform(tokens, unquote),
    )


def _fields(line: Column, uses_semicolon: Column) -> Column:
    return F.when(uses_semicolon, split_fields(line, ";")).when(
        ~uses_semicolon, split_fields(line, ",")
    )


def parse_records(
    lines: DataFrame, parse_header: Callable[[Column], Column]
) -> DataFrame:
    """Parse the data lines of ``.csv`` files into ``fields``, recording any parse error in ``problem``.

    ``parse_header`` is evaluated once per file on the array of header names. Its result is joined to
    each of the file's records as ``header``.
    """
    lines = lines.filter(F.col("file_name").endswith(".csv"))
    text = F.col("line_text")
    header_lines = lines.filter("line_no = 1 AND line_text != ''").withColumn(
        "_semicolons", text.contains(";")
    )
    headers = header_lines.withColumn(
        "_names", _fields(text, F.col("_semicolons"))
    ).select(
        "file_name",
        "_semicolons",
        F.array_size("_names").alias("_width"),
        parse_header(F.col("_names")).alias("header"),
    )
    records = lookup(spread(lines.filter("line_no > 1")), headers, ["file_name"])
    parse_error = (
        F.when(F.isnull("_width"), "file has no header")
        .when(F.trim(text) == "", "blank line")
        .when(F.isnull("fields"), "broken quoting")
        .when(F.array_size("fields") != F.col("_width"), "wrong number of fields")
    )
    parsed_df = records.withColumn("fields", _fields(text, F.col("_semicolons")))
    return parsed_df.withColumn("problem", parse_error).drop("_semicolons", "_width")


def count_values(
    lines: DataFrame, normalize_name: Callable[[Column], Column]
) -> DataFrame:
    """Count valid records as ``n`` per file, column and distinct value, treating empty fields as null."""
    records = parse_records(lines, lambda names: F.transform(names, normalize_name))
    cells = records.select(
        "file_name",
        "header",
        F.posexplode(F.when(F.isnull("problem"), F.col("fields"))),
    )
    long_df = cells.selectExpr(
        "file_name",
        "pos AS position",
        "header[pos] AS column_name",
        "nullif(col, '') AS value",
    )
    return long_df.groupBy(*long_df.columns).agg(F.count("*").alias("n"))


def profile_files(lines: DataFrame) -> DataFrame:
    """Profile each column of each file: counts, numeric range, and whether all values are integers or numeric."""
    value = F.col("value")
    number = F.when(value.rlike(DECIMAL), value.try_cast("double"))
    return (
        count_values(lines, clean_name)
        .groupBy("file_name", "column_name")
        .agg(
            F.min("position").alias("position"),
            F.expr("sum(if(value IS NULL, n, 0)) AS nulls"),
            F.expr("sum(if(value IS NULL, 0, n)) AS non_nulls"),
            F.count("*").alias("n_distinct"),
            F.bool_and(
                value.isNull()
                | (value.rlike(INTEGER) & value.try_cast("bigint").isNotNull())
            ).alias("integers"),
            F.bool_and(value.isNull() | number.isNotNull()).alias("numbers"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def merge_profiles(
    file_profiles: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge :func:`profile_files` output into one row per column, inferring the narrowest type unless overridden."""
    kind_sql = """CASE WHEN sum(non_nulls) = 0 OR NOT bool_and(numbers) THEN 'text'
        WHEN bool_and(integers) THEN 'integer' ELSE 'float' END AS kind"""
    merged_df = file_profiles.groupBy("column_name").agg(
        F.count("*").alias("files"),
        F.sum("nulls").alias("nulls"),
        F.sum("non_nulls").alias("non_nulls"),
        F.avg("n_distinct").alias("mean_distinct"),
        F.expr(kind_sql),
        F.expr("if(bool_and(numbers), min(min_value), null) AS min_value"),
        F.expr("if(bool_and(numbers), max(max_value), null) AS max_value"),
        F.max_by("position", "file_name").alias("position"),
    )
    return merged_df.withColumn(
        "chosen_type", recode("column_name", overrides or {}, narrowest_type())
    )


def infer_and_save_schema(
    lines: DataFrame, workspace: Workspace, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Profile a CSV dataset and save the result, including the inferred types, for :func:`load_inferred_schema`."""
    return workspace.write(
        "csv_profile", merge_profiles(profile_files(lines), overrides)
    ).drop("position")


def load_inferred_schema(workspace: Workspace) -> StructType:
    """Load the schema saved by :func:`infer_and_save_schema`."""
    columns = collect_bounded(
        workspace.read("csv_profile").select("position", "column_name", "chosen_type"),
        "columns",
    )
    ddl = ", ".join(
        f"{quoted(name)}: {data_type}" for _, name, data_type in sorted(columns)
    )
    return StructType.fromDDL(f"struct<{ddl}>")


def _typed(text: Column, data_type: DataType) -> Column:
    """Cast text, returning null if invalid. Spark's cast alone accepts ``NaN`` and ``1f`` and overflows to infinity."""
    value = text.try_cast(data_type)
    if isinstance(data_type, FloatType | DoubleType):
        return F.when(
            F.trim(text).rlike(DECIMAL) & (F.abs(value) < float("inf")), value
        )
    return value


def read_typed(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse every data line into the schema's columns, matching cleaned header names case-insensitively.

    Columns missing from a file are null and listed in ``absent``. ``problem`` is null for valid records.
    """
    expected = F.lit([name.lower() for name in schema.names]).cast("array<string>")

    def resolve_columns(names: Column) -> Column:
        cleaned = F.transform(names, lambda name: F.lower(clean_name(name)))
        positions = F.transform(
            expected, lambda name: F.array_position(cleaned, name).cast("int") - 1
        )
        return F.struct(
            positions.alias("positions"),
            F.array_except(expected, cleaned).alias("absent"),
        )

    raw_cols = {
        f"_text{i}": F.expr(f"nullif(get(fields, header.positions[{i}]), '')")
        for i in range(len(schema))
    }
    records = parse_records(lines, resolve_columns).withColumns(raw_cols)
    values = [
        _typed(F.col(col), field.dataType).alias(field.name)
        for col, field in zip(raw_cols, schema, strict=True)
    ]
    typed_df = records.select(
        "file_name",
        "line_no",
        "line_text",
        "problem",
        "header.absent",
        *values,
        *raw_cols,
    )
    cast_errors = [
        F.when(
            F.isnotnull(col) & F.isnull(quoted(field.name)),
            f"{field.name} is no {field.dataType.simpleString()}",
        )
        for col, field in zip(raw_cols, schema, strict=True)
    ]
    return typed_df.withColumn("problem", F.coalesce("problem", *cast_errors)).drop(
        *raw_cols
    )


def convert_to_parquet(
    lines: DataFrame,
    schema: StructType,
    workspace: Workspace,
    id_col: str = "id",
    rerun: bool = False,
) -> DataFrame:
    """Write valid records to the typed table ``accepted``, partitioned by source, and invalid ones to ``rejected``.

    ``src`` is the file name up to its first underscore. Rows from files without the ID column get surrogate IDs
    -1, -2 and so on, to avoid collisions with real IDs. A completed conversion with the same schema and ID column
    is reused unless ``rerun`` is set.
    """
    recipe = [schema.jsonValue(), id_col]
    if rerun or not (
        workspace.finished("accepted", recipe)
        and workspace.finished("rejected", recipe)
    ):
        df = read_typed(lines, schema).withColumn(
            "src", F.substring_index("file_name", "_", 1)
        )
        status = F.when(F.isnotnull("problem"), "rejected").when(
            F.array_contains("absent", id_col.lower()), "unnumbered"
        )
        df = df.withColumns(
            {
                "_kind": status.otherwise("complete"),
                "line_text": F.expr("nvl2(problem, line_text, null)"),
            }
        )
        df = pin(df.drop("absent"), partition_by=["_kind"])
        numbered_df = Ordering(["file_name", "line_no"]).number(
            df.filter("_kind = 'unnumbered'"), "_number"
        )
        numbered_df = numbered_df.withColumn(id_col, -F.col("_number")).drop("_number")
        accepted_df = df.filter("_kind = 'complete'").unionByName(numbered_df)
        accepted_df = accepted_df.select(
            "file_name", "line_no", "src", *map(quoted, schema.names)
        )
        rejected_df = df.filter("_kind = 'rejected'").selectExpr(
            "file_name", "line_no", "line_text", "problem AS reason"
        )
        run_concurrently(
            workspace.spark,
            lambda: workspace.write("accepted", accepted_df, ["src"], recipe),
            lambda: workspace.write("rejected", rejected_df, recipe=recipe),
        )
    return workspace.read("accepted")


def parse_codebook_entries(lines: DataFrame) -> DataFrame:
    """Extract ``variable_name`` and ``description`` from ``.tsv`` files with name, role and description columns."""
    entries = lines.filter(F.col("file_name").endswith(".tsv") & (F.col("line_no") > 1))
    fields = entries.select(F.split("line_text", "\t").alias("fields")).filter(
        "array_size(fields) = 3"
    )
    return fields.select(
        strip(F.get("fields", 0)).alias("variable_name"),
        F.get("fields", 2).alias("description"),
    )


def read_codebook(lines: DataFrame) -> DataFrame:
    """Extract ``code`` and ``label`` pairs from each variable's description, keeping the minimum label per code."""
    codes = parse_codebook_entries(lines).select(
        "variable_name", F.inline(parse_code_labels(F.col("description")))
    )
    return codes.groupBy("variable_name", "code").agg(F.min("label").alias("label"))


def count_code_usage(lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return the record count ``n`` for every documented or observed code of each codebook variable."""
    value_counts = count_values(lines, strip).withColumnRenamed(
        "column_name", "variable_name"
    )
    coded_df = lookup(
        value_counts,
        codebook.select("variable_name").distinct(),
        ["variable_name"],
        "left_semi",
    )
    codes = coded_df.withColumn(
        "code", parse_digits("value", data_type="bigint")
    ).filter("code IS NOT NULL")
    code_counts = codes.groupBy("variable_name", "code").agg(F.sum("n").alias("n"))
    return codebook.join(code_counts, ["variable_name", "code"], "full").fillna(
        {"n": 0}
    )
