"""Read raw laboratory exports: CSV files with varying headers and possibly malformed lines.

Spark's CSV reader applies one header to all files, does not track line numbers and silently accepts
stray quotes, so lines are parsed with string functions instead. The format:

* A leading byte order mark is ignored. Lines end in LF or CRLF, empty lines are skipped and the
  first non-empty line is the header. Header names are trimmed; for duplicates, the first is used.
* Fields are separated by commas, never span lines and may be quoted, with ``""`` escaping a quote.
* A line is *malformed* if it violates the quoting rule or has more fields than the header. If the
  header is malformed, so is every line in the file.
* A field is *missing* if it is empty, ``NA``, ``NaN`` or beyond the end of a short line.

A *lines* DataFrame has one ``(file_id, line_no, is_header, text, fields)`` row per non-empty line,
plus the header columns added by ``_with_parsed_header``. ``fields`` is null for malformed lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise
from cytospark.execution.joins import Lookup
from cytospark.execution.partitions import spread
from cytospark.functions.labels import map_values
from cytospark.functions.names import literal_array
from cytospark.functions.numbers import parse_integer, parse_number
from cytospark.functions.vectors import optimisation_barrier
from cytospark.schema import LABELS, MEASUREMENTS, UNNAMED_PATTERN
from cytospark.sources import files

MISSING_TOKENS = ("", "NA", "NaN")
LINES_PER_CHUNK = 500

# Possessive quantifiers prevent a stack overflow in the regex engine on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_into_lines(exports: DataFrame) -> DataFrame:
    """Split a table or micro-batch of ``(file_id, content)`` rows into a lines DataFrame."""
    content = F.col("content")
    lines = F.col("lines")
    first_line_no = F.col("first_no")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    chunk_starts = F.sequence(F.lit(1), F.array_size(lines), F.lit(LINES_PER_CHUNK))
    # Chunk the files first so that a large file in a small batch is processed on all cores.
    chunks = (
        exports.select(
            "file_id", F.split(without_bom.otherwise(content), r"\r?\n").alias("lines")
        )
        .withColumn("header", F.get(F.array_remove(lines, ""), 0))
        .withColumn("header_no", F.array_position(lines, F.col("header")))
        .withColumn("first_no", F.explode(chunk_starts))
        .withColumn("lines", F.slice(lines, first_line_no, LINES_PER_CHUNK))
    )
    numbered_lines = (
        _with_parsed_header(spread(chunks))
        .select("*", F.posexplode_outer(lines).alias("offset", "text"))
        .selectExpr(
            "* EXCEPT (lines, first_no, header_no, offset)",
            "first_no + offset AS line_no",
            "first_no + offset <=> header_no AS is_header",
        )
    )
    return _with_fields(numbered_lines)


def read_lines(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the files under a folder into a lines DataFrame, scanning large files in parallel splits.

    ``only`` restricts the read to a subset of ``files.list_files``. Files older than every file in
    that subset are pruned without being opened.

    The first pass counts the lines in each split and finds the headers. It yields one row per
    split, which the second pass uses to assign line numbers. Both passes read from a checkpoint,
    because rescanning the files could produce different splits.
    """
    files.require_input(spark, folder)
    source_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        files.file_id(),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified"),
        "value",
    )
    if only is not None:
        selected_files = Lookup.of(
            only.select("file_id", F.unix_micros("modified").alias("micros"))
        )
        min_modified = F.lit(selected_files.frame.agg(F.min("micros")).first()[0]).cast(
            "bigint"
        )
        recent_df = source_df.where(
            F.col("modified") >= F.timestamp_micros(min_modified)
        )
        source_df = selected_files.join_to(
            _with_serial_id(recent_df), ["file_id"], "left_semi"
        )
    else:
        source_df = _with_serial_id(source_df)
    scanned_df = source_df.select(
        "file_id",
        "split",
        "serial",
        F.regexp_replace("value", r"\r\z", "").alias("text"),
    )
    raw_lines = materialise(scanned_df)
    file_window = Window.partitionBy("file_id")
    header_candidate = F.when(F.col("text") != "", F.struct("split", "serial", "text"))
    splits = (
        raw_lines.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min("serial").alias("first_serial"),
            F.min(header_candidate).alias("opening"),
        )
        .withColumn(
            "lines_before",
            F.sum("lines").over(file_window.orderBy("split")) - F.col("lines"),
        )
        .withColumn("opening", F.min("opening").over(file_window))
        .selectExpr(
            "file_id",
            "split",
            "lines_before + 1 - first_serial AS shift",
            "opening.serial AS header_serial",
            "opening.text AS header",
        )
    )
    numbered_lines = (
        Lookup.of(_with_parsed_header(splits))
        .join_to(raw_lines, ["file_id", "split"])
        .selectExpr(
            "* EXCEPT (split, serial, shift, header_serial)",
            "int(serial + shift) AS line_no",
            "serial <=> header_serial AS is_header",
        )
    )
    return _with_fields(numbered_lines)


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``(file_id, line_no, status, id, diagnosis, *measurements, text)``.

    ``status`` is the first match among ``malformed``, ``bad_id``, ``bad_number`` and ``ok``.
    ``ok`` rows hold the parsed values, with null for columns absent from the file; all other rows
    hold the raw ``text``.
    """
    fields, cells = F.col("fields"), F.col("cells")
    raw_measurements = F.slice(cells, 3, len(MEASUREMENTS))
    status = (
        F.when(fields.isNull(), "malformed")
        .when(F.col("id").isNull(), "bad_id")
        .when(
            F.size(F.array_compact("numbers"))
            < F.size(F.array_compact(raw_measurements)),
            "bad_number",
        )
        .otherwise("ok")
    )
    column_exprs = {"id": "id", "diagnosis": "cells[1]"}
    column_exprs |= {
        name: f"numbers[{index}]" for index, name in enumerate(MEASUREMENTS)
    }
    return (
        lines.where("NOT is_header")
        .withColumn(
            "cells",
            F.transform("registry_at", lambda pos: null_if_missing(F.get(fields, pos))),
        )
        .withColumns(
            {
                "id": parse_integer(cells[0]),
                "numbers": F.transform(raw_measurements, parse_number),
            }
        )
        .withColumn("status", optimisation_barrier(status))
        .selectExpr(
            "file_id",
            "line_no",
            "status",
            *(
                f"if(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in column_exprs.items()
            ),
            "if(status = 'ok', NULL, text) AS text",
        )
    )


def parse_numeric_records(lines: DataFrame) -> DataFrame:
    """Parse the model input columns of each data line as numbers, returning ``(names, values)``.

    The id and unnamed columns are dropped, the diagnosis is label-encoded, and non-numeric values
    become null. ``names`` is sorted, so it is identical for files with the same columns. ``values``
    is null for malformed lines.
    """

    def parse_value(name: Column, pos: Column) -> Column:
        field = F.get("fields", pos)
        return F.when(name == "diagnosis", map_values(field, LABELS)).otherwise(
            parse_number(field)
        )

    values = F.when(
        F.col("fields").isNotNull(), F.zip_with("model_names", "model_at", parse_value)
    )
    records = lines.where("NOT is_header").withColumn(
        "values", optimisation_barrier(values)
    )
    return records.selectExpr("model_names AS names", "values")


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the data type and model role of each file's columns from all of its records.

    Returns ``(file_id, position, column_name, data_type, role, records, non_missing)``. As in
    pandas, an integer column with missing values becomes ``double``.
    """
    name = F.col("name")
    record_count = F.col("records")
    non_missing_count = F.col("non_missing")
    field = F.when(~F.col("is_header"), F.get("fields", F.col("position")))
    counts = (
        lines.where("fields IS NOT NULL")
        .select("*", F.posexplode_outer("names").alias("position", "name"))
        .withColumn("value", null_if_missing(field))
        .groupBy("file_id", "position", "name")
        .agg(
            F.count_if(~F.col("is_header")).alias("records"),
            F.count("value").alias("non_missing"),
            F.count(parse_integer(F.col("value"))).alias("integers"),
            F.count(parse_number(F.col("value"))).alias("numbers"),
        )
    )
    data_type = (
        F.when(record_count == 0, "string")
        .when(F.col("integers") == record_count, "bigint")
        .when(F.col("numbers") == non_missing_count, "double")
        .otherwise("string")
    )
    role = (
        F.when(_is_dropped_column(name), "dropped")
        .when(name == "diagnosis", "label")
        .when(data_type == "string", "categorical")
        .otherwise("feature")
    )
    return counts.select(
        "file_id",
        "position",
        F.expr("if(name = '', concat('Unnamed: ', position), name) AS column_name"),
        data_type.alias("data_type"),
        role.alias("role"),
        record_count,
        non_missing_count,
    )


def malformed_reason(text: Column) -> Column:
    """Return the reason code for a malformed line (one with null ``fields``)."""
    return (
        F.when(F.col("names").isNull(), "malformed_header")
        .when(text.rlike(_VALID_LINE_PATTERN), "too_many_fields")
        .otherwise("broken_quote")
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def _with_serial_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("serial", F.monotonically_increasing_id())


def _split_fields(text: Column) -> Column:
    """Split a line into unquoted fields, or return null if it violates the quoting rule."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, unquote)
    )


def _with_parsed_header(chunks: DataFrame) -> DataFrame:
    """Parse ``header`` once per file chunk or split rather than once per line.

    Adds ``names`` (null if malformed), ``registry_at`` (the positions of id, diagnosis and the
    measurements, or -1 if absent), and ``model_names`` with their positions in ``model_at``.
    """

    def find_positions(column_names: Column | str) -> Column:
        return F.transform(
            column_names, lambda name: (F.array_position("names", name) - 1).cast("int")
        )

    def trim_whitespace(name: Column) -> Column:
        return F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")

    model_names = F.filter(
        F.array_distinct("names"), lambda name: ~_is_dropped_column(name)
    )
    return (
        chunks.withColumn(
            "names",
            optimisation_barrier(
                F.transform(_split_fields(F.col("header")), trim_whitespace)
            ),
        )
        .withColumn("model_names", F.sort_array(model_names))
        .withColumn("model_at", find_positions("model_names"))
        .withColumn(
            "registry_at",
            find_positions(literal_array(["id", "diagnosis", *MEASUREMENTS])),
        )
        .drop("header")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    has_valid_field_count = F.array_size("fields") <= F.array_size("names")
    parsed_df = lines.where(text != "").withColumn(
        "fields", optimisation_barrier(_split_fields(text))
    )
    return parsed_df.withColumn(
        "fields", F.when(has_valid_field_count, F.col("fields"))
    )


def _is_dropped_column(name: Column) -> Column:
    return name.isin("id", "") | F.lower(name).contains(UNNAMED_PATTERN)
