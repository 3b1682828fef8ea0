"""Read and write whole tables as Parquet or as CSV with a header row."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytospark.sources import files
from cytospark.sources.csv_exports import read_lines
from cytospark.sources.csv_table import CsvTable, expand_typed_columns
from cytospark.sources.outputs import get_current_folder, is_published, atomic_publish
from cytospark.sources.stored import StoredTable

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a stored or exported table: as Parquet if its files end in ``.parquet``, else as CSV."""
    files.require_input(spark, path)
    if (stored_table := StoredTable(spark, path)).version:
        return stored_table.read()
    if is_published(spark, path):
        path = get_current_folder(spark, path)
    listing = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).select("path")
    if not (first_file := listing.first()):
        raise FileNotFoundError(f"No data files in {path}")
    if first_file.path.endswith(".parquet"):
        return spark.read.parquet(path)
    return (
        scan_multi_line_csv(spark, path)
        if multi_line
        else scan_csv(spark, path).every_line()
    )


def scan_csv(spark: SparkSession, path: str) -> CsvTable:
    """Read a CSV file, or a folder of files sharing a header. Large files split across tasks."""
    return CsvTable.of(read_lines(spark, path))


def scan_multi_line_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose quoted values may contain line breaks, with types as in ``CsvTable``.

    Each file is read by a single task. A malformed record could corrupt the records after it, so an
    unclosed quote or an incorrect field count fails the job.
    """
    _validate_headers_and_quotes(spark, path)
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    raw_df = spark.read.csv(
        path, recursiveFileLookup=True, **strict_options, **CSV_DIALECT
    )
    header = [re.sub(r"\A_c\d+\Z", "", name.strip()) for name in raw_df.columns]
    return expand_typed_columns(raw_df.select(F.array("*").alias("fields")), header)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files with headers, one file per partition."""
    df.write.csv(folder, lineSep="\n", **CSV_DIALECT)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Values round-trip, except empty strings become null."""
    return spark.read.csv(
        folder, schema, multiLine=True, lineSep="\n", mode="FAILFAST", **CSV_DIALECT
    )


def export_csv(df: DataFrame, output: str) -> DataFrame:
    """Publish the DataFrame as CSV under ``output``, then read it back and return the result."""
    with atomic_publish(df.sparkSession, output) as staging_dir:
        write_csv(df, staging_dir)
    return read_csv(df.sparkSession, staging_dir, df.schema)


def _validate_headers_and_quotes(spark: SparkSession, path: str) -> None:
    """Raise if the files have different headers or any file has an unclosed quote.

    Spark would apply the first file's header to all files, and its own check rejects blank names.
    """
    files.require_input(spark, path)
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS serial",
        "value",
    )
    first_blocks = lines.filter("file_block_start = 0 AND value != ''").groupBy(
        "file_path"
    )
    first_lines = first_blocks.agg(F.min_by("value", "serial").alias("header"))
    headers = first_lines.dropDuplicates(["header"]).take(2)
    if len(headers) > 1:
        raise ValueError(
            f"{headers[0].file_path} and {headers[1].file_path} have different headers; "
            "load them with load-csv first, which matches columns by name"
        )
    quote_counts = lines.groupBy("file_path").agg(
        F.sum(F.regexp_count("value", F.lit('"'))).alias("n")
    )
    if malformed_file := quote_counts.filter("n % 2 = 1").first():
        raise ValueError(f"{malformed_file.file_path} has an unclosed quote")
