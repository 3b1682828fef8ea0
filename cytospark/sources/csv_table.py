"""Load CSV files that share a header as one table, inferring the schema from all records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise_with_metrics
from cytospark.functions.names import quote_identifier
from cytospark.functions.numbers import parse_integer, parse_number
from cytospark.schema import MALFORMED_LINE
from cytospark.sources.csv_exports import (
    MISSING_TOKENS,
    malformed_reason,
    null_if_missing,
)


@dataclass(frozen=True)
class CsvTable:
    """Typed ``records`` and a ``quarantine`` of malformed ``(file_id, line_no, text, reason)`` rows.

    Every non-empty data line appears in exactly one of the two and is included in its count.
    """

    records: DataFrame
    quarantine: DataFrame
    record_count: int
    malformed_count: int

    @classmethod
    def of(cls, lines: DataFrame) -> "CsvTable":
        """Build a typed table from ``csv_exports`` lines, raising ValueError if headers differ.

        A column is ``bigint`` if all its fields are integers, ``double`` if all are numeric or
        missing, and ``string`` otherwise. Missing fields become null, and malformed lines are
        excluded from type inference. A blank column name becomes ``unnamed_<position>``.
        """
        is_header = F.col("is_header")
        is_malformed = F.isnull("fields")
        malformed_text = F.when(is_malformed, F.col("text"))
        materialised_df, metrics = materialise_with_metrics(
            lines.select(
                *("file_id", "line_no", "is_header", "fields"),
                F.when(is_header, F.col("names")).alias("header"),
                malformed_text.alias("text"),
                F.when(is_malformed, malformed_reason(malformed_text)).alias("reason"),
            ),
            records=F.count_if(~is_header & ~is_malformed),
            malformed=F.count_if(~is_header & is_malformed),
            least_header=F.min("header"),
            greatest_header=F.max("header"),
        )
        min_header = metrics["least_header"]
        max_header = metrics["greatest_header"]
        if min_header != max_header:
            raise ValueError(
                f"The files have different headers, such as {min_header} and {max_header}; "
                "load them with load-csv first, which matches columns by name"
            )
        data_lines = materialised_df.filter(~is_header)
        return cls(
            expand_typed_columns(data_lines.filter(~is_malformed), min_header or []),
            data_lines.filter(is_malformed).select(
                "file_id", "line_no", "text", "reason"
            ),
            metrics["records"],
            metrics["malformed"],
        )

    def every_line(self) -> DataFrame:
        """Return the records plus one row per malformed line, with only ``malformed_line`` set.

        Jobs reject these rows like any other invalid row. The ``malformed_line`` column is omitted
        if there are no malformed lines.
        """
        if not self.malformed_count:
            return self.records
        malformed_df = self.quarantine.select(F.struct("*").alias(MALFORMED_LINE))
        return self.records.unionByName(malformed_df, allowMissingColumns=True)


def expand_typed_columns(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Expand the ``fields`` string array into named columns, each cast to its narrowest type."""
    value = null_if_missing(F.col("field"))
    type_counts_df = (
        records.select(F.posexplode("fields").alias("position", "field"))
        .groupBy("position")
        .agg(
            F.count("*"),
            *map(F.count, (value, parse_integer(value), parse_number(value))),
        )
    )
    counts = {position: rest for position, *rest in type_counts_df.collect()}
    row_count = counts.get(0, [0])[0]
    tokens_sql = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    column_exprs = {}
    for position, name in enumerate(header):
        _, non_missing_count, integer_count, numeric_count = counts.get(
            position, (0, 0, 0, 0)
        )
        is_string = not row_count or numeric_count < non_missing_count
        data_type = (
            "string"
            if is_string
            else "bigint" if integer_count == row_count else "double"
        )
        field = f"get(fields, {position})"
        name = name or f"unnamed_{position}"
        cast_expr = f"CAST(if({field} IN ({tokens_sql}), NULL, {field}) AS {data_type}) AS {quote_identifier(name)}"
        column_exprs.setdefault(name, cast_expr)
    return records.selectExpr(*column_exprs.values())
