"""Select, rename, drop and reorder columns. These operations are schema-only and never shuffle."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from cytospark.functions.names import quote_identifier
from cytospark.schema import UNNAMED_PATTERN


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any missing columns. Unlike Spark, this is case-sensitive."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"The table lacks the columns {missing}; it has {available}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quote_identifier, names))


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names, raising ``ValueError`` if that creates duplicates."""
    names = [name.strip() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"These column names collide once trimmed: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def drop_columns(
    df: DataFrame, names: Sequence[str], missing_ok: bool = False
) -> DataFrame:
    """Drop columns, raising ``ValueError`` for missing ones unless ``missing_ok`` is set."""
    if not missing_ok:
        require_columns(df, names)
    return select_columns(df, (name for name in df.columns if name not in names))


def drop_columns_matching(df: DataFrame, pattern: str = UNNAMED_PATTERN) -> DataFrame:
    """Drop columns whose name contains a case-insensitive match for the regular expression."""
    matching = [name for name in df.columns if re.search(pattern, name, re.IGNORECASE)]
    return drop_columns(df, matching)


def column_kind(data_type: DataType) -> str:
    """Classify a data type as ``numeric``, ``categorical`` (string) or ``other``."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "categorical" if isinstance(data_type, StringType) else "other"


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the ``numeric`` or ``categorical`` columns, in schema order."""
    if kind not in ("numeric", "categorical"):
        raise ValueError(f"kind must be 'numeric' or 'categorical', not {kind!r}")
    return [field.name for field in df.schema if column_kind(field.dataType) == kind]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep only the ``numeric`` or only the ``categorical`` columns."""
    return select_columns(df, columns_of_kind(df, kind))


def reorder_columns(df: DataFrame, last: Sequence[str]) -> DataFrame:
    """Move the given columns to the end, in the given order."""
    require_columns(df, last)
    return select_columns(
        df, [*(name for name in df.columns if name not in last), *last]
    )
