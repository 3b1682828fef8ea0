"""Helpers for column names and IRIs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytospark.functions.vectors import array_of


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain dots or spaces, for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Iterable[str]) -> Column:
    """Build an array of string literals in one JVM call; ``lit`` needs several per element."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return array_of(f"'{value}'" for value in escaped)


def local_name(iri: Column | str) -> Column:
    """Return the part of an IRI after its last ``#`` or ``/``, or all of it if it has neither."""
    return F.substring_index(F.substring_index(iri, "#", -1), "/", -1)


def namespace(iri: Column | str) -> Column:
    """Return the part of an IRI before its local name."""
    return F.left(iri, F.length(iri) - F.length(local_name(iri)))
