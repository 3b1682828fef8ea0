"""Column expressions for finiteness checks, numeric parsing and formatting, and statistics."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytospark.functions.names import quote_identifier
from cytospark.functions.vectors import array_of

# Spark's casts also accept "1d", "0x1p3", "Infinity" and tabs, which are not valid measurements.
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all the given columns are finite. The result is never null."""
    checks = " AND ".join(
        f"abs({quote_identifier(name)}) < double('inf')" for name in columns
    )
    return F.expr(f"coalesce({checks}, false)")


def double_array(columns: Iterable[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return array_of(f"double({quote_identifier(name)})" for name in columns)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent; null if invalid or on overflow."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def plain_decimal(value: Column) -> Column:
    """Format a finite double without scientific notation, so that it round-trips exactly."""
    text = value.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    point_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    sign = F.when(value < 0, "-").otherwise("")
    below_one = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    above_one = F.concat(
        sign,
        F.rpad(digits, point_pos, "0"),
        F.lit("."),
        F.substr(digits, point_pos + 1),
        F.lit("0"),
    )
    return (
        F.when(~text.contains("E"), text)
        .when(point_pos <= 0, below_one)
        .otherwise(above_one)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_mean(value: Column | str) -> Column:
    """Return the mean, avoiding floating-point summation error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def population_variance(value: Column | str) -> Column:
    """Return the population variance, which is exactly 0 when all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))
