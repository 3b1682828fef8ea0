"""Column expressions for class labels, scores and predictions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytospark.schema import LABELS

DEFAULT_THRESHOLD = 0.5


def map_values(value: Column, mapping: Mapping) -> Column:
    """Map values using ``mapping``. Unmapped values become null."""
    return F.coalesce(*(F.when(value == old, new) for old, new in mapping.items()))


def replace_values(value: Column, mapping: Mapping, dtype: str | None = None) -> Column:
    """Replace strings using ``mapping``. Unmapped values are kept, so the result is a string.

    If ``dtype`` is given, the result is cast to it and the job fails on any invalid value.
    """
    replaced = F.coalesce(map_values(value, mapping).cast("string"), value)
    if dtype is None:
        return replaced
    error_msg = F.concat(F.lit(f"Cannot convert to {dtype}: "), replaced)
    return F.coalesce(
        replaced.try_cast(dtype), F.when(value.isNotNull(), F.raise_error(error_msg))
    )


def encode_diagnosis(column: str = "diagnosis") -> Column:
    """Encode ``M`` as 1 and ``B`` as 0. Anything but an exact match becomes null."""
    return map_values(F.col(column).cast("string"), LABELS)


def positive_class_score(probabilities: Column | str) -> Column:
    """Extract P(class 1) from ``[P(0), P(1)]`` or ``[P(1)]``, or null if it is outside [0, 1]."""
    score = F.try_element_at(probabilities, F.lit(-1))
    return F.when(score.between(0.0, 1.0), score)


def threshold_score(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if ``score`` is strictly above ``threshold``, else 0; null for null or NaN."""
    return F.when(~F.isnan(score), (score > threshold).cast("int"))
