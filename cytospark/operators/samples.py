"""Convert a wide table of measurements into samples for the models.

*Samples* are rows of ``id bigint`` (unique), ``label int`` and ``features array<double>``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.functions.labels import encode_diagnosis
from cytospark.functions.names import literal_array
from cytospark.functions.numbers import all_finite, double_array, is_finite
from cytospark.operators.columns import (
    columns_of_kind,
    drop_columns,
    drop_columns_matching,
    require_columns,
    strip_column_names,
)
from cytospark.schema import MEASUREMENTS

logger = logging.getLogger(__name__)

# Sentinel for a null label in NumPy blocks, whose integer arrays are not nullable.
NO_LABEL = -1


def feature_columns(table: DataFrame) -> dict[str, list[str]]:
    """List the ``numeric`` and ``categorical`` columns, except id, diagnosis and unnamed ones."""
    candidates = drop_columns_matching(drop_columns(table, ["id", "diagnosis"]))
    return {
        kind: columns_of_kind(candidates, kind) for kind in ("numeric", "categorical")
    }


def assemble_features(
    table: DataFrame, features: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert every row to a sample plus the ``keep`` columns, leaving invalid values in place.

    ``features`` defaults to all numeric columns returned by ``feature_columns``.
    """
    table = strip_column_names(table)
    if features is None:
        columns_by_kind = feature_columns(table)
        logger.info(
            "Numeric columns: %(numeric)s; categorical, left out: %(categorical)s",
            columns_by_kind,
        )
        features = columns_by_kind["numeric"]
    require_columns(table, ["id", "diagnosis", *features])
    return table.select(
        "id",
        encode_diagnosis().alias("label"),
        double_array(features).alias("features"),
        *keep
    )


def is_trainable(features: Sequence[str] = MEASUREMENTS) -> Column:
    """Return whether a row has a known diagnosis and only finite features. Never null."""
    return encode_diagnosis().isNotNull() & all_finite(features)


def scorable_samples(
    table: DataFrame, features: Sequence[str] = MEASUREMENTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the samples valid for scoring or clustering: all features finite, label optional."""
    require_columns(table, features)
    return assemble_features(table.filter(all_finite(features)), features, keep)


def labelled_samples(
    table: DataFrame, features: Sequence[str] = MEASUREMENTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the samples valid for training a classifier: all features finite and a known label."""
    return scorable_samples(table, features, keep).filter(F.col("label").isNotNull())


def find_invalid_values(
    table: DataFrame, features: Sequence[str] = MEASUREMENTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id, column_name, problem, *keep)`` for each value that makes a row untrainable."""
    require_columns(table, ["id", "diagnosis", *features])
    label_problem = F.when(F.col("diagnosis").isNull(), "missing").when(
        encode_diagnosis().isNull(), "unknown_label"
    )
    problems = F.array_prepend(
        F.transform(double_array(features), _classify_invalid_value), label_problem
    )
    problems_by_column = F.map_from_arrays(
        literal_array(["diagnosis", *features]), problems
    )
    return (
        table.filter(~is_trainable(features))
        .select(
            "id", F.explode(problems_by_column).alias("column_name", "problem"), *keep
        )
        .filter(F.col("problem").isNotNull())
    )


def _classify_invalid_value(value: Column) -> Column:
    return (
        F.when(value.isNull(), "missing")
        .when(F.isnan(value), "nan")
        .when(~is_finite(value), "infinite")
    )
