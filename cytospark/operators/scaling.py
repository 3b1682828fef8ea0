"""Standardise features by their mean and population standard deviation.

MLlib's ``StandardScaler`` divides by the sample standard deviation and cannot skip invalid values,
so the statistics are computed with plain aggregates instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.arrays import from_matrix, to_matrix
from cytospark.execution.checkpoints import materialise_with_metrics
from cytospark.execution.joins import Lookup, estimate_row_bytes
from cytospark.functions.names import quote_identifier
from cytospark.functions.numbers import exact_mean, finite_or_null, population_variance
from cytospark.functions.vectors import array_of


def feature_statistics(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``(*by, position, n, mean, std, scale)`` over each feature's finite values.

    ``scale`` is ``std``, or 1 for a constant feature. Supports streaming DataFrames.
    """
    return (
        samples.select(*by, F.posexplode("features").alias("position", "value"))
        .withColumn("value", finite_or_null(F.col("value")))
        .groupBy(*by, "position")
        .agg(
            F.count("value").alias("n"),
            exact_mean("value").alias("mean"),
            F.sqrt(population_variance("value")).alias("std"),
        )
        .withColumn("scale", F.when(F.col("std") == 0, 1.0).otherwise(F.col("std")))
    )


@dataclass(frozen=True)
class Scaler:
    """The fitted mean and scale of each feature, or None for a feature with no finite values."""

    mean: Sequence[float | None]
    scale: Sequence[float | None]
    rows: int

    @classmethod
    def fit(cls, samples: DataFrame) -> "Scaler":
        """Fit on the ``features`` column in a single pass."""
        stats = sorted(
            feature_statistics(samples).collect(), key=lambda row: row.position
        )
        row_count = max((row.n for row in stats), default=0)
        return cls([row.mean for row in stats], [row.scale for row in stats], row_count)

    def transform(self, samples: DataFrame) -> DataFrame:
        """Standardise the ``features`` column. No-op if the scaler was fitted on no rows."""
        if not self.mean:
            return samples
        scaled_exprs = (
            self._formula(f"features[{i}]", i) for i in range(len(self.mean))
        )
        return samples.withColumn("features", array_of(scaled_exprs))

    def standardised_columns(self, names: Sequence[str]) -> list[Column]:
        """Standardise a wide table's feature columns, keeping names. Invalid values become null."""
        finite_exprs = (
            f"if(abs({name}) < double('inf'), {name}, NULL)"
            for name in map(quote_identifier, names)
        )
        return [
            F.expr(
                f"{self._formula(expr, position)} AS {quote_identifier(names[position])}"
            )
            for position, expr in enumerate(finite_exprs)
        ]

    def _formula(self, expr: str, position: int) -> str:
        if not self.mean or self.mean[position] is None:
            return "double(NULL)"
        return f"({expr} - double('{self.mean[position]!r}')) / double('{self.scale[position]!r}')"


@dataclass(frozen=True)
class GroupScalers:
    """One scaler per group, stored as a DataFrame because the number of groups is unbounded."""

    by: Sequence[str]
    statistics: Lookup
    width: int

    @classmethod
    def fit(cls, samples: DataFrame, by: Sequence[str]) -> "GroupScalers":
        """Fit every group's scaler in a single pass."""
        sorted_stats = F.sort_array(
            F.collect_list(F.struct("position", "mean", "scale"))
        )
        statistics = (
            feature_statistics(samples, by)
            .groupBy(*by)
            .agg(sorted_stats.alias("fitted"), F.max("n").alias("group_rows"))
            .selectExpr(
                *by, "group_rows", "fitted.mean AS _mean", "fitted.scale AS _scale"
            )
        )
        materialised, metrics = materialise_with_metrics(
            statistics,
            size=F.sum(estimate_row_bytes(statistics)),
            width=F.max(F.size("_mean")),
        )
        return cls(
            by, Lookup(materialised, metrics["size"] or 0), metrics["width"] or 1
        )

    def transform(self, samples: DataFrame) -> DataFrame:
        """Standardise each row with its group's scaler and add ``group_rows``, the fit's row count.

        Rows from groups not seen during fitting are dropped.
        """

        # Use a UDF: unrolling this over three arrays generates a method too large for the JVM
        # to compile.
        @F.arrow_udf("array<double>")
        def standardise(
            features: pa.Array, mean: pa.Array, scale: pa.Array
        ) -> pa.Array:
            return from_matrix(
                (to_matrix(features) - to_matrix(mean)) / to_matrix(scale)
            )

        return (
            self.statistics.join_to(samples, self.by)
            .withColumn("features", standardise("features", "_mean", "_scale"))
            .drop("_mean", "_scale")
        )
