"""Pearson correlation of every pair of columns, using pairwise-complete observations.

Each task aggregates its rows into partial *moments*, one row per column pair, which Spark merges.
The input is never shuffled, so skewed groups add no cost. Moments are centred, which keeps them
numerically stable for columns with a large mean, and can be merged again later.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytospark.execution.arrays import chunk_batches_by_key, to_matrix
from cytospark.execution.checkpoints import materialise
from cytospark.functions.numbers import double_array
from cytospark.operators.columns import columns_of_kind

MOMENTS_SCHEMA = (
    "column_a string, column_b string, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)
# Limits memory use: rows with missing values are copied several times during aggregation.
CHUNK_ROWS = 8192
_NAME_SEPARATOR = "\n"


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``(column_a, column_b, n, r)`` for all ordered pairs of columns (default: numeric)."""
    columns = columns or columns_of_kind(df, "numeric")
    return build_full_matrix(merge_moments(column_moments(df, columns)), columns)


def correlation_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``(*by, column_a, column_b, n, r)`` for pairs with ``column_a < column_b`` bytewise."""
    merged = merge_moments(column_moments(df, columns, by), by)
    off_diagonal = merged.filter(F.col("column_a") != F.col("column_b"))
    return off_diagonal.select(*by, "column_a", "column_b", "n", _pearson().alias("r"))


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute partial moments of ``columns``. Null, NaN and infinite values count as missing."""
    return _partial_moments(
        df.select(*by, double_array(columns).alias("values")), by, columns
    )


def record_moments(records: DataFrame) -> DataFrame:
    """Compute partial moments of records whose columns are given as ``names`` and ``values``."""
    keyed = records.select(
        F.array_join("names", _NAME_SEPARATOR).alias("names"), "values"
    )
    return _partial_moments(keyed.filter(F.array_size("values") > 0), (), None)


def merge_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine moments into one row per group and pair (Chan, Golub and LeVeque, 1983)."""
    keys = [*by, "column_a", "column_b"]
    window, n = Window.partitionBy(*keys), F.col("n")

    def pooled_mean(mean_col: str) -> Column:
        min_mean = F.min(mean_col).over(window)
        weighted_mean = F.try_divide(
            F.sum(n * F.col(mean_col)).over(window), F.sum(n).over(window)
        )
        return F.when(min_mean == F.max(mean_col).over(window), min_mean).otherwise(
            weighted_mean
        )

    delta_a = F.col("mean_a") - F.col("all_a")
    delta_b = F.col("mean_b") - F.col("all_b")
    return (
        moments.withColumns(
            {"all_a": pooled_mean("mean_a"), "all_b": pooled_mean("mean_b")}
        )
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            F.min("all_a").alias("mean_a"),
            F.min("all_b").alias("mean_b"),
            F.sum(F.col("squares_a") + n * delta_a * delta_a).alias("squares_a"),
            F.sum(F.col("squares_b") + n * delta_b * delta_b).alias("squares_b"),
            F.sum(F.col("products") + n * delta_a * delta_b).alias("products"),
        )
    )


def build_full_matrix(
    merged: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the symmetric correlation matrix over ``columns``, or over every non-empty column.

    Columns that never occur together get ``n`` 0 and a null ``r``.
    """
    a, b = F.col("column_a"), F.col("column_b")
    if columns is None:
        merged = materialise(merged)
        names = merged.filter((a == b) & (F.col("n") > 0)).agg(
            F.collect_list(a).alias("names")
        )
    else:
        names = merged.sparkSession.range(0, 1, 1, 1).select(
            F.lit(list(columns)).alias("names")
        )
    all_pairs = names.select(F.explode("names").alias("column_a"), "names").select(
        a, F.explode("names").alias("column_b")
    )
    correlations = merged.select(
        a.alias("low"), b.alias("high"), "n", _pearson().alias("r")
    )
    join_condition = [F.least(a, b) == F.col("low"), F.greatest(a, b) == F.col("high")]
    return all_pairs.join(correlations, join_condition, "left").select(
        a, b, F.coalesce("n", F.lit(0)).alias("n"), "r"
    )


def _pearson() -> Column:
    """Return Pearson's r, or null if either column is constant or there are fewer than two rows."""
    r = F.try_divide("products", F.sqrt("squares_a") * F.sqrt("squares_b"))
    is_perfect = (F.abs(r) > 1) | (F.col("column_a") == F.col("column_b"))
    return F.when(is_perfect, F.signum(r)).otherwise(r)


def _partial_moments(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] | None
) -> DataFrame:
    keys = list(by) if columns else ["names"]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk in chunk_batches_by_key(batches, keys, CHUNK_ROWS):
            names = np.array(
                columns or chunk["names"][0].as_py().split(_NAME_SEPARATOR), object
            )
            order = np.argsort(names)
            a, b = (order[index] for index in np.triu_indices(len(names)))
            group_columns = {
                key: chunk[key].take(np.zeros_like(a)).combine_chunks() for key in by
            }
            n, mean, squares, products = _compute_moments(to_matrix(chunk["values"]))
            yield pa.RecordBatch.from_pydict(
                {
                    **group_columns,
                    "column_a": names[a],
                    "column_b": names[b],
                    "n": n[a, b],
                    "mean_a": pa.array(mean[a, b], mask=n[a, b] == 0),
                    "mean_b": pa.array(mean[b, a], mask=n[a, b] == 0),
                    "squares_a": squares[a, b],
                    "squares_b": squares[b, a],
                    "products": products[a, b],
                }
            )

    fields = [*(df.schema[key] for key in by), *StructType.fromDDL(MOMENTS_SCHEMA)]
    sorted_df = df.sortWithinPartitions(*keys) if keys else df
    return sorted_df.mapInArrow(aggregate_partition, StructType(fields))


def _compute_moments(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return pairwise counts, means, centred sums of squares and centred sums of products.

    Entry ``[a, b]`` describes column a over the rows where b is also present. Complete rows, usually
    nearly all, need one matrix product. They are then collapsed into a single weighted row at their
    mean and processed with the incomplete rows, column by column.
    """
    num_cols = values.shape[1]
    is_finite = np.isfinite(values)
    is_complete = is_finite.all(axis=1)
    rows = np.where(is_finite[~is_complete], values[~is_complete], np.nan)
    weights = np.ones(len(rows), dtype=np.int64)
    products = np.zeros((num_cols, num_cols))
    if is_complete.any():
        complete_rows = values[is_complete]
        centroid = complete_rows[0] + (complete_rows - complete_rows[0]).mean(axis=0)
        products = (complete_rows - centroid).T @ (complete_rows - centroid)
        rows = np.vstack([centroid, rows])
        weights = np.append(len(complete_rows), weights)

    n = np.zeros((num_cols, num_cols), dtype=np.int64)
    mean = np.zeros((num_cols, num_cols))
    squares = np.repeat(products.diagonal()[:, None], num_cols, axis=1)
    is_present = ~np.isnan(rows)
    for b in np.flatnonzero(is_present.any(axis=0)):
        subset = rows[is_present[:, b]]
        both_present = is_present[is_present[:, b]]
        subset_weights = weights[is_present[:, b]]
        n[:, b] = subset_weights @ both_present
        # Shift by an observed value so that a constant column has exactly zero variance.
        shift = subset[both_present.argmax(axis=0), np.arange(num_cols)]
        mean[:, b] = shift + subset_weights @ np.where(
            both_present, subset - shift, 0
        ) / np.maximum(n[:, b], 1)
        centred = np.where(both_present, subset - mean[:, b], 0)
        squares[:, b] += subset_weights @ np.square(centred)
        products[:, b] += (subset_weights * centred[:, b]) @ centred
    return n, mean, squares, products
