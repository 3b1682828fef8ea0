"""Helpers for building small DataFrames, computing reference results and comparing rows."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from cytospark.execution.arrays import from_matrix, create_local_df
from cytospark.schema import MEASUREMENTS


def frame(spark, schema, *rows):
    return create_local_df(spark, rows, schema)


def make_samples_df(spark, features, labels=None, ids=None, **columns):
    features = np.asarray(features, dtype=np.float64).reshape(len(features), -1)
    table = {
        "id": pa.array(range(1, len(features) + 1) if ids is None else ids, pa.int64()),
        "label": pa.array(
            [None] * len(features) if labels is None else labels, pa.int32()
        ),
        "features": from_matrix(features),
        **columns,
    }
    return spark.createDataFrame(pa.table(table))


def make_circles(count, seed):
    """Generate two noisy concentric circles, which are not linearly separable."""
    rng = np.random.default_rng(seed)
    labels = np.arange(count) % 2
    angles = rng.uniform(0, 2 * np.pi, count)
    points = (1 + 2 * labels[:, None]) * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )
    return points + rng.normal(0, 0.1, points.shape), labels


def standardise(points, reference=None):
    reference = points if reference is None else reference
    return (points - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )


def squared_distances(left, right):
    return np.array([np.square(right - row).sum(axis=1) for row in left])


def find_nearest_centres(points, centres):
    distances = squared_distances(np.asarray(centres), points)
    return distances.argmin(axis=0), distances.min(axis=0)


def compute_cluster_means(points, clusters, centres):
    return [
        points[clusters == j].mean(axis=0) if j in clusters else c
        for j, c in enumerate(centres)
    ]


def run_lloyd_kmeans(points, centres):
    clusters, distances = find_nearest_centres(points, centres)
    for _ in range(300):
        centres = compute_cluster_means(points, clusters, centres)
        previous_clusters = clusters
        clusters, distances = find_nearest_centres(points, centres)
        if np.array_equal(clusters, previous_clusters):
            break
    return clusters, distances


def best_wcss(points, k):
    rng = np.random.default_rng(0)
    return min(
        run_lloyd_kmeans(points, rng.choice(points, k, False))[1].sum()
        for _ in range(10)
    )


def auc(predictions):
    positive, negative = (
        predictions.score[predictions.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def load_measured_rows(table_dir, table_name="biopsies"):
    """Return the rows whose measurements are all finite, in id order, and their measurements."""
    table = run_sql(table_dir, f"FROM {table_name} ORDER BY 1").to_pandas()
    table = table[np.isfinite(table[list(MEASUREMENTS)]).all(axis=1)].reset_index(
        drop=True
    )
    return table, table[list(MEASUREMENTS)].to_numpy()


def run_sql(table_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(table_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_concurrently(spark, table_dir, queries):
    """Run queries in threads, as each mostly waits on Spark. Return a completed future for each."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda q: q(spark, table_dir).toArrow(), query)
            for query in queries
        }


def to_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual = to_sorted_rows(actual)
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_values = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(found, expected):
    if isinstance(found, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected
