"""Pairwise Euclidean distances between the rows of two NumPy blocks."""

from collections.abc import Iterator

import numpy as np

from cytospark.execution.arrays import to_aligned_array

TILE_CELLS = 1 << 18
TILE_COLUMNS = 1024
# Matrix products up to this size run directly, without copying the operands or zeroing the output.
_PANEL_COLUMNS = 64
_MAX_TILE_ROWS = 480
_PAIR_BATCH_SIZE = 2048


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row. Identical rows give identical results."""
    return np.square(rows).sum(axis=1)


def squared_distance_tiles(
    left: np.ndarray,
    right: np.ndarray,
    cells: int = TILE_CELLS,
    offset: np.ndarray | float = 0.0,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances, minus ``offset``, from batches of ``left`` rows to all of ``right``.

    Each tile is a matrix product written to a shared buffer, so the next tile overwrites it. The
    rounding error is the dtype's precision times the squared norms, so a zero distance can come
    out slightly negative.
    """
    dtype = left.dtype
    padded_left = np.column_stack(
        [left, squared_norms(left) - offset, np.ones(len(left), dtype)]
    )
    padded_right = np.column_stack(
        [-2 * right, np.ones(len(right), dtype), squared_norms(right)]
    )
    padded_right = np.pad(padded_right, ((0, -len(right) % _PANEL_COLUMNS), (0, 0)))
    panels = to_aligned_array(
        padded_right.reshape(-1, _PANEL_COLUMNS, padded_left.shape[1]).swapaxes(1, 2)
    )
    tile_rows = min(max(64, cells // len(right)), _MAX_TILE_ROWS)
    buffer = to_aligned_array(
        np.empty((min(tile_rows, len(left)), len(padded_right)), dtype)
    )
    panel_view = buffer.reshape(len(buffer), len(panels), _PANEL_COLUMNS).swapaxes(0, 1)
    for start in range(0, len(left), tile_rows):
        row_slice = slice(start, min(start + tile_rows, len(left)))
        np.matmul(
            padded_left[row_slice], panels, out=panel_view[:, : row_slice.stop - start]
        )
        yield row_slice, buffer[: row_slice.stop - start, : len(right)]


def distance_tiles(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield all distances in tiles that fit the CPU cache, each with its row and column slices."""
    for start in range(0, len(right), TILE_COLUMNS):
        column_slice = slice(start, start + TILE_COLUMNS)
        for row_slice, tile in squared_distance_tiles(
            left, right[column_slice], TILE_CELLS // 4
        ):
            yield row_slice, column_slice, np.sqrt(np.abs(tile, out=tile), out=tile)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. Ties go to the lower index."""
    scores = points @ (-2 * centres.T)
    scores += squared_norms(centres)
    return scores.argmin(axis=1)


def kth_distance_bound(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on the squared distance from each query to its k-th nearest row."""
    bound = np.full(len(queries), np.inf)
    if len(rows) < k:
        return bound
    left, right = _to_centred_float32(queries, rows)
    # Selecting from the minima of disjoint row groups is faster and gives nearly as tight a bound.
    group_size = max(1, len(rows) // (16 * k))
    for row_slice, tile in squared_distance_tiles(
        left, right[: len(rows) // group_size * group_size]
    ):
        minima = tile.reshape(len(tile), group_size, -1).min(axis=1)
        bound[row_slice] = np.abs(np.partition(minima, k - 1, axis=1)[:, k - 1])
    return _add_error_margin(bound, left)


def nearest_within_radius(
    queries: np.ndarray, rows: np.ndarray, squared_radius: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(query, row, distance)`` for each query's k nearest rows within its radius.

    Matrix products only prefilter the rows; exact distances are then computed for the candidates.
    Ties go to the lower row index.
    """
    radius = squared_radius.copy()
    unbounded = ~np.isfinite(squared_radius)
    if unbounded.any():
        radius[unbounded] = kth_distance_bound(queries[unbounded], rows, k)
    left, right = _to_centred_float32(queries, rows)
    results = []
    for query_idx, row_idx in _iter_candidate_pairs(
        left, right, np.float32(_add_error_margin(radius, left))
    ):
        distance = np.sqrt(squared_norms(queries[query_idx] - rows[row_idx]))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((distance, query_idx))[rank < k]
        results.append((query_idx[top_k], row_idx[top_k], distance[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within ``threshold``, in order, in batches of a few thousand."""
    batch, count = [], 0
    for row_slice, excess in squared_distance_tiles(
        left, right, TILE_CELLS // 2, threshold
    ):
        # Most queries have no row within the threshold, so prune them cheaply by their minimum.
        active_queries = np.flatnonzero(~(excess.min(axis=1) > 0))
        query_idx, row_idx = np.divmod(
            np.flatnonzero(~(excess[active_queries] > 0)), len(right)
        )
        batch.append((row_slice.start + active_queries[query_idx], row_idx))
        if (count := count + len(row_idx)) >= _PAIR_BATCH_SIZE or row_slice.stop == len(
            left
        ):
            yield tuple(map(np.concatenate, zip(*batch)))
            batch, count = [], 0


def _to_centred_float32(
    queries: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both inputs to float32, centred on the first rows' median to limit rounding error."""
    origin = np.median(rows[:32], axis=0)
    return np.float32(queries - origin), np.float32(rows - origin)


def _add_error_margin(squared_distance: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Add twice the worst-case float32 rounding error at this distance from each query."""
    rtol = 8 * (queries.shape[1] + 8) * float(np.finfo(np.float32).eps)
    return squared_distance + rtol * (squared_distance + squared_norms(queries)) + 1e-30
