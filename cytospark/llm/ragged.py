"""Ragged array utilities: variable-length rows stored as flat NumPy arrays with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cytospark.execution.arrays import splitmix64

TEXT_BATCH_BYTES = 1 << 20
_ROW_BYTES = 512

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
"""Masks that keep the first 0 to 8 bytes of a little-endian word."""


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every row."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and every position where any column differs from the previous one."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values within rows, and the run count per row."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return starts, np.flatnonzero(is_end) + 1, np.diff(np.searchsorted(starts, offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64(
        windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, n_extra_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_indices
    chunks = (
        windows[chunk_starts]
        & LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_extra_chunks) - chunk_starts, 8)
        ]
    )
    hashes[long_spans] += row_sums(
        splitmix64(chunks ^ splitmix64(chunk_indices)),
        counts_to_offsets(n_extra_chunks),
        np.uint64,
    )
    return hashes


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``text``, never splitting a text.

    Output batch boundaries depend only on the rows, not on how the input was batched.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        offsets, start = counts_to_offsets(sizes), 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over a text column in batches to keep temporary arrays small."""
    return (
        batch["text"] for batch in rebatch_by_bytes([pa.record_batch({"text": texts})])
    )
