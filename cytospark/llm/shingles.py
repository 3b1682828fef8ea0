"""Convert texts to sets of hashed word shingles (n-grams)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cytospark.execution.arrays import splitmix64
from cytospark.llm import ragged

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words, and a text without words yields none.
    """
    data, text_offsets = ragged.to_utf8_buffers(pc.ascii_lower(texts))
    starts, ends, word_counts = ragged.find_runs(~ragged.is_space(data), text_offsets)
    # Zero-pad each text so that shingles do not cross into the next one.
    padded_offsets = ragged.counts_to_offsets(word_counts + shingle_size - 1)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, dtype=np.uint64)
    word_hashes[ragged.concat_ranges(padded_offsets[:-1], word_counts)] = (
        ragged.hash_spans(data, starts, ends)
    )
    rolling_hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + word_hashes[shift : shift + padded_offsets[-1]]
        )

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingles = splitmix64(
        rolling_hashes[ragged.concat_ranges(padded_offsets[:-1], shingle_counts)]
    ).view(np.int64)
    offsets = ragged.counts_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = ragged.change_mask(
        shingles, ragged.counts_to_row_indices(shingle_counts)
    )
    return shingles[is_first], ragged.counts_to_offsets(is_first)[offsets]
