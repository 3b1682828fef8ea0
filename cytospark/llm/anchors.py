"""Select fingerprint positions in a text so that identical passages get identical fingerprints.

The *anchor* of a fixed-length window is its minimum-hash k-gram, where k is a third of the window
length and ties go to the leftmost (winnowing: Schleimer, Wilkerson and Aiken, 2003). Adjacent
windows usually share an anchor, and the windows that share one form its *segment*.
"""

from typing import NamedTuple

import numpy as np

from cytospark.llm import ragged

_CHUNK_BYTES = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, bounds, anchor position and anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    def take(self, selector: np.ndarray) -> "Segments":
        """Return the segments selected by an index array or boolean mask."""
        return Segments(*(column[selector] for column in self))


class Winnower:
    """Computes segments for windows of ``length`` bytes, processing data in cache-sized chunks."""

    def __init__(self, length: int):
        self.length = length
        self._gram = max(1, length // 3)
        size = _CHUNK_BYTES + length
        self._powers = np.cumprod(
            np.full(size, _HASH_BASE, dtype=np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), dtype=np.uint64)
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << size.bit_length()) - 1)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Return the segments of the texts concatenated in ``data``, as positions in ``data``."""
        num_windows = max(0, len(data) - self.length + 1)
        changes = [
            self._stretch(data, start) for start in range(0, num_windows, _CHUNK_BYTES)
        ]
        changes = np.concatenate([np.empty((3, 0), dtype=np.int64), *changes], axis=1)
        first_windows, anchors, keys = changes[:, ragged.change_mask(changes[1])]
        text_indices = np.searchsorted(offsets, anchors, "right") - 1
        starts = np.maximum(first_windows, offsets[text_indices])
        ends = np.minimum(
            np.append(first_windows, num_windows)[1:] + self.length - 1,
            offsets[text_indices + 1],
        )
        return Segments(text_indices, starts, ends, anchors, keys).take(
            ends - starts >= self.length
        )

    def _stretch(self, data: np.ndarray, start: int) -> np.ndarray:
        """Winnow one chunk into three rows: windows where the anchor changes, anchors, hashes."""
        chunk = data[start : start + _CHUNK_BYTES + self.length - 1]
        prefix_sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= self._inverses[: len(hashes)]

        minima = (hashes & ~self._place_mask) | self._places[: len(hashes)]
        covered = 1
        grams_per_window = self.length - self._gram + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        first_windows = np.flatnonzero(ragged.change_mask(minima))
        anchors = (minima[first_windows] & self._place_mask).view(np.int64)
        return np.stack(
            [first_windows + start, anchors + start, hashes[anchors].view(np.int64)]
        )
