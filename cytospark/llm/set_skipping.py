"""Set similarity self-join within one task, leveraging set relations (Wang et al., VLDB 2017).

Index-level skipping: each token's inverted list is split into blocks by set size and sorted by token
position, so a probe skips the rest of a block once an entry fails the position filter.
Answer-level skipping: a set (the follower) that is very similar to an already probed set (the leader)
is not probed. Its overlaps are derived from the leader's and the few tokens in which the two differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from cytospark.llm import ragged

FOLLOWER_DISTANCE = Fraction(1, 10)


def find_similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction, cluster_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set_id, matches, overlaps)`` for pairs at or above a Jaccard threshold, each once.

    Pairs in the same cluster are skipped. The caller may merge clusters by updating ``cluster_ids``
    between yields.
    """
    # Jaccard distance obeys the triangle inequality, so a follower's matches are among the
    # candidates its leader finds at a threshold lowered by the distance between the two.
    slack = min(FOLLOWER_DISTANCE, threshold / 2)
    index = _BlockedIndex(tokens, sizes, threshold - slack)
    is_pending = np.ones(len(sizes), dtype=bool)

    def meets_threshold(
        set_id: int, other_ids: np.ndarray, overlaps: np.ndarray, cutoff: Fraction
    ) -> np.ndarray:
        return overlaps >= _min_overlap(sizes[set_id] + sizes[other_ids], cutoff)

    for leader in range(len(sizes) - 1):
        if not is_pending[leader]:
            continue
        is_pending[leader] = False
        candidates = np.flatnonzero(index.candidates(leader) & is_pending)
        overlaps = index.overlaps(leader, candidates)
        is_match = meets_threshold(leader, candidates, overlaps, threshold) & (
            cluster_ids[candidates] != cluster_ids[leader]
        )
        if is_match.any():
            yield leader, candidates[is_match], overlaps[is_match]

        for follower in candidates[
            meets_threshold(leader, candidates, overlaps, 1 - slack)
        ]:
            is_pending[follower] = False
            is_eligible = is_pending[candidates] & (
                cluster_ids[candidates] != cluster_ids[follower]
            )
            if not is_eligible.any():
                continue
            added = index.difference(follower, leader)
            removed = index.difference(leader, follower)
            is_eligible &= meets_threshold(
                follower, candidates, overlaps + len(added), threshold
            )
            other_ids = candidates[is_eligible]
            follower_overlaps = (
                overlaps[is_eligible]
                + index.held(other_ids, added)
                - index.held(other_ids, removed)
            )
            if (
                is_match := meets_threshold(
                    follower, other_ids, follower_overlaps, threshold
                )
            ).any():
                yield follower, other_ids[is_match], follower_overlaps[is_match]


def _ceil_multiply(counts: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-counts * factor.numerator // factor.denominator)


def _min_overlap(summed_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return _ceil_multiply(summed_sizes, threshold / (1 + threshold))


class _BlockedIndex:
    """An inverted index over set prefixes, with tokens ranked by ascending frequency."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        ranks = np.empty(len(counts), dtype=np.int64)
        ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        set_ids = ragged.counts_to_row_indices(sizes)
        positions = ragged.concat_ranges(0, sizes)
        self._threshold = threshold
        self._sizes = sizes
        self._offsets = ragged.counts_to_offsets(sizes)
        self._vocabulary = len(counts)
        self._span = sizes.max() + 1
        self._memberships = np.sort(set_ids * self._vocabulary + ranks[codes])
        self._tokens = self._memberships - set_ids * self._vocabulary

        self._prefix_sizes = sizes - _ceil_multiply(sizes, threshold) + 1
        prefix_indices = np.flatnonzero(positions < self._prefix_sizes[set_ids])
        block_keys = (
            self._tokens[prefix_indices] * self._span + sizes[set_ids[prefix_indices]]
        )
        order = np.lexsort((positions[prefix_indices], block_keys))
        prefix_indices = prefix_indices[order]
        block_keys = block_keys[order]
        is_block_start = ragged.change_mask(block_keys)
        self._blocks = block_keys[is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entries = (np.cumsum(is_block_start) - 1) * self._span + positions[
            prefix_indices
        ]
        self._entry_sets = set_ids[prefix_indices]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return a mask of the sets that pass the prefix, length and position filters for a set."""
        size = self._sizes[set_id]
        prefix = self._tokens_of(set_id)[: self._prefix_sizes[set_id]]
        min_size = _ceil_multiply(size, self._threshold)
        max_size = min(int(size) // self._threshold, self._span - 1)
        first_blocks = np.searchsorted(self._blocks, prefix * self._span + min_size)
        counts = (
            np.searchsorted(self._blocks, prefix * self._span + max_size, "right")
            - first_blocks
        )
        blocks = ragged.concat_ranges(first_blocks, counts)
        positions = ragged.counts_to_row_indices(counts)

        other_sizes = self._blocks[blocks] % self._span
        min_overlaps = _min_overlap(size + other_sizes, self._threshold)
        is_eligible = (size - positions >= min_overlaps) & (other_sizes >= min_overlaps)
        starts = self._block_starts[blocks[is_eligible]]
        max_positions = (other_sizes - min_overlaps)[is_eligible]
        ends = np.searchsorted(
            self._entries, blocks[is_eligible] * self._span + max_positions, "right"
        )
        is_candidate = np.zeros(len(self._sizes), dtype=bool)
        is_candidate[self._entry_sets[ragged.concat_ranges(starts, ends - starts)]] = (
            True
        )
        return is_candidate

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``set_id`` with each set in ``other_ids``."""
        has_token = np.zeros(self._vocabulary, dtype=bool)
        sizes = self._sizes[other_ids]
        has_token[self._tokens_of(set_id)] = True
        is_shared = has_token[
            self._tokens[ragged.concat_ranges(self._offsets[other_ids], sizes)]
        ]
        return ragged.row_sums(is_shared, ragged.counts_to_offsets(sizes))

    def difference(self, set_id: int, other_id: int) -> np.ndarray:
        """Return the tokens that are in ``set_id`` but not in ``other_id``."""
        is_missing = np.ones(self._vocabulary, dtype=bool)
        tokens = self._tokens_of(set_id)
        is_missing[self._tokens_of(other_id)] = False
        return tokens[is_missing[tokens]]

    def held(self, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains. Intended for small token arrays."""
        lookup_keys = set_ids[:, None] * self._vocabulary + tokens
        indices = np.searchsorted(self._memberships, lookup_keys)
        return (self._memberships.take(indices, mode="clip") == lookup_keys).sum(axis=1)

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]
