"""Merge sorted string runs by longest common prefix (LCP) (Bingmann, Eberle and Sanders, 2017)."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length, assuming the first ``known`` bytes are equal."""
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Return each sorted string's LCP length with its predecessor, and its remaining bytes."""
    lcps = list(map(common_prefix, strings, [b"", *strings]))
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps)]


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes, int]]],
) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs of ``(lcp, tail, tag)``, yielding ``(lcp, tag)`` in sorted order.

    Each internal node of the loser tree stores its loser's LCP with the string that beat it. Along
    the previous winner's path that string is the winner itself, and the incoming string is
    front-coded against it too. The string with the longer LCP is therefore the smaller, with no byte
    comparison needed. If the LCPs are equal, the comparison starts after that prefix.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    strings, tags = [b""] * num_runs, [0] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int] | None:
        """Push a run's next string up the tree and return the winner, or None at an empty node."""
        lcp, tail, tags[run] = next(iterators[run], (_EXHAUSTED, b"", 0))
        strings[run] = strings[run][:lcp] + tail
        node = (run + num_runs) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                current, other = strings[run], strings[other_run]
                loser_lcps[node] = pair_lcp = common_prefix(current, other, lcp)
                if other[pair_lcp : pair_lcp + 1] < current[pair_lcp : pair_lcp + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner = (0, _EXHAUSTED)
    for run in range(num_runs):
        winner = advance(run)
    while winner[1] != _EXHAUSTED:
        yield winner[1], tags[winner[0]]
        winner = advance(winner[0])
