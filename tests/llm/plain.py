"""Brute-force reference implementations of the operators, over a mapping of ids to texts."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text):
    return text.encode().lower().decode()


def shingles(text, width):
    words = text.encode().lower().split()
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(sets, threshold):
    threshold = Fraction(str(threshold))
    sorted_sets = sorted(item for item in sets.items() if item[1])
    pairs = {}
    for (left_id, left), (right_id, right) in combinations(sorted_sets, 2):
        if 4 * min(len(left), len(right)) >= max(len(left), len(right)):
            overlap = len(left & right)
            if (
                overlap
                and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
            ):
                pairs[left_id, right_id] = overlap
    return pairs


def components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicates(texts, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = components(sets, find_similar_pairs(sets, threshold))
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in texts]


def repeated_passages(texts, length):
    """Return the removed duplicate spans and the remaining bytes of each document."""
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}

    def hash_windows(content):
        return (
            hash(content[offset : offset + length])
            for offset in range(len(content) - length + 1)
        )

    counts, results = Counter(), {}
    for content in contents.values():
        counts.update(hash_windows(content))
    for doc_id, content in contents.items():
        spans = []
        for offset, window_hash in enumerate(hash_windows(content)):
            if counts[window_hash] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        bounds = [0, *(bound for span in spans for bound in span), len(content)]
        results[doc_id] = spans, b"".join(
            content[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
    return results


def detect_contamination(texts, items, ngram_size=13):
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for ``(item_id, text)`` items."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")))

    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return results


def find_strong_credentials(text, group=1):
    """Return ``(kind, start, end)`` spans sorted by start; ``group=0`` spans the whole match."""
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_exact_duplicates(texts):
    sorted_ids = sorted(texts, key=lambda doc_id: lower(texts[doc_id]))
    results = []
    for text, group in groupby(sorted_ids, lambda doc_id: lower(texts[doc_id])):
        doc_ids = list(group)
        results += [
            (doc_id, max(doc_ids), len(doc_ids), doc_id == max(doc_ids), sha256(text))
            for doc_id in doc_ids
        ]
    return results


def repeated_lines(texts, min_length=10):
    """Deduplicate lines across documents and return ``(doc_id, text, n_lines, n_dropped)`` rows."""
    first_doc_by_line, results = {}, []
    for doc_id in sorted(texts):
        lines, kept_lines = texts[doc_id].split("\n"), []
        for line in lines:
            normalised = lower(line).strip(" \t\n\x0b\x0c\r")
            if (
                len(normalised) < min_length
                or first_doc_by_line.setdefault(normalised, doc_id) == doc_id
            ):
                kept_lines.append(line)
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results
