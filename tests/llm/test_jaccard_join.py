"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytospark.execution import joins
from cytospark.llm import set_skipping
from cytospark.llm.components import connected_components
from cytospark.llm.jaccard_join import JaccardJoin
from tests.helpers import assert_same_rows, frame
from tests.llm import plain
from tests.llm.corpora import make_documents_df, replace_random_words, words


def run_jaccard_join(sets, threshold):
    tokens = np.concatenate([list(token_set) for token_set in sets])
    sizes = np.array(list(map(len, sets)))
    matches = set_skipping.find_similar_sets(
        tokens, sizes, Fraction(threshold), np.arange(len(sets))
    )
    return sorted(
        ((min(left_id, right_id), max(left_id, right_id)), overlap)
        for left_id, right_ids, overlaps in matches
        for right_id, overlap in zip(right_ids, overlaps)
    )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(1, 40),
    st.lists(st.frozensets(st.integers(1, 50), max_size=8), min_size=1, max_size=25),
    st.sampled_from(["0.3", "0.8", "0.85", "1"]),
)
def test_set_skipping_finds_each_similar_pair_exactly_once(
    size, differences, threshold
):
    sets = [frozenset(range(size)) ^ difference for difference in differences]
    expected = plain.find_similar_pairs(dict(enumerate(sets)), threshold)
    assert run_jaccard_join(sets, threshold) == sorted(expected.items())


def test_highly_similar_sets_need_only_one_index_probe(monkeypatch):
    probes = []
    original_candidates = set_skipping._BlockedIndex.candidates
    monkeypatch.setattr(
        set_skipping._BlockedIndex,
        "candidates",
        lambda *args: probes.append(1) or original_candidates(*args),
    )
    sets = [frozenset(range(100)) ^ {i, 100 + i} for i in range(30)]
    assert len(run_jaccard_join(sets, "0.85")) == 30 * 29 // 2 and len(probes) == 1


@pytest.fixture(scope="module")
def crowded():
    """Build a duplicate-heavy corpus.

    A third of the texts are exact duplicates. The rest are near duplicates around the similarity
    threshold, a chain of successive edits and short texts.
    """
    rng = random.Random(0)
    base, chain = words(rng, 70), [words(rng, 140)]
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], 1)[:-1])
    near_duplicates = [
        replace_random_words(rng, base, rng.randint(1, 2)) for _ in range(70)
    ]
    boundary_cases = [[f"w{n}" for n in range(count)] for count in (23, 20, 19, 16)]
    short_docs = [["One"], ["one"], ["one", "two"], ["É"], ["é"], []]
    texts = [
        " ".join(tokens)
        for tokens in [
            *[base] * 50,
            *near_duplicates,
            *chain,
            *boundary_cases,
            *short_docs,
        ]
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_links_and_components_across_many_small_blocks(spark, crowded):
    join = JaccardJoin(make_documents_df(spark, crowded), 4, 0.85, block_sets=12)
    assert_same_rows(
        join.components().drop("set_id"), plain.find_near_duplicates(crowded, 4, 0.85)
    )

    min_id_by_set = {
        plain.shingles(crowded[doc_id], 4): doc_id
        for doc_id in sorted(crowded, reverse=True)
    }
    pairs = plain.find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 0.85
    )
    assert_same_rows(
        join.links().drop("similarity"), [(*pair, n) for pair, n in pairs.items()]
    )


def test_components_match_reference_without_broadcast_joins(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    join = JaccardJoin(make_documents_df(spark, crowded), 4, 0.85, block_sets=40)
    assert_same_rows(
        join.components().drop("set_id"), plain.find_near_duplicates(crowded, 4, 0.85)
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 999) for leaf in range(100, 130)),
        (500, 500),
    ]
    labels = plain.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(frame(spark, "a bigint, b bigint", *edges))
    assert_same_rows(
        actual, [(node, label) for node, label in labels.items() if node != label]
    )
