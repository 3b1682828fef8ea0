"""Test the loser-tree merge against sorting, and passage deduplication against brute-force window counts."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytospark.llm import suffix_dedup, suffix_merge
from tests.llm import plain
from tests.llm.corpora import make_documents_df, generate_prose

BYTE_STRINGS = st.lists(st.sampled_from([b"\x00", b"a", b"\xff"]), max_size=6).map(
    b"".join
)


def merge_sorted_runs(runs):
    encoded_runs = [
        zip(*suffix_merge.front_code(sorted(run)), sorted(run)) for run in runs
    ]
    return list(suffix_merge.merge_runs(encoded_runs))


@settings(deadline=None)
@given(st.lists(st.lists(BYTE_STRINGS, max_size=8), max_size=7))
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert merge_sorted_runs(runs) == list(zip(prefix_lengths, sorted_strings))


def test_merge_skips_known_prefixes_when_comparing(monkeypatch):
    strings = [b"x" * 500 + bytes([i]) for i in range(240)]
    runs = [
        list(zip(*suffix_merge.front_code(strings[n::8]), range(30))) for n in range(8)
    ]
    bytes_compared = []
    original_common_prefix = suffix_merge.common_prefix

    def common_prefix_spy(left, right, known_length):
        bytes_compared.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return bytes_compared[-1] + known_length

    monkeypatch.setattr(suffix_merge, "common_prefix", common_prefix_spy)
    assert len(list(suffix_merge.merge_runs(runs))) == 240
    assert sum(bytes_compared) == 7 * 500


def assert_matches_reference(spark, texts, length, **options):
    result_df = suffix_dedup.remove_duplicate_passages(
        make_documents_df(spark, texts), length, **options
    )
    actual = {
        row.doc_id: (list(map(tuple, row.spans)), row.kept)
        for row in result_df.collect()
    }
    assert actual == plain.repeated_passages(texts, length)


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(1, 1000), (14, 10**6), (14, 40)]
)
def test_dedup_matches_reference_on_two_letter_alphabet(
    spark, monkeypatch, length, bucket_suffixes
):
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", 2000)
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(150))) for doc_id in range(60)
    }
    assert_matches_reference(
        spark, texts | {60: "é"}, length, bucket_suffixes=bucket_suffixes
    )


def test_dedup_handles_length_threshold_document_boundaries_and_frequent_passages(
    spark,
):
    rng = random.Random(0)
    short, exact, split, common = (rng.randbytes(150).hex() for _ in range(4))
    texts = [
        *(
            f"<{short[:199]}>",
            f"[{short[:199]}]",
            f"<{exact[:200]}>",
            f"[{exact[:200]}]",
        ),
        *(split[:150], split[150:], split, "z" * 200, "y" * 201, "ñu " * 40_000),
        *(f"é{exact[::-1]}é", f"ũ{exact[::-1]}è"),
        *(
            generate_prose(rng, 2) + common * (i % 3 == 0) + generate_prose(rng, 2)
            for i in range(90)
        ),
    ]
    assert_matches_reference(spark, dict(enumerate(texts)), 200, bucket_suffixes=25)
