"""Test credential linking and benchmark decontamination, which use only Spark SQL."""

import random
import re

import pytest

from cytospark.execution import joins
from cytospark.llm import credentials, decontamination, queries
from cytospark.llm.credentials import find_credentials
from cytospark.llm.decontamination import find_contamination
from tests.helpers import assert_same_rows, frame
from tests.llm import plain
from tests.llm.corpora import make_documents_df, words

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0000" * 2
FAKE_SECRET_KEY = "Made+Up/Key0" * 4
PAIRED_CREDENTIAL_CASES = {
    f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID),
        ("key", FAKE_SECRET_KEY),
    ],
    f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": [
        ("key", FAKE_SECRET_KEY),
        ("access", FAKE_ACCESS_KEY_ID),
    ],
    f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": [
        ("access", FAKE_ACCESS_KEY_ID)
    ],
    f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
    f"{FAKE_SECRET_KEY} pwd=made-up": [],
    "see https://db.example and user: nobody": [],
    "😀 User=nobody; Pwd=made-up;\nhost: db.example": [
        ("login", "nobody"),
        ("password", "made-up"),
        ("host", "db.example"),
    ],
    "ftp://db.example/x password='made.up.value'": [
        ("url", "ftp://db.example/x"),
        ("assign", "made.up.value"),
    ],
}


def test_weak_candidates_are_reported_only_when_paired_with_nearby_match(spark):
    texts = dict(enumerate(PAIRED_CREDENTIAL_CASES))
    actual = {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end]) for span in spans
        ]
        for doc_id, spans in find_credentials(make_documents_df(spark, texts)).collect()
    }
    assert actual == PAIRED_CREDENTIAL_CASES


def test_strong_spans_are_leftmost_matches_meeting_min_length(spark):
    fragments = [
        "Token",
        "API_key",
        "passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "\n\n",
        "😀",
        "AKIA",
    ]
    fragments += ["0123abcd", "deadbeef", "MADEUP7", "token=", "secret: '"]
    rng = random.Random(0)
    texts = {doc_id: "".join(rng.choices(fragments, k=60)) for doc_id in range(300)}
    actual = {
        doc_id: [(span.kind, span.start, span.end) for span in spans if span.is_strong]
        for doc_id, spans in find_credentials(make_documents_df(spark, texts)).collect()
    }
    assert actual == {
        doc_id: plain.find_strong_credentials(text) for doc_id, text in texts.items()
    }
    assert {kind for spans in actual.values() for kind, _, _ in spans} == set(
        plain.BASE_RULES
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = {
        1: f"😀 Token = '0123456789abcdef' {FAKE_ACCESS_KEY_ID}",
        2: "password = too.short",
    }
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:27,hex:11:27,access:29:53"
    expected = [
        (1, 1, 1, 1, plain.sha256(spans), spans),
        (2, 0, 0, 0, plain.sha256(""), ""),
    ]
    assert_same_rows(queries.credential_spans(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_contamination_matches_reference_for_all_ngram_lengths(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_text(n_words):
        return " ".join(rng.choices(["ab", "Ab,", "É", "é"], k=n_words))

    long_item = " ".join(words(rng, 30))
    items = [
        (10, long_item),
        (9, long_item),
        (2, "Lone"),
        (3, "two words"),
        (None, "no id at all"),
        (4, ""),
    ]
    items += [(100 + size, generate_text(size)) for size in (5, 6, 7, 12, 13, 14, 200)]
    tokens = long_item.split()
    rows = [
        long_item.upper(),
        *(" ".join(tokens[a:b]) for a, b in ((0, 13), (17, 30), (3, 15), (2, 25))),
    ]
    rows += [
        "x " * 19 + "LONE",
        "x " * 20 + "lone",
        "two-words two",
        "No id, at all!",
        "two",
    ]
    texts = dict(
        enumerate(rows + [generate_text(rng.randrange(300)) for _ in range(80)])
    )
    benchmark_df = frame(spark, "item_id bigint, text string", *items)
    actual = find_contamination(make_documents_df(spark, texts), benchmark_df)
    assert_same_rows(actual, plain.detect_contamination(texts, items))


def test_empty_benchmark_reports_no_contamination(spark):
    benchmark_df = frame(spark, "item_id bigint, text string")
    actual = find_contamination(
        make_documents_df(spark, {1: "a b", 2: None}), benchmark_df
    )
    assert_same_rows(actual, [(1, 2, 0, [], False), (2, 0, 0, [], False)])


def test_scan_plans_have_no_python_udfs_or_cross_joins(spark, capsys):
    docs = make_documents_df(spark, {1: "a b c"})
    shingles_df = decontamination._explode_document_shingles(docs, [3])
    decontamination._candidates(shingles_df, shingles_df, 13).explain()
    credentials._find_paired_weak_candidates(
        credentials._find_candidates(docs, credentials.RULES), 200
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
