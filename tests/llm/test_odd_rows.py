"""Test every operator and pipeline stage on edge-case input.

Covers nulls, duplicates, empty and very long texts, conflicting column names and empty tables.
"""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from cytospark.execution.checkpoints import new_scratch_path
from cytospark.llm.credentials import find_credentials
from cytospark.llm.decontamination import find_contamination
from cytospark.llm.exact_dedup import ExactDeduplicator
from cytospark.llm.jaccard_join import JaccardJoin
from cytospark.llm.line_dedup import remove_duplicate_lines
from cytospark.llm.quality import QualityModel
from cytospark.llm.queries import get_tokenizer_path
from cytospark.llm.suffix_dedup import remove_duplicate_passages
from cytospark.llm.token_counts import count_tokens
from cytospark.llm.toxicity import ToxicityModel
from tests.helpers import assert_same_rows, frame, to_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
)

RNG = random.Random(0)
COPIED = generate_prose(RNG)
ITEM = generate_prose(RNG, 2)
LONG = generate_prose(RNG, 3000)
OTHER = generate_prose(RNG)
# This credential is a fake test value.
TEXT_WITH_SECRET = (
    f"{generate_prose(RNG, 12)}\nIts token = 0123456789abcdef0123 is in here."
)

TEXTS = {
    -(2**63): COPIED,
    1: "",
    2: "",
    3: " \n\t",
    4: COPIED,
    5: "Zé " + OTHER,
    6: ITEM,
    7: LONG,
    8: LONG + " And a little more.",
    2**63 - 1: TEXT_WITH_SECRET,
}
"""The canonical text for each document id."""

ROWS = [
    *(TEXTS | {1: None}).items(),
    (4, COPIED),
    (5, "A " + ITEM),
    (None, OTHER),
    (None, None),
]
CONFLICTING_COLUMNS = "score count words lines chosen unwanted_id digest kept component_id n_hit ids".split()
SCHEMA = "score string, text string, doc_id bigint, " + ", ".join(
    f"{n} int" for n in CONFLICTING_COLUMNS[1:]
)


def _run_exact_dedup(docs):
    scratch_dir = new_scratch_path(docs.sparkSession, "odd")
    docs.write.parquet(f"{scratch_dir}/in")
    return ExactDeduplicator(docs.sparkSession, f"{scratch_dir}/in", scratch_dir).run()


def _fit_and_classify(model_cls, docs):
    labels = [(4, 1), (4, 1), (6, 0), (1, 0), (7, None), (None, 1), (99, 1), (8, 7)]
    model = model_cls.fit(
        docs, frame(docs.sparkSession, "doc_id bigint, label int", *labels)
    )
    return model.transform(docs)


def _make_benchmark_items(spark):
    return frame(
        spark,
        "item_id bigint, text string",
        (1, ITEM),
        (1, ITEM),
        (2, None),
        (3, "..."),
    )


OPERATORS = {
    "near": lambda docs: JaccardJoin(docs).components().drop("set_id"),
    "exact": _run_exact_dedup,
    "contamination": lambda docs: find_contamination(
        docs, _make_benchmark_items(docs.sparkSession)
    ),
    "toxicity": partial(_fit_and_classify, ToxicityModel),
    "line quality": partial(_fit_and_classify, QualityModel),
    "passages": remove_duplicate_passages,
    "credentials": find_credentials,
    "tokens": lambda docs: count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json")),
    "lines": remove_duplicate_lines,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    texts = {
        doc_id: (generate_prose if doc_id % 3 else generate_low_quality_text)(rng)
        for doc_id in range(300)
    }
    make_documents_df(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels_df = spark.range(300).selectExpr(
        "id AS doc_id", "int(id % 3 > 0) AS quality"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    _make_benchmark_items(spark).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a lookup of each operator's or stage's Arrow output on edge-case or empty input."""
    extra_values = [None, *range(len(CONFLICTING_COLUMNS) - 2)]
    input_dfs = {
        "odd": frame(
            spark,
            SCHEMA,
            *(("s", text, doc_id, *extra_values) for doc_id, text in ROWS),
        ),
        "empty": frame(spark, SCHEMA),
    }
    jobs = {
        name: partial(stage, spark, sf_dir=folder) for name, stage in STAGES
    } | OPERATORS
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, kind): pool.submit(lambda job, docs: job(docs).toArrow(), job, docs)
            for name, job in jobs.items()
            for kind, docs in input_dfs.items()
        }
    return lambda name, kind="odd": futures[name, kind].result()


@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_empty_input_returns_no_rows_and_same_columns(result, name):
    assert len(result(name, "empty")) == 0
    assert result(name, "empty").column_names == result(name).column_names


@pytest.mark.parametrize("name", ["toxicity", "line quality"])
def test_every_row_is_scored_by_text_only(result, name):
    scores = to_sorted_rows(result(name))
    assert sorted(str(doc_id) for doc_id, _ in scores) == sorted(
        str(doc_id) for doc_id, _ in ROWS
    )
    assert all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert score_by_id[1] == score_by_id[2] and score_by_id[4] == pytest.approx(
        score_by_id[-(2**63)]
    )


def test_near_duplicates(result):
    assert_same_rows(result("near"), plain.find_near_duplicates(TEXTS, 5, 0.8))
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3)} <= set(to_sorted_rows(result("near")))


def test_exact_dedup_keeps_one_row_per_text(result):
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, 6, 7, 8, 2**63 - 1, None)
    ]
    empty_text_rows = [(None, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]
    duplicate_rows = [(-(2**63), 4, 3, False), (4, 4, 3, False), (4, 4, 3, True)]
    assert_same_rows(
        result("exact").select([0, 1, 2, 3]),
        unique_rows + empty_text_rows + duplicate_rows,
    )


def test_contamination(result):
    assert_same_rows(
        result("contamination"), plain.detect_contamination(TEXTS, [(1, ITEM)])
    )


def test_duplicate_passages(result):
    expected = [
        (doc_id, kept_bytes)
        for doc_id, (_, kept_bytes) in plain.repeated_passages(TEXTS, 200).items()
    ]
    assert_same_rows(result("passages").select(["doc_id", "kept"]), expected)


def test_credentials(result):
    actual = {
        doc_id: [(span["kind"], span["start"], span["end"]) for span in spans]
        for doc_id, spans in to_sorted_rows(result("credentials"))
    }
    assert actual == {
        doc_id: plain.find_strong_credentials(text) for doc_id, text in TEXTS.items()
    }


def test_token_counts(result):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in TEXTS.items()
    ]
    assert_same_rows(result("tokens"), expected)


def test_duplicate_lines(result):
    assert_same_rows(result("lines"), plain.repeated_lines(TEXTS))


def test_every_row_is_encoded(result):
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    encoded = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in ROWS
    ]
    assert_same_rows(
        result("sentencepiece"), [(doc_id, ids, len(ids)) for doc_id, ids in encoded]
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [("exact_dedup", {-(2**63), 1}), ("near_dedup", {4, 8}), ("decontamination", {6})],
)
def test_stage_keeps_one_row_per_id_and_preserves_columns(result, stage, dropped):
    canonical_rows = (TEXTS | {1: None}).items()
    extra_values = [None, *range(len(CONFLICTING_COLUMNS) - 2)]
    assert result(stage).column_names == [
        "score",
        "text",
        "doc_id",
        *CONFLICTING_COLUMNS[1:],
    ]
    expected = [
        ("s", text, doc_id, *extra_values)
        for doc_id, text in canonical_rows
        if doc_id not in dropped
    ]
    assert_same_rows(result(stage), expected)


def test_quality_stage_keeps_prose_regardless_of_id_and_drops_empty_texts(result):
    filtered = result("quality")
    assert filtered.column_names == [
        "score",
        "text",
        "doc_id",
        *CONFLICTING_COLUMNS[1:],
    ]
    rows = [
        row
        for row in to_sorted_rows(filtered.select(["doc_id", "text"]))
        if row[0] != 3
    ]
    assert sorted(rows, key=str) == sorted(
        (row for row in ROWS if row[1] and row[0] != 3), key=str
    )
