"""Test the built-in report queries and the pipeline on the sample tables."""

import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cytospark.llm import queries, queries_sql
from tests.helpers import (
    assert_same_rows,
    auc,
    to_sorted_rows,
    run_sql,
    run_concurrently,
)
from tests.llm import plain

REPORT_QUERIES = (
    corpus_pipeline.run,
    queries.near_duplicate_groups,
    queries.exact_duplicates,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.duplicate_passages,
    queries.credential_spans,
    queries.duplicate_lines,
    queries.token_lengths,
    queries.sentencepiece_round_trip,
)


@pytest.fixture(scope="module")
def report(spark, tables):
    futures = run_concurrently(spark, tables, REPORT_QUERIES)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(tables):
    rows = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    return {doc_id: text or "" for doc_id, text in to_sorted_rows(rows)}


@pytest.fixture(scope="module")
def items(tables):
    return to_sorted_rows(pq.read_table(f"{tables}/benchmark.parquet"))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
        (queries.quality_scores, "quality", 4, 2, 0.7),
    ],
)
def test_classifiers_on_held_out_rows(
    report, tables, texts, query, label, folds, fold, threshold
):
    scores = report(query).to_pandas()
    assert sorted(scores.doc_id) == sorted(texts) and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scores.doc_id
    ]
    labels = (
        pq.read_table(f"{tables}/labels.parquet")
        .to_pandas()
        .rename(columns={label: "label"})
    )
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.label).mean() > 0.92
    assert auc(held_out) > 0.9


def test_near_duplicate_groups(report, texts):
    assert_same_rows(
        report(queries.near_duplicate_groups),
        plain.find_near_duplicates(texts, 4, 0.85),
    )


def test_sentencepiece_round_trip(report, texts, processor):
    expected = []
    for doc_id, text in texts.items():
        ids = processor.encode(text, add_eos=True)
        digests = plain.sha256(" ".join(map(str, ids))), plain.sha256(
            processor.decode(ids)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(report(queries.sentencepiece_round_trip), expected)


def test_duplicate_passages(report, texts):
    expected = []
    for doc_id, (spans, kept_bytes) in plain.repeated_passages(texts, 200).items():
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                plain.sha256(kept_bytes),
            )
        )
    assert_same_rows(report(queries.duplicate_passages), expected)


def test_benchmark_overlap(report, texts, items):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            plain.sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in plain.detect_contamination(
            texts, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(report(queries.benchmark_overlap), expected)


def test_credential_spans(report, texts):
    actual = report(queries.credential_spans)
    expected = []
    spans_by_id = dict(to_sorted_rows(actual.select(["doc_id", "spans"])))
    for doc_id, text in texts.items():
        spans = plain.find_strong_credentials(text, group=0)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in plain.BASE_RULES]
        expected.append((doc_id, *counts, plain.sha256(",".join(formatted_spans))))
        assert set(formatted_spans) <= set(spans_by_id[doc_id].split(","))
    assert_same_rows(actual.drop_columns("spans"), expected)


def test_token_lengths(report, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    ]
    assert_same_rows(report(queries.token_lengths), expected)


def test_exact_duplicates(report, texts):
    assert_same_rows(
        report(queries.exact_duplicates), plain.find_exact_duplicates(texts)
    )


def test_duplicate_lines(report, texts):
    rows = plain.repeated_lines(texts)
    expected = [
        (doc_id, n_lines, n_dropped, plain.sha256(text))
        for doc_id, text, n_lines, n_dropped in rows
    ]
    assert_same_rows(report(queries.duplicate_lines), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.duplicate_lines, queries_sql.DUPLICATE_LINES),
    ],
    ids=["overlap", "copies", "lines"],
)
def test_report_matches_reference_sql(report, tables, query, sql):
    expected = run_sql(tables, sql)
    assert report(query).column_names == expected.column_names
    assert_same_rows(report(query), expected)


def test_pipeline_applies_every_stage(report, texts, items, processor):
    scores = report(queries.quality_scores).to_pandas()
    stages = (
        lambda docs: scores.doc_id[scores.predicted == 1],
        lambda docs: [row[0] for row in plain.find_exact_duplicates(docs) if row[3]],
        lambda docs: [
            doc_id
            for doc_id, _, component_id in plain.find_near_duplicates(docs, 5, 0.8)
            if doc_id == component_id
        ],
        lambda docs: [
            row[0] for row in plain.detect_contamination(docs, items) if not row[-1]
        ],
    )
    for stage in stages:
        filtered_texts = {doc_id: texts[doc_id] for doc_id in stage(texts)}
        assert 0 < len(filtered_texts) < len(texts)
        texts = filtered_texts
    encoded = [
        (doc_id, processor.encode(text, add_eos=True)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        report(corpus_pipeline.run),
        [(doc_id, ids, len(ids)) for doc_id, ids in encoded],
    )
