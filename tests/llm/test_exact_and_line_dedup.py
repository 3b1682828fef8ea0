"""Test exact deduplication across batches and restarts, and line deduplication across ranges."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cytospark.execution import joins
from cytospark.llm.exact_dedup import ExactDeduplicator
from cytospark.llm.line_dedup import compute_keep_bitmaps, remove_duplicate_lines
from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_exact_dedup_restores_state_after_restart_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    input_dir = tmp_path / "in box"
    rng = random.Random(0)
    input_dir.mkdir()
    first_batch = {
        doc_id: rng.choice(["Copy", "copy", f"text {doc_id % 200}"])
        for doc_id in range(300, 900)
    }
    second_batch = {
        doc_id: f"TEXT {doc_id % 400}" for doc_id in (*range(300), *range(900, 1000))
    }
    second_batch |= {1: "É", 2: "é", 3: "COPY"}
    for name, texts in (("a [1].parquet", first_batch), ("b.parquet", second_batch)):
        pq.write_table(
            pa.table({"doc_id": [*texts], "text": [*texts.values()]}), input_dir / name
        )
        decisions_df = ExactDeduplicator(
            spark, str(input_dir), str(tmp_path), digest_bytes=1
        ).run()

    assert_same_rows(
        decisions_df.drop("original_id"),
        plain.find_exact_duplicates(first_batch | second_batch),
    )
    assert decisions_df.filter("doc_id = 3").first().original_id in first_batch
    assert any(tmp_path.glob("checkpoint/state/0/*/*.changelog"))


def test_line_dedup_handles_skewed_line_spanning_multiple_ranges(spark, uncoalesced):
    rng = random.Random(0)
    common_lines = [
        "All rights reserved",
        " ALL rights reserved\r",
        "\x0ball rights reserved \x0c",
    ]
    edge_case_lines = [
        "",
        "too short",
        "ten chars!",
        "é" * 9,
        "É" * 10,
        "é" * 10,
        "\xa0ten chars!",
    ]

    def generate_line():
        return rng.choice(
            [
                *common_lines,
                rng.choice(edge_case_lines),
                f"line number {rng.random():.2f}",
            ]
        )

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(rng.randrange(12)))
        for doc_id in range(-9, 300)
    }
    assert_same_rows(
        remove_duplicate_lines(make_documents_df(spark, texts)),
        plain.repeated_lines(texts),
    )


def test_bitmaps_are_run_length_encoded_and_keep_duplicates_within_first_document(
    spark,
):
    shared_line = "a line that is shared"
    texts = {
        1: f"{shared_line}\n{shared_line}",
        2: "\n".join([shared_line, "own", "own", *[shared_line] * 500]),
    }
    assert_same_rows(
        compute_keep_bitmaps(make_documents_df(spark, texts)),
        [(2, [0, 1, 3, 503], 501)],
    )
