"""Tests for idempotent and atomic writes to stored tables and the registry."""

import pytest

from cytospark.plans.registry import Registry
from cytospark.queries.preparation_sql import FEED_UPSERT
from cytospark.sources import stored
from cytospark.sources.stored import StoredTable, UpsertTable
from cytospark.sources.tables import load_table
from tests.helpers import assert_same_rows, frame, run_sql


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id, value in ((0, 10), (1, 11), (1, 12)):
        table.append(spark.range(value, value + 1), batch_id)
    assert_same_rows(table.read(), [(10,), (12,)])
    assert_same_rows(table.read_before(1), [(10,)])
    assert table.read_before(0) is None


def test_appends_use_tiered_compaction_and_last_batch_can_be_retried(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER_LOADS", 2)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(5)])
    assert table.version == 7 and len(table._manifest()["folders"]) == 2


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('stopped halfway')) id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER_LOADS", 2)
    table = UpsertTable(spark, str(tmp_path), ["key"], ["time"])
    batches = [
        [("a", 2), ("b", None), ("b", None)],
        [("a", 1), (None, 1)],
        [("c", 1)],
        [("b", 0), (None, 0)],
    ]
    for rows in batches:
        table.upsert(frame(spark, "key string, time int", *rows))
    assert_same_rows(table.read(), [("a", 2), ("b", 0), ("c", 1), (None, 1)])


def test_registry_is_independent_of_feed_batching(spark, tables, tmp_path):
    feed_df = load_table(spark, tables, "biopsy_feed")
    registry = Registry(spark, str(tmp_path))
    registry.initialise(load_table(spark, tables, "biopsies"))
    for bucket in (1, 0, 1):
        registry.apply(feed_df.filter(f"pmod(hash(message_id), 2) = {bucket}"))
    assert_same_rows(
        registry.samples.read().drop("reported_at"), run_sql(tables, FEED_UPSERT)
    )
    null_id_messages = run_sql(
        tables, "SELECT DISTINCT message_id FROM biopsy_feed WHERE id IS NULL"
    )
    assert_same_rows(registry.quarantine.read().select("message_id"), null_id_messages)
