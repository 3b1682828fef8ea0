"""Tests for exactly-once results when a stream fails between writing and committing a batch."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise
from cytospark.execution.copies import deduplicate_locally
from cytospark.queries import streams_sql
from cytospark.queries.inputs import load_cluster_model
from cytospark.sources.tables import load_table
from cytospark.streaming import ingest, monitoring, scoring
from cytospark.streaming.replay import replay
from cytospark.vocabulary import CORE_NAMESPACE
from tests.helpers import (
    assert_same_rows,
    auc,
    run_lloyd_kmeans,
    load_measured_rows,
    find_nearest_centres,
    run_sql,
    standardise,
)

LINK = f"{CORE_NAMESPACE}hasDiagnosis"
CODE = f"{CORE_NAMESPACE}diagnosis"


def replay_in_stored_order(df):
    """Replay a table in stored order, so duplicates and late rows arrive in later micro-batches."""
    indexed_df = materialise(df.withColumn("place", F.monotonically_increasing_id()))
    return replay(indexed_df, "place").drop("place")


def drain_with_restart(build_stream):
    first_run = build_stream()

    def write_then_fail(batch_df, batch_id):
        first_run.write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(first_run, write_batch=write_then_fail).drain()
    return build_stream().drain()


@pytest.mark.parametrize(
    ("table", "job", "sql"),
    [
        ("biopsy_files", ingest.ingest_exports, streams_sql.STREAM_CSV_INGEST),
        (
            "biopsy_feed",
            ingest.upsert_latest_reports,
            streams_sql.STREAM_LATEST_REPORTS,
        ),
        ("triples", ingest.join_cohort_members, streams_sql.STREAM_COHORTS),
        ("biopsy_feed", monitoring.track_correlation, streams_sql.STREAM_CORRELATION),
        (
            "model_outputs",
            monitoring.track_daily_confusion,
            streams_sql.STREAM_DAILY_CONFUSION,
        ),
    ],
    ids=["exports", "reports", "cohorts", "correlation", "confusion"],
)
def test_stream_matches_reference_sql_after_restart(
    spark, data_dir, tmp_path, table, job, sql
):
    input_dir = str(data_dir / "sf0.001")
    stream_df = replay_in_stored_order(load_table(spark, input_dir, table))
    result_df = drain_with_restart(lambda: job(stream_df, str(tmp_path)))
    expected = run_sql(input_dir, sql)
    assert_same_rows(result_df.select(expected.column_names), expected)


def run_cohort_batch(spark, base_dir, *triples):
    """Append a batch of triples to the input under ``base_dir`` and return the cohort stream."""
    schema = "subject string, predicate string, object string, is_literal boolean"
    batch_df = spark.createDataFrame(triples, schema).coalesce(1)
    batch_df.write.parquet(f"{base_dir}/in", mode="append")
    stream_df = spark.readStream.schema(schema).parquet(f"{base_dir}/in")
    return ingest.join_cohort_members(stream_df, f"{base_dir}/out")


def test_cohort_stream_scans_batch_once_and_shuffles_links_once(
    spark, tmp_path, capsys
):
    rows = [
        ("one", LINK, "d", False),
        ("d", CODE, "B", True),
        ("one", "size", "1", True),
    ]
    cohort_stream = run_cohort_batch(spark, tmp_path, *rows)
    query = cohort_stream.start(availableNow=True)
    query.awaitTermination()
    query.explain()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    # Expect one shuffle for the triples, two for the diagnosis codes and one for cohort members.
    assert capsys.readouterr().out.count("- Exchange") == 4
    assert_same_rows(cohort_stream.result(), [("B", "one")])


def test_cohort_stream_handles_edge_case_triples_and_restart_with_new_partition_count(
    spark, tmp_path
):
    first_batch = [
        ("early", LINK, "late code", False),
        (None, LINK, "late code", False),
        ("early code", CODE, "M", True),
        ("no finding", LINK, None, False),
        (None, CODE, "B", True),
        ("only a text", LINK, "early code", True),
        ("no kind", LINK, "early code", None),
        ("no predicate", None, "early code", False),
        ("early code", CODE, "B", False),
        ("early code", CODE, "", True),
    ]
    second_batch = [("late code", CODE, code, True) for code in "BM"] + [
        ("", LINK, "early code", False)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    assert (
        run_cohort_batch(session, tmp_path, *first_batch, *first_batch)
        .drain()
        .isEmpty()
    )
    session.conf.set("spark.sql.shuffle.partitions", 3)
    expected = [
        ("M", ""),
        *((code, patient) for code in "BM" for patient in ("early", None)),
    ]
    assert_same_rows(
        run_cohort_batch(session, tmp_path, *second_batch).drain(), expected
    )
    assert_same_rows(
        run_cohort_batch(session, tmp_path, *first_batch, *second_batch).drain(),
        expected,
    )


def test_replay_emits_batches_in_arrival_order(spark, tmp_path):
    batches = []
    stream_df = replay(
        spark.range(90).selectExpr("timestamp_seconds(id * 7 % 90) AS time"), "time"
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            sorted(row.time.timestamp() for row in batch_df.collect())
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert batches == [list(range(start, start + 30)) for start in (0, 30, 60)]


def test_deduplicate_locally_removes_duplicates_within_each_partition(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "'x' AS other"
    )
    counts = dict(deduplicate_locally(df, ["key"]).groupBy("key").count().collect())
    assert counts.pop(-1) == 3 and len(counts) == 6000


def test_minibatch_kmeans_counts_each_message_once_and_approaches_lloyd_cost(
    spark, tables, tmp_path
):
    messages_df = replay_in_stored_order(load_table(spark, tables, "biopsy_feed"))
    initial_model = load_cluster_model(spark, tables)
    clusters_pdf = drain_with_restart(
        lambda: scoring.run_minibatch_kmeans(messages_df, initial_model, str(tmp_path))
    ).toPandas()
    feed_pdf, feed_features = load_measured_rows(tables, "biopsy_feed")
    registry_features = load_measured_rows(tables)[1]
    points = standardise(
        feed_features[~feed_pdf.message_id.duplicated()], registry_features
    )
    lloyd_costs = run_lloyd_kmeans(
        points, standardise(load_measured_rows(tables, "centres")[1], registry_features)
    )[1]
    assert {clusters_pdf.n.sum(), *clusters_pdf.total_rows} == {len(points)}
    assert (
        find_nearest_centres(points, clusters_pdf.centre.tolist())[1].sum()
        <= 1.3 * lloyd_costs.sum()
    )
