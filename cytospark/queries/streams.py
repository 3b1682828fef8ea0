"""Replay a table through each streaming job in micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from cytospark.execution.checkpoints import new_scratch_path
from cytospark.operators.models.knn import KnnModel
from cytospark.queries.inputs import (
    load_labelled_biopsies,
    fit_registry_scaler,
    load_cluster_model,
)
from cytospark.sources.tables import load_table
from cytospark.streaming import ingest, monitoring, scoring
from cytospark.streaming.replay import replay


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV exports and return the record counts for each file."""
    exports = replay(load_table(spark, folder, "biopsy_files"), "arrived_at")
    ingest_log = ingest.ingest_exports(
        exports, new_scratch_path(spark, "exports")
    ).drain()
    return ingest_log.drop("file_name")


def stream_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report for each sample, handling late and out-of-order corrections."""
    return ingest.upsert_latest_reports(
        _replay_feed(spark, folder), new_scratch_path(spark, "reports")
    ).drain()


def stream_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the benign and malignant cohorts from triples that may arrive in any order."""
    triples = replay(load_table(spark, folder, "triples"))
    return ingest.join_cohort_members(
        triples, new_scratch_path(spark, "cohorts")
    ).drain()


def stream_scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measurement's daily mean, standard deviation and drift from the registry scaler."""
    scaler = fit_registry_scaler(spark, folder)
    output = new_scratch_path(spark, "drift")
    return monitoring.track_daily_drift(
        _replay_feed(spark, folder), scaler, output
    ).drain()


def stream_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running correlation matrix over all reports."""
    output = new_scratch_path(spark, "correlation")
    return monitoring.track_correlation(_replay_feed(spark, folder), output).drain()


def stream_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily report count and within-cluster sum of squares per predefined centroid."""
    model = load_cluster_model(spark, folder)
    output = new_scratch_path(spark, "cluster-counts")
    return monitoring.track_daily_cluster_counts(
        _replay_feed(spark, folder), model, output
    ).drain()


def stream_daily_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily confusion matrix, accuracy and F1 score for each run."""
    predictions = replay(load_table(spark, folder, "model_outputs"), "scored_at")
    return monitoring.track_daily_confusion(
        predictions, new_scratch_path(spark, "confusion")
    ).drain()


def stream_knn_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each report by its five nearest neighbours among the labelled biopsies."""
    model = KnnModel.fit(load_labelled_biopsies(spark, folder))
    feed = replay(
        load_table(spark, folder, "biopsy_feed"), "received_at", fit_shuffles=False
    )
    return scoring.score_with_knn(feed, model, new_scratch_path(spark, "knn")).drain()


def stream_forest_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each report with a random forest that is trained on the registry and saved once."""
    train_df = load_labelled_biopsies(spark, folder)
    output = new_scratch_path(spark, "forest")
    return scoring.score_with_forest(
        _replay_feed(spark, folder), train_df, output
    ).drain()


def stream_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Update the predefined centroids by running mini-batch k-means over the reports."""
    initial_model = load_cluster_model(spark, folder)
    output = new_scratch_path(spark, "centres")
    return scoring.run_minibatch_kmeans(
        _replay_feed(spark, folder), initial_model, output
    ).drain()


def _replay_feed(spark: SparkSession, folder: str) -> DataFrame:
    return replay(load_table(spark, folder, "biopsy_feed"), "received_at")
