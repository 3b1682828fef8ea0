"""Running statistics of reports and model outputs. Late rows count towards their event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.functions.dates import utc_date
from cytospark.functions.labels import encode_diagnosis
from cytospark.functions.names import literal_array
from cytospark.functions.numbers import double_array
from cytospark.operators.correlation import (
    column_moments,
    build_full_matrix,
    merge_moments,
)
from cytospark.operators.metrics import confusion_counts, filter_valid_outputs
from cytospark.operators.models.clustering import ClusterModel
from cytospark.operators.samples import scorable_samples
from cytospark.operators.scaling import Scaler, feature_statistics
from cytospark.schema import MEASUREMENTS
from cytospark.sources.stored import StoredTable
from cytospark.streaming.messages import deduplicate_messages, report_day
from cytospark.streaming.stream import Stream


def track_daily_drift(messages: DataFrame, scaler: Scaler, folder: str) -> Stream:
    """Track ``(day, feature, n, mean, std, shift)``; ``shift`` is the mean after ``scaler``."""
    features_df = messages.select(
        "message_id",
        report_day().alias("day"),
        double_array(MEASUREMENTS).alias("features"),
    )
    position = F.col("position")
    fitted_mean, fitted_scale = (
        F.get(F.lit(list(fitted_values)).cast("array<double>"), position)
        for fitted_values in (scaler.mean, scaler.scale)
    )
    daily_stats = (
        feature_statistics(deduplicate_messages(features_df), ["day"])
        .filter("n > 0")
        .select(
            "day",
            literal_array(MEASUREMENTS)[position].alias("feature"),
            "n",
            "mean",
            "std",
            ((F.col("mean") - fitted_mean) / fitted_scale).alias("shift"),
        )
    )
    return Stream.updating(daily_stats, folder, ["day", "feature"])


def track_correlation(messages: DataFrame, folder: str) -> Stream:
    """Track the correlation matrix of the measurements and the diagnosis over all messages so far.

    Each batch is merged into the stored moments, so earlier messages are never read again.
    """
    variables = ["diagnosis", *MEASUREMENTS]
    moments = StoredTable(messages.sparkSession, f"{folder}/moments")
    matrix = StoredTable(messages.sparkSession, f"{folder}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = column_moments(batch_df, variables)
        previous = moments.read_before(batch_id)
        moments.replace(
            merge_moments(
                current if previous is None else current.unionByName(previous)
            ),
            batch_id,
        )
        matrix.replace(build_full_matrix(moments.read(), variables), batch_id)

    encoded = messages.select(
        "message_id", encode_diagnosis().alias("diagnosis"), *MEASUREMENTS
    )
    return Stream(deduplicate_messages(encoded), folder, write_batch, matrix.read)


def track_daily_cluster_counts(
    messages: DataFrame, model: ClusterModel, folder: str
) -> Stream:
    """Track ``(day, centre_id, n, wcss)``, assigning each message to its nearest fixed centre."""
    samples = scorable_samples(
        messages.withColumn("day", report_day()), keep=["message_id", "day"]
    )
    daily_stats = (
        model.transform(deduplicate_messages(samples))
        .groupBy("day", "centre_id")
        .agg(
            F.count("squared_distance").alias("n"),
            F.sum("squared_distance").alias("wcss"),
        )
        .filter("n > 0")
    )
    return Stream.updating(daily_stats, folder, ["day", "centre_id"])


def track_daily_confusion(outputs: DataFrame, folder: str) -> Stream:
    """Track ``(run_id, day, tn, fp, fn, tp, accuracy, f1)`` from raw model outputs."""
    scored = filter_valid_outputs(outputs).withColumn("day", utc_date("scored_at"))
    return Stream.updating(
        confusion_counts(scored, ["run_id", "day"]), folder, ["run_id", "day"]
    )
