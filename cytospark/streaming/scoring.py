"""Apply models to incoming reports."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.arrays import create_local_df
from cytospark.execution.checkpoints import materialise
from cytospark.operators.models.clustering import ClusterModel
from cytospark.operators.models.forest import ForestModel, ForestSettings
from cytospark.operators.models.knn import KnnModel
from cytospark.operators.samples import scorable_samples
from cytospark.sources.outputs import is_published
from cytospark.sources.stored import StoredTable
from cytospark.streaming.messages import deduplicate_messages
from cytospark.streaming.stream import Stream


def score_with_knn(messages: DataFrame, model: KnnModel, folder: str) -> Stream:
    """Append ``(message_id, id, prediction, score)``, reusing the k-NN index across batches."""
    model = replace(model, index=model.index.for_many_searches())

    def score_batch(batch_df: DataFrame) -> DataFrame:
        batch_df = materialise(batch_df)
        predictions = model.transform(batch_df.withColumn("id", F.col("message_id")))
        message_scores = predictions.selectExpr(
            "id AS message_id", "prediction", "score"
        )
        return batch_df.select("message_id", "id").join(message_scores, "message_id")

    return Stream.appending(_prepare_samples(messages), folder, score_batch)


def score_with_forest(
    messages: DataFrame,
    train_df: DataFrame,
    folder: str,
    settings: ForestSettings = ForestSettings(),
) -> Stream:
    """Append ``(message_id, id, label, prediction, score)`` using the forest in ``<folder>/model``.

    The forest is trained only if none is saved, so scores stay the same across restarts.
    """
    spark = messages.sparkSession
    model_path = f"{folder}/model"
    if not is_published(spark, model_path):
        ForestModel.fit(train_df, settings).save(spark, model_path)
    samples = _prepare_samples(messages).select("message_id", "id", "label", "features")
    return Stream.appending(
        samples, folder, ForestModel.load(spark, model_path).transform
    )


def run_minibatch_kmeans(
    messages: DataFrame, initial_model: ClusterModel, folder: str
) -> Stream:
    """Maintain ``(centre_id, centre, n, total_rows)`` with mini-batch k-means (Sculley, 2010).

    Each batch's messages are assigned to their nearest centre, which is then updated to the mean of
    all samples assigned to it so far.
    """
    spark = messages.sparkSession
    table = StoredTable(spark, f"{folder}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        centres, sizes = initial_model.centres, np.zeros(
            len(initial_model.ids), dtype=np.int64
        )
        if (previous := table.read_before(batch_id)) is not None:
            previous_rows = sorted(previous.collect())
            centres = np.reshape([row.centre for row in previous_rows], centres.shape)
            sizes[:] = [row.n for row in previous_rows]
        counts, sums = _compute_cluster_sums(
            replace(initial_model, centres=centres), batch_df
        )
        sizes += counts
        centres = (
            centres + (sums - counts[:, None] * centres) / np.maximum(sizes, 1)[:, None]
        )
        rows = (
            (*row, sizes.sum())
            for row in zip(initial_model.ids, centres.tolist(), sizes)
        )
        schema = "centre_id bigint, centre array<double>, n bigint, total_rows bigint"
        table.replace(create_local_df(spark, rows, schema), batch_id)

    return Stream(_prepare_samples(messages), folder, write_batch, table.read)


def _prepare_samples(messages: DataFrame) -> DataFrame:
    return deduplicate_messages(scorable_samples(messages, keep=["message_id"]))


def _compute_cluster_sums(
    model: ClusterModel, samples: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the standardised samples assigned to each centre."""
    totals = (
        model.transform(samples)
        .select("centre_id", F.posexplode_outer("features").alias("position", "value"))
        .groupBy("centre_id", "position")
        .agg(F.count("centre_id").alias("n"), F.sum("value"))
        .filter("n > 0")
    )
    index_by_id = {centre_id: index for index, centre_id in enumerate(model.ids)}
    counts = np.zeros(len(index_by_id), dtype=np.int64)
    sums = np.zeros(model.centres.shape)
    for centre_id, position, count, total in totals.collect():
        counts[index_by_id[centre_id]], sums[index_by_id[centre_id], position] = (
            count,
            total,
        )
    return counts, sums
