"""Truncate lineage by checkpointing to shared storage, where results survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import ExitStack, suppress
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

EVENT_WAIT_SECONDS = 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder; on a cluster other machines
    could not read it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cytospark-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialise(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it as a reliable checkpoint."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialise_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a large DataFrame to the shared directory as compressed Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning. Shuffle file cleanup is enabled for
    the write, since the upstream shuffle files are not needed afterwards.
    """
    spark = frame.sparkSession
    path = new_scratch_path(frame.sparkSession, prefix)
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_CONF, "false")
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def materialise_partitioned(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint a DataFrame so that joins on ``keys`` do not need to shuffle or sort it.

    Adaptive query execution (AQE) would hide the partitioning and sort order from the planner, so
    the checkpoint is written by a separate session with AQE disabled.
    """
    spark = frame.sparkSession
    no_aqe_spark = frame.sparkSession.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    frame.write.parquet(path := new_scratch_path(spark, "partitioned"))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = (
        no_aqe_spark.read.schema(frame.schema)
        .parquet(path)
        .repartition(num_partitions, *keys)
    )
    return materialise(df.sortWithinPartitions(*keys))


def materialise_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the named aggregates in the same pass."""
    observed = ObservedMetrics(frame, **aggregates)
    checkpoint_df = materialise(observed.frame)
    return checkpoint_df, observed.result(checkpoint_df)


class ObservedMetrics:
    """Aggregate metrics collected through an ``Observation`` while ``frame`` is computed."""

    def __init__(self, frame: DataFrame, **aggregates: Column):
        self._observation = Observation()
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self.frame = frame.observe(self._observation, *self._aggregates)

    def result(self, fallback_df: DataFrame) -> dict[str, Any]:
        """Return the metrics. Call this after ``frame`` has been computed.

        Metrics are delivered through Spark's listener bus, which drops events under load. If they
        do not arrive in time, they are recomputed from ``fallback_df``, which must contain the
        same rows as ``frame``.
        """
        result_queue = SimpleQueue()
        Thread(
            target=lambda: result_queue.put(self._observation.get), daemon=True
        ).start()
        with suppress(Empty):
            if metrics := result_queue.get(timeout=EVENT_WAIT_SECONDS):
                return metrics
        return fallback_df.agg(*self._aggregates).first().asDict()
