"""Publish job results atomically and checkpoint completed steps."""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.partitions import run_concurrently
from cytospark.sources import files

MAX_CONCURRENT_WRITES = 8


def is_published(spark: SparkSession, output: str) -> bool:
    """Return whether any run has published results under ``output``."""
    return _get_publish_log(spark, output).latest() > 0


def get_current_folder(spark: SparkSession, output: str) -> str:
    """Return the results folder of the most recently published run."""
    publish_log = _get_publish_log(spark, output)
    if not (latest_version := publish_log.latest()):
        raise FileNotFoundError(f"Nothing has been published in {output}")
    return f"{output}/{publish_log.read(latest_version)['folder']}"


@contextmanager
def atomic_publish(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new folder ``<output>/run-<time>`` and publish it if the block succeeds.

    The commit writes one small pointer file to ``<output>/_published``. No data is moved, so after
    a failure at any point readers see either the previous results or the new ones. Retention of
    superseded runs is left to the data owner.
    """
    name = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{output}/{name}"
    publish_log = _get_publish_log(spark, output)
    publish_log.write(publish_log.latest() + 1, {"folder": name})


def _get_publish_log(spark: SparkSession, output: str) -> files.CommitLog:
    return files.CommitLog(spark, f"{output}/_published")


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the DataFrames concurrently to ``<folder>/<name>`` as Parquet."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> None:
        tables[name].write.parquet(f"{folder}/{name}")

    run_concurrently(spark, write_table, tables, MAX_CONCURRENT_WRITES)


def publish_tables(output: str, tables: Mapping[str, DataFrame]) -> "Results":
    """Atomically replace a job's results with the given tables."""
    spark = next(iter(tables.values())).sparkSession
    with atomic_publish(spark, output) as run_folder:
        write_tables(run_folder, tables)
    return Results(spark, output)


@dataclass(frozen=True)
class Results:
    """The tables that a job published under ``output``, keyed by name."""

    spark: SparkSession
    output: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{get_current_folder(self.spark, self.output)}/{name}"
        )


class CheckpointStore:
    """Stores each completed step of a long-running computation as a small JSON file.

    Checkpoints are keyed by a fingerprint of the input rows and settings, so a restarted run can
    resume and a run on different data starts from scratch. Without a folder, nothing is saved.
    """

    def __init__(self, folder: str | None, rows: DataFrame, settings: object):
        self._spark = rows.sparkSession
        self._folder = folder and f"{folder}/{_compute_fingerprint(rows, settings)}"

    def load(self, step: str) -> Any | None:
        """Return the saved result of a step, or None if it has no checkpoint."""
        path = f"{self._folder}/{step}.json"
        if self._folder and files.exists(self._spark, path):
            return files.read_json(self._spark, path)
        return None

    def save(self, step: str, result: Any) -> None:
        """Save the result of a completed step."""
        if self._folder:
            files.write_json(self._spark, f"{self._folder}/{step}.json", result)


def _compute_fingerprint(rows: DataFrame, settings: object) -> str:
    count_and_checksum = rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))
    ).first()
    return hashlib.sha256(
        repr((tuple(count_and_checksum), settings)).encode()
    ).hexdigest()[:16]
