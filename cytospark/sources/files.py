"""Helpers for small files and folders on any Hadoop-compatible file system configured in Spark."""

import base64
import json
import uuid
from bisect import bisect
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.arrays import create_local_df
from cytospark.execution.checkpoints import new_scratch_path

NAMES_PER_PAGE = 50_000


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Another writer has already made {target}")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically. The value may contain NumPy arrays."""
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, default=_encode_ndarray).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()), object_hook=_decode_ndarray)
    finally:
        stream.close()


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of JSON commits in a folder, with consecutive versions starting at 1."""

    spark: SparkSession
    folder: str

    def latest(self) -> int:
        """Return the latest version, or 0 if empty. Uses binary search to avoid listing the folder."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect(range(upper_bound), False, lo=upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def read(self, version: int) -> Any:
        """Read the entry for a version."""
        return read_json(self.spark, self._path(version))

    def write(self, version: int, value: Any) -> None:
        """Commit an entry, failing if another writer has already committed this version."""
        write_json(self.spark, self._path(version), value)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"


def file_id(path: str = "_metadata.file_path") -> Column:
    """Hash the file path into an id that is stable across runs."""
    # Normalise the URI, as Spark reports local paths as both file:/ and file:///.
    return F.xxhash64(F.regexp_replace(path, ":/+", ":/")).alias("file_id")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``(file_id, file_name, modified)`` for the files under a folder without opening them.

    Spark scans skip empty files. If there are any, they are recovered by writing Spark's own file
    listing to a table, one page at a time, and their ``modified`` is null.
    """
    require_input(spark, folder)
    scan_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    non_empty_df = scan_df.select(
        file_id(), "_metadata.file_path", "_metadata.file_modification_time"
    )
    non_empty_df = non_empty_df.toDF("file_id", "file_name", "modified")
    paths = scan_df._jdf.inputFiles()
    if len(paths) == non_empty_df.count():
        return non_empty_df
    listing_path = new_scratch_path(spark, "listing")
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    for start in range(0, len(paths), NAMES_PER_PAGE):
        rows = zip(
            path_seq.slice(start, start + NAMES_PER_PAGE).mkString("\n").split("\n")
        )
        create_local_df(spark, rows, "file_name string").write.parquet(
            listing_path, mode="append"
        )
    all_files_df = spark.read.parquet(listing_path).select(
        file_id("file_name"), "file_name"
    )
    return non_empty_df.unionByName(
        all_files_df.join(non_empty_df, "file_id", "left_anti"),
        allowMissingColumns=True,
    )


def _encode_ndarray(array: np.ndarray) -> dict:
    encoded = base64.b64encode(array.tobytes()).decode()
    return {"dtype": array.dtype.str, "shape": array.shape, "base64": encoded}


def _decode_ndarray(value: dict) -> dict | np.ndarray:
    if "base64" not in value:
        return value
    return np.frombuffer(base64.b64decode(value["base64"]), value["dtype"]).reshape(
        value["shape"]
    )
