"""SparkSession setup with defaults tuned for this library's jobs."""

import os
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeat their plans; these settings let Spark reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming deduplication state holds every message id and would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# The full path of a Unix domain socket is limited to about 100 bytes.
_MAX_SOCKET_DIR_LENGTH = 50


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings affect only speed and memory use, not results."""
    conf = {**DEFAULT_SPARK_CONF, **_socket_settings(master), **(settings or {})}
    builder = SparkSession.builder.appName("cytospark").config(map=conf)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _socket_settings(master: str | None) -> dict[str, str]:
    """Use Unix domain sockets for Python workers in local mode, as TCP adds 40 ms per task."""
    socket_dir = tempfile.gettempdir()
    is_local = (master or "").partition("[")[0] == "local"
    if (
        not is_local
        or os.name != "posix"
        or len(os.fsencode(socket_dir)) > _MAX_SOCKET_DIR_LENGTH
    ):
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }
