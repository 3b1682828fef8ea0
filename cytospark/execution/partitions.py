"""Distribute work across tasks, concurrent jobs and sequential batches."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.arrays import column_ddl, create_local_df
from cytospark.execution.checkpoints import materialise, materialise_with_metrics

SMALL_SCAN_BYTES_PER_CORE = 32 << 20


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, i.e. the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Return one task per core, adjusted to keep the rows per task within the given range."""
    preferred_tasks = min(cores(spark), math.ceil(rows / min_rows))
    return max(1, preferred_tasks, math.ceil(rows / max_rows))


def spread(
    frame: DataFrame,
    bytes_per_core: int = SMALL_SCAN_BYTES_PER_CORE,
    unless_even: bool = False,
) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses every core.

    A large input already has enough splits and is not shuffled. With ``unless_even``, a small input
    with balanced partitions is not shuffled either. That check runs a count, which is worth the
    cost for wide rows.
    """
    num_tasks = cores(frame.sparkSession)
    main_source = frame._jdf.queryExecution().analyzed().collectLeaves().head()
    is_small = int(main_source.stats().sizeInBytes()) < num_tasks * bytes_per_core
    if not is_small or (unless_even and _is_balanced(frame, num_tasks)):
        return frame
    return frame.repartition(num_tasks)


def _is_balanced(frame: DataFrame, num_tasks: int) -> bool:
    """Check that no partition has more than twice the mean number of rows per task."""
    counts = [
        count for _, count in frame.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts, default=0) <= 2 * sum(counts) / num_tasks


def rebalance_by_key(
    frame: DataFrame, keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Repartition by ``keys``, splitting skewed keys across tasks.

    Spark ignores the rebalance hint when adaptive query execution is off, as in streaming
    micro-batches, so range partitioning is used in that case.
    """
    if frame.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return frame.hint("rebalance", *keys)
    return frame.repartitionByRange(*keys, tiebreak_col)


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int
) -> list:
    """Call ``action`` on each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def fit_groups_in_batches(
    groups_df: DataFrame,
    key: str,
    size: int,
    fit: Callable[[Sequence[Row]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Fit one model per row of ``groups_df``, in batches of about ``size`` to bound memory use.

    ``fit`` may run Spark jobs, and returns rows of the key followed by the columns of ``schema``.
    """
    spark = groups_df.sparkSession
    schema = f"{column_ddl(groups_df, key)}, {schema}"
    checkpoint_df, metrics = materialise_with_metrics(groups_df, count=F.count("*"))
    num_batches = max(1, math.ceil(metrics["count"] / size))
    result_dfs = []
    for batch_id in range(num_batches):
        batch = checkpoint_df.filter(
            F.pmod(F.xxhash64(key), F.lit(num_batches)) == batch_id
        ).collect()
        models_df = create_local_df(spark, fit(batch) if batch else [], schema)
        result_dfs.append(materialise(models_df) if num_batches > 1 else models_df)
    return reduce(DataFrame.union, result_dfs)
