"""Replay a stored table through a streaming job, for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import new_scratch_path
from cytospark.execution.partitions import compute_task_count

DEFAULT_NUM_BATCHES = 3
ROWS_PER_TASK_RANGE = (1000, 1_000_000)


def replay(
    df: DataFrame,
    arrival_col: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    fit_shuffles: bool = True,
) -> DataFrame:
    """Stream the DataFrame's rows, unchanged, in micro-batches of roughly equal size.

    Batches are ordered by the timestamp or numeric column ``arrival_col``, or else by a row hash.
    Adaptive query execution cannot size state partitions, so the stream gets its own session with
    shuffle partitions sized to its batches. Disable ``fit_shuffles`` if it joins a larger table.
    """
    spark = df.sparkSession
    sort_key = (F.col(arrival_col) if arrival_col else F.hash("*")).cast("double")
    quantiles = [batch_id / batches for batch_id in range(batches)]
    row_count, lower_bounds = df.agg(
        F.count("*"), F.percentile_approx(sort_key, quantiles)
    ).first()
    batch_col = sum(
        (
            F.when(sort_key > bound, 1).otherwise(0)
            for bound in (lower_bounds or [])[1:]
        ),
        F.lit(0),
    )
    num_tasks = compute_task_count(spark, row_count // batches, *ROWS_PER_TASK_RANGE)
    source_dir = new_scratch_path(spark, "replay")
    # Write batches in order, because the file source processes the oldest files first.
    for batch_id in range(batches):
        df.filter(batch_col == batch_id).repartition(num_tasks).write.parquet(
            source_dir, mode="append"
        )
    if fit_shuffles:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", num_tasks)
    reader = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", num_tasks)
    return reader.parquet(source_dir)
