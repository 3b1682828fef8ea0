"""Map-side deduplication that needs no shuffle and holds one batch in memory at a time."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, before a shuffle sends a key to one task.

    ``distinct`` does this automatically in batch jobs, but streaming operators and ``repartition``
    do not.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
