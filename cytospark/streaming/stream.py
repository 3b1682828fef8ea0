"""A streaming query paired with the stored table it writes to."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cytospark.sources.stored import StoredTable, UpsertTable


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame with an idempotent ``foreachBatch`` sink.

    Spark logs each batch in ``<folder>/checkpoint`` and replays the last one after an interruption.
    ``write_batch`` keys its writes by batch ID, so a replay overwrites them, which gives
    exactly-once output.
    """

    rows: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    @classmethod
    def appending(
        cls,
        df: DataFrame,
        folder: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Stream":
        """Append each batch, after an optional batch ``transform``, to ``<folder>/table``."""
        table = StoredTable(df.sparkSession, f"{folder}/table")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(transform(batch_df) if transform else batch_df, batch_id)

        return cls(df, folder, write_batch, table.read)

    @classmethod
    def updating(
        cls, aggregates: DataFrame, folder: str, key: Sequence[str]
    ) -> "Stream":
        """Upsert each batch's updated aggregates into ``<folder>/table``."""
        table = UpsertTable(aggregates.sparkSession, f"{folder}/table", key, ["batch"])

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(
                batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
            )

        return cls(
            aggregates,
            folder,
            write_batch,
            lambda: table.read().drop("batch"),
            "update",
        )

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume in the background, with an optional Structured Streaming trigger."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> DataFrame:
        """Process all currently available input, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
