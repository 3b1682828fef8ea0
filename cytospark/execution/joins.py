"""Joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

from cytospark.execution.arrays import create_local_df
from cytospark.execution.checkpoints import materialise_with_metrics
from cytospark.execution.partitions import cores
from cytospark.functions.names import quote_identifier

BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 1000
HOT_KEY_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10
_FIELD_BYTES = 16


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, erring on the high side."""
    fixed_size = f"{_FIELD_BYTES * len(frame.columns)}L"
    content_sizes = (
        _content_bytes_sql(quote_identifier(field.name), field.dataType)
        for field in frame.schema
    )
    return F.expr(" + ".join([fixed_size, *filter(None, content_sizes)]))


def _content_bytes_sql(expr: str, data_type: DataType) -> str | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = (
            f"{_FIELD_BYTES} + {_content_bytes_sql('item', data_type.elementType) or 0}"
        )
        return f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_size}), 0)"
    return None


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. Supports inner and left join types."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to spread each over several tasks.

    A hot key's salt count is proportional to its share of the rows, and only the ``lookup_df`` rows
    with hot keys are replicated. At most ``MAX_HOT_KEYS`` key hashes are broadcast.
    """
    key_hash = F.xxhash64(*on)
    lookup_df = lookup_df.hint("merge")
    if not (hot_keys := _find_hot_keys(rows.select(key_hash.alias("key")))):
        return null_safe_join(rows, lookup_df, on, how)
    hot_keys_df = create_local_df(
        rows.sparkSession, hot_keys, "_hash bigint, _salts int"
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(frame: DataFrame, salt: Column) -> DataFrame:
        tagged_df = frame.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hash"), "left"
        )
        return tagged_df.withColumn("_salt", salt).drop("_hash", "_salts")

    # Include the partition ID in the hash so that duplicate rows can get different salts.
    row_salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    joined_df = null_safe_join(
        with_salt(rows, row_salt), with_salt(lookup_df, all_salts), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")


def _find_hot_keys(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return ``(key, num_salts)`` for each key that exceeds one task's share of a sample."""
    counts_df = keys_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    threshold = max(
        _MIN_SAMPLE_COUNT, top_counts.pop(None, 0) / (4 * cores(keys_df.sparkSession))
    )
    return [
        (key, math.ceil(n / threshold))
        for key, n in top_counts.items()
        if n > threshold
    ]


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its estimated size in bytes.

    Uses a broadcast join up to ``BROADCAST_BYTES`` and a salted shuffle join above that.
    """

    frame: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, frame: DataFrame) -> "Lookup":
        """Create a lookup by checkpointing a DataFrame and estimating its size."""
        lookup_df, metrics = materialise_with_metrics(
            frame, size=F.sum(estimate_row_bytes(frame))
        )
        return cls(lookup_df, metrics["size"] or 0)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def join_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` (left) with this table (right), treating null keys as equal."""
        if self.fits_broadcast:
            return null_safe_join(rows, F.broadcast(self.frame), on, how)
        return salted_join(rows, self.frame, on, how)
