"""Pack rows into NumPy blocks for iterative algorithms that scan the same data many times."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytospark.execution.arrays import chunk_batches_by_key, to_matrix
from cytospark.execution.partitions import cores, compute_task_count
from cytospark.execution.workers import freeze_libraries

BLOCK_ROWS = 65_536
TASK_ROWS_RANGE = (4096, 8 * BLOCK_ROWS)
FAN_IN = 32

Block = dict[str, np.ndarray]
"""A columnar batch of rows, keyed by column name. Array columns are stored as matrices."""


def to_block(table: pa.Table) -> Block:
    """Convert an Arrow table to a block."""
    return {
        name: (
            to_matrix(column) if pa.types.is_nested(column.type) else column.to_numpy()
        )
        for name, column in zip(table.column_names, table.columns)
    }


def take(block: Block, rows: np.ndarray | slice) -> Block:
    """Select the given rows from a block."""
    return {name: values[rows] for name, values in block.items()}


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate blocks row-wise."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def encode(block: Block) -> bytes:
    """Serialise a block for storage in a binary column."""
    return pickle.dumps(block, protocol=pickle.HIGHEST_PROTOCOL)


def decode(value: pa.BinaryScalar) -> Block:
    """Deserialise a block from a binary column value."""
    return pickle.loads(value.as_buffer())


def pack_blocks(
    rows: DataFrame,
    keys: Sequence[str] = (),
    max_rows: int = BLOCK_ROWS,
    convert: Callable[[Block], Block] = dict,
) -> DataFrame:
    """Pack each partition's rows, in ``id`` order, into ``(*keys, part, block)`` rows.

    Each block holds at most ``max_rows`` rows of one key; ``part`` is its index within that key.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, table in chunk_batches_by_key(batches, keys, max_rows):
            block = convert(to_block(table.drop_columns(list(keys))))
            yield pa.RecordBatch.from_pydict(
                {
                    **{key: table[key][:1].combine_chunks() for key in keys},
                    "part": pa.array([part], pa.int32()),
                    "block": [encode(block)],
                }
            )

    schema = StructType([rows.schema[key] for key in keys]).add("part", "integer")
    sorted_df = rows.sortWithinPartitions(*keys, "id")
    return sorted_df.mapInArrow(pack_partition, schema.add("block", "binary"))


class CachedBlocks:
    """Context manager that packs rows into blocks once and caches them until exit.

    The cache keeps its lineage and packing is deterministic, so blocks are recomputed identically
    after an executor is lost.
    """

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        convert: Callable[[Block], Block] = dict,
        rows_per_task: tuple[int, int] = TASK_ROWS_RANGE,
        force_shuffle: bool = False,
    ):
        """Hash-partition ``count`` rows by ``id``, sizing tasks to the ``rows_per_task`` range.

        A large input with enough partitions is not repartitioned unless ``force_shuffle`` is set.
        """
        self.count = count
        self.tasks = compute_task_count(rows.sparkSession, count, *rows_per_task)
        can_skip_shuffle = not force_shuffle and self.tasks > cores(rows.sparkSession)
        if (
            can_skip_shuffle
            and 2 * (num_partitions := rows.rdd.getNumPartitions()) >= self.tasks
        ):
            self.tasks = num_partitions
        else:
            rows = rows.repartition(self.tasks, "id")
        self.frame = pack_blocks(rows, convert=convert).select("block")

    def __enter__(self) -> Self:
        self.frame.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.frame.unpersist()

    def flat_map(
        self, func: Callable[[Block], Iterable[Mapping]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the column mappings it yields as a DataFrame."""

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                yield from map(pa.RecordBatch.from_pydict, func(block))

        return self.frame.mapInArrow(map_partition, schema)

    def total(
        self,
        func: Callable[[Block], Mapping[int, np.ndarray]],
        max_partials: int | None = None,
    ) -> dict[int, np.ndarray]:
        """Apply ``func`` to each block and sum the resulting vectors by key.

        One pass can serve many models, each under its own key. Partial sums are tree-aggregated in
        a deterministic order, so no process receives more than ``FAN_IN`` vectors per key. For long
        vectors, set ``max_partials`` to keep reducing on the executors until at most that many
        remain per key.
        """

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for block in iter_blocks(batches):
                for key, vector in func(block).items():
                    sums[key] = sums.get(key, 0.0) + np.asarray(
                        vector, dtype=np.float64
                    )
            if sums:
                vectors = [vector.tobytes() for vector in sums.values()]
                yield pa.RecordBatch.from_pydict({"key": list(sums), "vector": vectors})

        partials_df = self.frame.mapInArrow(sum_partition, "key bigint, vector binary")
        num_partials = self.tasks
        max_partials = max_partials or FAN_IN
        if num_partials > max_partials:
            partials_df = partials_df.withColumn("sender", F.spark_partition_id())
        while num_partials > max_partials:
            partials_df = (
                partials_df.withColumn("receiver", F.floor(F.col("sender") / FAN_IN))
                .groupBy("key", "receiver")
                .applyInArrow(_sum_vectors, "key bigint, vector binary, sender bigint")
            )
            num_partials = math.ceil(num_partials / FAN_IN)
        table, totals = partials_df.toArrow(), {}
        if self.tasks > max_partials:
            table = table.sort_by("sender")
        for key, vector in zip(table["key"].to_pylist(), table["vector"]):
            totals[key] = totals.get(key, 0.0) + np.frombuffer(vector.as_buffer())
        return totals


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield the deserialised blocks from a task's input batches."""
    freeze_libraries()
    for batch in batches:
        yield from map(decode, batch["block"])


def _sum_vectors(table: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(vector.as_buffer())
        for vector in table.sort_by("sender")["vector"]
    )
    return pa.table(
        {
            "key": table["key"][:1],
            "vector": [total.tobytes()],
            "sender": table["receiver"][:1],
        }
    )
