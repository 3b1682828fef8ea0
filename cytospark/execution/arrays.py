"""Convert data between Spark, Arrow and NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_aligned_array(values: np.ndarray) -> np.ndarray:
    """Return a row-major copy aligned to a cache line, for faster SIMD operations."""
    buffer = np.empty(values.nbytes + 64, np.uint8)
    aligned = np.ndarray(values.shape, values.dtype, buffer, -buffer.ctypes.data % 64)
    aligned[...] = values
    return aligned


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with SplitMix64 (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model parameters, that needs no Spark job to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL fragment for use in a schema string."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def chunk_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup batches sorted by ``keys`` into single-key tables of at most ``max_rows`` rows.

    Yields ``(chunk_index, table)`` pairs, where the index restarts at 0 for each key.
    """
    buffer = []
    num_rows = 0
    chunk_index = 0
    current_key = None
    for key, run in _iter_key_runs(batches, keys):
        if key != current_key:
            if buffer:
                yield chunk_index, pa.Table.from_batches(buffer)
            buffer = []
            num_rows = 0
            chunk_index = 0
            current_key = key
        while num_rows + len(run) > max_rows:
            yield chunk_index, pa.Table.from_batches(
                [*buffer, run[: max_rows - num_rows]]
            )
            run = run[max_rows - num_rows :]
            buffer = []
            num_rows = 0
            chunk_index = chunk_index + 1
        buffer.append(run)
        num_rows += len(run)
    if buffer:
        yield chunk_index, pa.Table.from_batches(buffer)


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_changed = np.zeros(len(batch) - 1, dtype=bool)
        for key in keys:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            key_changed |= codes[1:] != codes[:-1]
        bounds = [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
        for start, stop in zip(bounds, bounds[1:]):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]
