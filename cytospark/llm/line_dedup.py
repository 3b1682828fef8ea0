"""Remove lines that already occur in an earlier document, such as menus and licence notices.

Only line hashes are sorted. They are range-partitioned by hash, document and position, which
spreads a very common line over many tasks and avoids skew. The result is joined back to each
document as a bitmap of its lines rather than as text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise, materialise_as_parquet
from cytospark.llm import ragged
from cytospark.llm.documents import (
    ascii_lower,
    join_by_id,
    deduplicate_by_id,
    select_texts,
)

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_BYTES = 16


def remove_duplicate_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id.

    Returns ``(doc_id, text, n_lines, n_dropped)``. Text is split on line feeds, and lines are
    compared after trimming ASCII whitespace and lowercasing ASCII letters. Lines shorter than
    ``min_chars`` characters are always kept, as are repeats within the first document that has
    the line. A null or empty text counts as one empty line. Rows with a null id are dropped; for
    duplicate ids, the maximum text is kept.
    """
    texts = select_texts(deduplicate_by_id(docs))
    with_bitmaps = join_by_id(texts, _build_bitmaps(texts, min_chars)).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("run_ends", F.array()).alias("run_ends"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )
    # Bind the lines to a lambda argument so that Spark does not re-split the text for every run.
    kept_lines = F.transform(
        F.array("lines"), lambda lines: _apply_keep_bitmap(lines, F.col("run_ends"))
    )[0]
    return with_bitmaps.select(
        "doc_id",
        F.array_join(kept_lines, "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        "n_dropped",
    )


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``(doc_id, run_ends, n_dropped)`` for documents ``remove_duplicate_lines`` changes.

    The bitmap is run-length encoded: lines are kept up to the first offset in ``run_ends``, dropped
    from there up to the second, and so on. Lines from the last offset onwards are kept.
    """
    return _build_bitmaps(select_texts(deduplicate_by_id(docs)), min_chars)


def _apply_keep_bitmap(lines: Column, run_ends: Column) -> Column:
    def slice_run(run_index: Column) -> Column:
        start = F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
        return F.slice(
            lines,
            start + 1,
            F.coalesce(F.get(run_ends, run_index), F.size(lines)) - start,
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(run_ends), F.lit(2)), slice_run)
    )


def _build_bitmaps(texts: DataFrame, min_chars: int) -> DataFrame:
    # Range partitioning samples its input in an extra pass, so materialise to avoid hashing twice.
    hashes = materialise_as_parquet(_hash_lines(texts, min_chars), "line-hashes")
    sort_keys = hashes.columns
    sorted_hashes = materialise(
        hashes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )

    duplicates_by_doc = _find_duplicate_occurrences(sorted_hashes).groupBy("doc_id")
    next_positions = F.transform("at", lambda position: position + 1)
    run_boundaries = F.concat(
        F.array_except("at", next_positions), F.array_except(next_positions, "at")
    )
    return duplicates_by_doc.agg(F.collect_list("position").alias("at")).select(
        "doc_id",
        F.sort_array(run_boundaries).alias("run_ends"),
        F.size("at").cast("bigint").alias("n_dropped"),
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    line = F.col("line")
    is_trimmed = (F.ascii(line) > 0x20) & ~F.greatest(*map(line.endswith, _WHITE_SPACE))
    digest = F.substring(F.unhex(F.sha2(ascii_lower(line), 256)), 1, _HASH_BYTES)
    return (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn(
            "line",
            F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(_WHITE_SPACE))),
        )
        .filter(F.length(line) >= min_chars)
        .select(digest.alias("hash"), "doc_id", "position")
    )


def _find_duplicate_occurrences(sorted_hashes: DataFrame) -> DataFrame:
    """Find ``(doc_id, position)`` of lines outside the first document with their hash, in one pass.

    Only the last hash of a partition can continue into the next, so broadcasting one row per
    partition gives the tasks all the shared state they need.
    """
    last_hash = F.max(F.struct("hash", F.bitwise_not("doc_id"), "doc_id")).alias("last")
    partition_ends = sorted_hashes.groupBy(F.spark_partition_id()).agg(last_hash)
    rows = sorted(
        partition_ends.select("last.hash", "last.doc_id").collect(),
        key=lambda row: -row.doc_id,
    )
    boundary_broadcast = sorted_hashes.sparkSession.sparkContext.broadcast(
        {bytes(key): first_id for key, first_id in rows}
    )

    def filter_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_id_by_hash = boundary_broadcast.value
        for batch in filter(len, batches):
            hashes = batch["hash"]
            doc_ids = batch["doc_id"].to_numpy()
            hash_halves = (
                ragged.to_utf8_buffers(hashes)[0]
                .view(np.uint64)
                .reshape(len(batch), -1)
                .T
            )
            is_group_start = ragged.change_mask(*hash_halves)
            first_ids = doc_ids[is_group_start]
            first_ids[0] = first_id_by_hash.get(hashes[0].as_py(), first_ids[0])
            first_id_by_hash = {hashes[-1].as_py(): first_ids[-1]}
            yield batch.drop_columns("hash").filter(
                doc_ids != first_ids[np.cumsum(is_group_start) - 1]
            )

    return sorted_hashes.mapInArrow(filter_duplicates, "doc_id bigint, position int")
