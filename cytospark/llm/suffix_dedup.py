"""Remove long duplicate passages using a sparse, distributed suffix array.

Equal windows have equal anchors at the same offset (see ``anchors``), so only suffixes that start at
anchors are sorted. Each is truncated at the end of its segment and carries the segment's preceding
bytes as left context. An anchor whose hash is unique in the corpus cannot match and is skipped.

Tasks sort their suffixes into front-coded runs, which are shuffled to buckets by the suffixes'
leading bytes. A loser tree merges each bucket into its part of the suffix array and the longest
common prefix (LCP) array, from which duplicate windows are identified. Hashes are only used to rule
out matches; every removal is verified by byte comparison.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.arrays import splitmix64
from cytospark.execution.checkpoints import materialise_as_parquet
from cytospark.execution.partitions import get_shuffle_partitions
from cytospark.llm import ragged
from cytospark.llm.anchors import Segments, Winnower
from cytospark.llm.documents import join_by_id, deduplicate_by_id, select_texts
from cytospark.llm.suffix_merge import common_prefix, front_code, merge_runs

RUN_BYTES = 8 << 20
BUCKET_SUFFIXES = 30_000
MAX_HOT_ANCHORS = 1_000_000
"""Maximum number of hot anchors to split. Any other has under a millionth of the suffixes."""

_RUNS_SCHEMA = (
    "bucket int, "
    "suffixes array<struct<shared:int, rest:binary, before:binary, doc_id:bigint, at:bigint>>, "
    "settled array<struct<doc_id:bigint, start:bigint, end:bigint>>"
)
_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint, end:bigint>>, kept binary"


def remove_duplicate_passages(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_bytes, spans, kept)``.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs elsewhere, in
    the same text or another. All occurrences are removed, including the first. ``spans`` holds the
    maximal removed UTF-8 byte ranges and ``kept`` the remaining bytes; it is binary because a span
    boundary may split a character. Null texts are treated as empty. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the lexicographically greatest text.
    """
    if min_bytes < 1:
        raise ValueError("A passage needs at least one byte")
    spark = docs.sparkSession
    texts = select_texts(deduplicate_by_id(docs))
    anchor_counts = materialise_as_parquet(_count_anchors(texts, min_bytes), "anchors")
    unique_anchors = (
        anchor_counts.filter("occurrences = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("lone"))
    )

    # To limit skew, the windows of an anchor that would overflow a bucket are sorted individually.
    is_hot = F.col("occurrences") > bucket_suffixes
    hot_anchors = (
        anchor_counts.filter(is_hot)
        .orderBy(F.desc("occurrences"))
        .limit(MAX_HOT_ANCHORS)
    )
    hot_keys = spark.sparkContext.broadcast(
        hot_anchors.select("key").toArrow()["key"].to_numpy()
    )
    suffixes_per_anchor = F.col("passages") * F.when(
        is_hot, math.ceil(min_bytes / 3)
    ).otherwise(1)
    estimated_suffixes = (
        anchor_counts.filter("occurrences > 1")
        .agg(F.sum(suffixes_per_anchor))
        .first()[0]
        or 0
    )
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = num_partitions * max(
        1, math.ceil(estimated_suffixes / bucket_suffixes / num_partitions)
    )

    def sort_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(min_bytes)
        for batch in ragged.rebatch_by_bytes(batches, RUN_BYTES):
            yield _build_sorted_runs(batch, winnower, hot_keys.value, num_buckets)

    spans = (
        join_by_id(texts, unique_anchors)
        .mapInArrow(sort_suffixes, _RUNS_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda runs: _find_duplicate_spans(runs, min_bytes), _SPANS_SCHEMA
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return join_by_id(texts, spans).mapInArrow(
        lambda batches: map(_cut, ragged.rebatch_by_bytes(batches)), _RESULT_SCHEMA
    )


def _count_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Count each anchor hash, keeping its location if it is unique and its ``key`` otherwise.

    Periodic text repeats one anchor many times in a row; each such run counts once in ``passages``.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(window_size)
        for batch in ragged.rebatch_by_bytes(batches):
            data, offsets = ragged.to_utf8_buffers(batch["text"])
            segments = winnower.segments(data, offsets)
            run_starts = np.flatnonzero(
                ragged.change_mask(segments.keys, segments.owners)
            )
            first_segments = segments.take(run_starts)
            yield pa.record_batch(
                {
                    "key": first_segments.keys,
                    "doc_id": batch["doc_id"].take(first_segments.owners),
                    "at": (
                        first_segments.anchors - offsets[first_segments.owners]
                    ).astype(np.int32),
                    "repeats": np.diff(run_starts, append=len(segments.keys)),
                }
            )

    occurrences = F.sum("repeats")
    return (
        texts.mapInArrow(
            extract_anchors, "key bigint, doc_id bigint, at int, repeats bigint"
        )
        .groupBy("key")
        .agg(
            occurrences.alias("occurrences"),
            F.count("*").alias("passages"),
            *(
                F.when(occurrences == 1, F.min(name)).alias(name)
                for name in ("doc_id", "at")
            ),
        )
        .withColumn("key", F.when(F.col("occurrences") > 1, F.col("key")))
    )


def _build_sorted_runs(
    batch: pa.RecordBatch, winnower: Winnower, hot_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Build one sorted run of suffixes per bucket for a batch of documents.

    A segment that repeats within the batch is sorted only once. Its occurrences are already known
    duplicates and are passed through in the ``settled`` column.
    """
    data, offsets = ragged.to_utf8_buffers(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    content = data.tobytes()
    unique_anchors = (
        batch["lone"].flatten().to_numpy()
        + offsets[_list_parent_indices(batch["lone"])]
    )
    segments = winnower.segments(data, offsets)
    distinct, duplicates = _deduplicate_segments(
        content, segments.take(~np.isin(segments.anchors, unique_anchors))
    )
    doc_indices, starts, ends = _merge_spans(
        duplicates.owners, duplicates.starts, duplicates.ends
    )
    known_spans = _to_struct_array(
        doc_id=doc_ids[doc_indices],
        start=starts - offsets[doc_indices],
        end=ends - offsets[doc_indices],
    )

    entries = sorted(
        _iter_suffixes(content, distinct, winnower.length, hot_keys, num_buckets)
    )
    bucket_ids = []
    run_sizes = []
    lcps = []
    tails = []
    for bucket, run in groupby(entries, itemgetter(0)):
        run_lcps, run_tails = front_code([suffix for _, suffix, _, _ in run])
        bucket_ids.append(bucket)
        run_sizes.append(len(run_lcps))
        lcps += run_lcps
        tails += run_tails
    positions = np.array([position for _, _, _, position in entries], dtype=np.int64)
    suffix_doc_indices = np.searchsorted(offsets, positions, "right") - 1
    suffixes = _to_struct_array(
        shared=pa.array(lcps, pa.int32()),
        rest=pa.array(tails, pa.binary()),
        before=pa.array(
            [left_context for _, _, left_context, _ in entries], pa.binary()
        ),
        doc_id=doc_ids[suffix_doc_indices],
        at=positions - offsets[suffix_doc_indices],
    )
    span_offsets = (
        np.linspace(0, len(known_spans), len(bucket_ids) + 1).round().astype(int)
    )
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int32()),
            "suffixes": ragged.to_list_array(
                ragged.counts_to_offsets(run_sizes), suffixes
            ),
            "settled": ragged.to_list_array(span_offsets, known_spans),
        }
    )


def _deduplicate_segments(
    content: bytes, segments: Segments
) -> tuple[Segments, Segments]:
    """Return the distinct segments, and every occurrence of those that appear more than once."""
    seen = {}
    bounds = enumerate(zip(segments.starts, segments.ends))
    first_indices = np.fromiter(
        (seen.setdefault(content[start:end], i) for i, (start, end) in bounds), int
    )
    counts = np.bincount(first_indices, minlength=len(first_indices))
    return segments.take(counts > 0), segments.take(counts[first_indices] > 1)


def _iter_suffixes(
    content: bytes,
    segments: Segments,
    window_size: int,
    hot_keys: np.ndarray,
    num_buckets: int,
) -> Iterator[tuple[int, bytes, bytes, int]]:
    """Yield ``(bucket, suffix, left_context, position)`` per anchor, or per window of a hot anchor."""
    bucket_ids = (splitmix64(segments.keys) % np.uint64(num_buckets)).tolist()
    bounds = (
        segments.starts.tolist(),
        segments.anchors.tolist(),
        segments.ends.tolist(),
    )
    for bucket, is_hot, start, anchor, end in zip(
        bucket_ids, np.isin(segments.keys, hot_keys), *bounds
    ):
        if not is_hot:
            yield bucket, content[anchor:end], content[start:anchor], anchor
            continue
        for position in range(start, end - window_size + 1):
            window = content[position : position + window_size]
            yield zlib.crc32(window) % num_buckets, window, b"", position


def _find_duplicate_spans(runs: pa.Table, window_size: int) -> pa.Table:
    """Merge a bucket's sorted runs and return the spans of its duplicate windows."""
    suffix_lists = runs["suffixes"].combine_chunks()
    entries = suffix_lists.flatten()
    run_lcps = entries.field("shared").to_numpy()
    tails = entries.field("rest")
    front_coded = list(
        zip(run_lcps.tolist(), _to_bytes_list(tails), range(len(entries)))
    )
    run_offsets = ragged.counts_to_offsets(suffix_lists.value_lengths().to_numpy())
    merged = merge_runs(
        [front_coded[start:end] for start, end in pairwise(run_offsets)]
    )
    lcps, order = np.array(list(merged)).T

    entries = entries.take(order)
    sizes = (run_lcps + np.diff(ragged.to_utf8_buffers(tails)[1]))[order]
    min_shifts, max_shifts = _find_duplicate_windows(
        lcps, sizes, _to_bytes_list(entries.field("before")), window_size
    )
    positions = entries.field("at").to_numpy()
    spans = _to_struct_array(
        doc_id=entries.field("doc_id"),
        start=positions - max_shifts,
        end=positions - min_shifts + window_size,
    )
    known_spans = runs["settled"].combine_chunks().flatten()
    return pa.Table.from_struct_array(
        pa.concat_arrays([spans.filter(max_shifts >= 0), known_spans])
    )


def _find_duplicate_windows(
    lcps: np.ndarray, sizes: np.ndarray, left_contexts: list[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max left shift of a duplicate window from each sorted suffix, or -1 if none.

    Two windows that start ``shift`` bytes before their suffixes are equal if the suffixes share
    their first ``window_size - shift`` bytes and the left contexts share their last ``shift`` bytes.
    """
    reversed_contexts = [context[::-1] for context in left_contexts]
    order = sorted(range(len(reversed_contexts)), key=reversed_contexts.__getitem__)
    sorted_contexts = [reversed_contexts[i] for i in order]
    context_lcps = np.array(
        list(map(common_prefix, sorted_contexts, [b"", *sorted_contexts]))
    )
    ranks = np.argsort(order)
    context_sizes = np.array(list(map(len, left_contexts)))

    min_shifts, max_shifts = np.full((2, len(sizes)), -1)
    for shift in range(context_sizes.max() + 1):
        candidates = np.flatnonzero(
            (context_sizes >= shift) & (sizes >= window_size - shift)
        )
        suffix_groups = np.cumsum(lcps < window_size - shift)[candidates]
        window_keys = (
            suffix_groups * (len(sizes) + 1)
            + np.cumsum(context_lcps < shift)[ranks[candidates]]
        )
        window_order = np.argsort(window_keys, kind="stable")
        is_group_start = ragged.change_mask(window_keys[window_order])
        duplicates = candidates[
            window_order[~(is_group_start & np.roll(is_group_start, -1))]
        ]
        min_shifts[duplicates[max_shifts[duplicates] < 0]] = shift
        max_shifts[duplicates] = shift
    return min_shifts, max_shifts


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's spans and remove them from its text."""
    data, offsets = ragged.to_utf8_buffers(batch["text"])
    doc_indices, spans = _list_parent_indices(batch["spans"]), batch["spans"].flatten()
    bounds = [
        spans.field(name).to_numpy() + offsets[doc_indices] for name in ("start", "end")
    ]
    doc_indices, starts, ends = _merge_spans(doc_indices, *bounds)

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ].tobytes()
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    kept_offsets = offsets - ragged.counts_to_offsets(ends - starts)[span_offsets]
    merged_spans = _to_struct_array(
        start=starts - offsets[doc_indices], end=ends - offsets[doc_indices]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": ragged.to_list_array(span_offsets, merged_spans),
            "kept": [kept_bytes[start:end] for start, end in pairwise(kept_offsets)],
        }
    )


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each document.

    Positions must be offsets into the concatenated documents.
    """
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = ragged.change_mask(doc_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return (
        doc_indices[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return ragged.counts_to_row_indices(lists.value_lengths().fill_null(0).to_numpy())


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
