"""Compute exact ranks and running totals without sorting a whole group in a single task."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise_with_metrics
from cytospark.execution.joins import null_safe_join

MAX_CLASSES = 64
BITS_PER_PASS = 12
MAX_COLLECT_ROWS = 4096


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Spark prunes the others before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    include_next: bool = False,
) -> DataFrame:
    """Add per-group ``<value>_so_far``, ``<value>_total`` and optionally ``<value>_next`` columns.

    Rows are accumulated in descending order of ``order_col``, which must be unique within a group.
    Range partitioning splits the groups into evenly sized slices regardless of skew. Each slice is
    summed independently and then offset by the totals of the preceding slices.
    """
    order = F.desc(order_col)
    sliced_df, metrics = materialise_with_metrics(
        df.repartitionByRange(*group_cols, order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        slices=F.coalesce(F.max("_slice") + 1, F.lit(1)),
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    slice_aggs = []
    offset_cols = {}
    local_cols = {}
    result_cols = {}
    for name in value_cols:
        slice_aggs.append(F.sum(name).alias(name))
        offset_cols[f"_{name}_total"] = F.sum(name).over(total_window)
        offset_cols[f"_{name}_before"] = F.sum(name).over(group_window) - F.col(name)
        local_cols[f"{name}_so_far"] = F.sum(name).over(running_window)
        result_cols[f"{name}_so_far"] = F.col(f"{name}_so_far") + F.col(
            f"_{name}_before"
        )
        result_cols[f"{name}_total"] = F.col(f"_{name}_total")
        if include_next:
            slice_aggs.append(F.max_by(name, order_col).alias(f"_{name}_first"))
            offset_cols[f"_{name}_after"] = F.lead(f"_{name}_first").over(group_window)
            local_cols[f"{name}_next"] = F.lead(name).over(slice_window)
            result_cols[f"{name}_next"] = F.coalesce(f"{name}_next", f"_{name}_after")

    offsets_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(*slice_aggs)
        .select(
            *group_cols,
            "_slice",
            *(expr.alias(name) for name, expr in offset_cols.items()),
        )
    )
    local_sums_df = sliced_df.repartitionById(metrics["slices"], "_slice").withColumns(
        local_cols
    )
    joined_df = null_safe_join(local_sums_df, offsets_df, [*group_cols, "_slice"])
    return joined_df.withColumns(result_cols).drop("_slice", *offset_cols)


class SortOrder(NamedTuple):
    """A row ordering: a unique ``key`` and a bigint ``position``, non-decreasing in ``key``."""

    key: Column
    position: Column


def build_rank_conditions(
    df: DataFrame,
    label: Column,
    order: SortOrder,
    choose_ranks: Callable[[Mapping[int, int]], Sequence[Mapping[int, int]]],
) -> list[Column]:
    """Build one predicate per cutoff, true for rows at or after that rank within their class.

    ``choose_ranks`` receives the class sizes, ordered by each class's first row, and returns the
    cutoffs, each as a zero-based rank per class. The keys at those ranks are found by iteratively
    refining histograms of the positions, so the rows are neither sorted nor shuffled, and each
    predicate is a comparison with a constant.
    """
    columns = (
        label.alias("label"),
        order.position.alias("position"),
        order.key.alias("key"),
    )
    keys_df = df.select(*columns).persist()
    try:
        buckets = _compute_histogram(
            keys_df, f"shiftright(position, {64 - BITS_PER_PASS})", MAX_CLASSES
        )
        class_sizes = Counter()
        for bucket in buckets:
            class_sizes[bucket.label] += bucket.rows
        cutoffs = [
            [
                (class_id, rank)
                for class_id, rank in cutoff.items()
                if rank < class_sizes[class_id]
            ]
            for cutoff in choose_ranks(class_sizes)
        ]
        keys = _find_keys_at_ranks(
            keys_df, buckets, {t for cutoff in cutoffs for t in cutoff}
        )
    finally:
        keys_df.unpersist()

    def build_condition(cutoff: Iterable[tuple[int, int]]) -> Column:
        per_class = (
            F.when(label == target[0], order.key >= keys[target]) for target in cutoff
        )
        return F.coalesce(*per_class, F.lit(False))

    return [build_condition(cutoff) for cutoff in cutoffs]


class _Bucket(NamedTuple):
    """A histogram bucket for one class, covering positions ``low`` to ``high`` inclusive."""

    label: int
    low: int
    high: int
    rows: int

    def condition(self) -> str:
        return f"label = {self.label} AND position BETWEEN {self.low}L AND {self.high}L"

    def zoom(self) -> str:
        """Return a CASE branch that splits this bucket into sub-buckets keyed by lower bound."""
        shift = max(0, (self.high - self.low).bit_length() - BITS_PER_PASS + 1)
        start = f"shiftleft(shiftright(position, {shift}), {shift})"
        return f"WHEN {self.condition()} THEN greatest({start}, {self.low}L)"


def _compute_histogram(
    df: DataFrame, bucket_expr: str, num_ranges: int
) -> list[_Bucket]:
    max_buckets = num_ranges << BITS_PER_PASS
    histogram = (
        df.withColumn("part", F.expr(bucket_expr))
        .filter("part IS NOT NULL")
        .groupBy("label", "part")
        .agg(F.min("position").alias("low"), F.max("position"), F.count("*"))
        .drop("part")
        .orderBy("low")
        .take(max_buckets + 1)
    )
    if len(histogram) > max_buckets or any(row.label is None for row in histogram):
        raise ValueError(
            f"Every row needs a label, out of at most {MAX_CLASSES} classes"
        )
    return [_Bucket(*row) for row in histogram]


def _find_keys_at_ranks(
    df: DataFrame, buckets: Sequence[_Bucket], targets: set[tuple[int, int]]
) -> dict[tuple[int, int], Any]:
    """Find the key at each ``(label, rank)``, refining buckets until small enough to collect."""
    if not targets:
        return {}
    located = {t: _locate_bucket(buckets, t[0], -(2**63), t[1]) for t in targets}
    while large := {
        b for b, _ in located.values() if b.rows > MAX_COLLECT_ROWS and b.low < b.high
    }:
        refined = _compute_histogram(
            df, f"CASE {' '.join(b.zoom() for b in large)} END", len(large)
        )
        for target, (bucket, offset) in located.items():
            if bucket in large:
                located[target] = _locate_bucket(
                    refined, bucket.label, bucket.low, offset
                )
    predicate = " OR ".join({bucket.condition() for bucket, _ in located.values()})
    candidates = sorted(df.filter(predicate).collect())
    return {
        target: [
            key
            for label, pos, key in candidates
            if label == bucket.label and pos >= bucket.low
        ][offset]
        for target, (bucket, offset) in located.items()
    }


def _locate_bucket(
    buckets: Iterable[_Bucket], label: int, start: int, offset: int
) -> tuple[_Bucket, int]:
    """Return the bucket ``offset`` rows past ``start`` in a class, and the offset within it."""
    for bucket in buckets:
        if bucket.label == label and bucket.low >= start:
            if offset < bucket.rows:
                return bucket, offset
            offset -= bucket.rows
    raise RuntimeError("The rows changed while they were being ranked")
