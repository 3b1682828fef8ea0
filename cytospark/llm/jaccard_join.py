"""Exact Jaccard self-join of documents on their word shingles, and its connected components.

1. Prune documents that have too many singleton shingles (found in no other document) to match.
2. Deduplicate identical shingle sets, using the smallest document id as the representative.
3. Apply prefix filtering, with shingles ordered by ascending frequency. Similar sets share a prefix
   shingle, so candidates are grouped by its *hub*: the smallest id of a set that contains it.
4. Partition each candidate group into tiles of bounded size and join them with ``set_skipping``.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise, materialise_as_parquet
from cytospark.execution.joins import Lookup, salted_join
from cytospark.llm import ragged
from cytospark.llm.components import connected_components
from cytospark.llm.documents import (
    join_by_id,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from cytospark.llm.set_skipping import find_similar_sets
from cytospark.llm.shingles import compute_shingle_sets

BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 200
PROBE_MARGIN = Fraction(5, 3)
"""Step 1 samples shingles at this multiple of the allowed mismatch rate, ``1 - threshold``."""

_CANDIDATE_KEYS = ["hub", "band"]
_TILE_KEYS = [*_CANDIDATE_KEYS, "row", "column"]
_LINKS_SCHEMA = "left_id bigint, right_id bigint, overlap bigint, similarity double"
_MERGES_SCHEMA = "node bigint, component bigint"


class JaccardJoin:
    """Link documents whose ``words``-word shingles have Jaccard similarity >= ``threshold``.

    Text is tokenised on ASCII whitespace and compared ignoring ASCII case. A text with fewer than
    ``words`` words forms one shingle. Null or blank texts have no shingles and never match, not
    even each other. Rows with a null id are dropped; for duplicate ids, the maximum text is kept.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        block_sets: int = BLOCK_SETS,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = select_texts(deduplicate_by_id(docs))
        singleton_counts = materialise_as_parquet(
            _count_singleton_shingles(texts, words, self._threshold), "lone-shingles"
        )
        self._documents = materialise_as_parquet(
            _build_candidate_sets(
                join_by_id(texts, singleton_counts), words, self._threshold
            ),
            "shingle-sets",
        )
        candidates = self._documents.filter(F.isnotnull("fingerprint"))
        min_id_and_count = F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        self._representatives = materialise(
            candidates.groupBy("fingerprint").agg(*min_id_and_count)
        )
        representative_ids = self._representatives.select(
            F.col("set_id").alias("doc_id")
        )
        sets = join_by_id(candidates, representative_ids, "left_semi").select(
            "doc_id", "n_shingles", "shingles"
        )
        self._sets = materialise_as_parquet(
            sets.toDF("set_id", "size", "shingles"), "distinct-sets"
        )

        assignments = materialise_as_parquet(
            _visits(self._sets, self._threshold), "visits"
        )
        block_fraction = F.greatest(
            F.col("size") / BLOCK_SHINGLES, F.lit(1 / block_sets)
        )
        self._visits = assignments.withColumn(
            "weight", F.least(F.lit(1.0), block_fraction)
        )
        candidate_groups = self._visits.groupBy(*_CANDIDATE_KEYS).agg(
            F.ceil(F.sum("weight")).alias("blocks"),
            F.max_by("set_id", F.struct("commonness", "set_id")).alias("centre"),
        )
        self._crowds = Lookup.of(candidate_groups.filter("blocks > 1"))

    def members(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, set_id)``; ``set_id`` is the smallest id with that set."""
        duplicate_sets = Lookup.of(
            self._representatives.filter("copies > 1").drop("copies")
        )
        documents = self._documents.drop("shingles")
        return duplicate_sets.join_to(documents, ["fingerprint"], "left").select(
            "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")
        )

    def links(self) -> DataFrame:
        """Return ``(left_id, right_id, overlap, similarity)`` per linked pair, smaller id first."""
        assignments = self._visits.withColumn("class_id", F.col("set_id"))
        tiles = self._single_blocks().unionByName(self._block_pairs(assignments))
        return self._join(tiles, _find_tile_links, _LINKS_SCHEMA).distinct()

    def components(self) -> DataFrame:
        """Return ``members()`` with ``component_id``, the smallest id in the connected component.

        Pairs already known to be connected are skipped. To avoid quadratic work on a large group
        of near-duplicates, its blocks are first connected through the group's most typical set.
        Only sets left outside the largest component are then compared with the other blocks.
        """
        labels = connected_components(
            self._join(self._single_blocks(), _find_component_merges, _MERGES_SCHEMA)
        )
        if self._crowds.size_bytes:
            tiles = self._block_pairs(
                _add_component_ids(self._visits, labels, "class_id")
            )
            labels = connected_components(
                self._join(tiles, _find_component_merges, _MERGES_SCHEMA).union(labels)
            )
        members = _add_component_ids(self.members(), labels, "component_id")
        return members.select("doc_id", "n_shingles", "component_id", "set_id")

    def _single_blocks(self) -> DataFrame:
        """Build one tile per block of a candidate group, replicating its centre set to each."""
        assignments = self._crowds.join_to(
            self._visits, _CANDIDATE_KEYS, "left"
        ).fillna({"blocks": 1})
        is_centre = F.col("set_id") == F.col("centre")
        tile_rows = F.when(is_centre, _all_blocks("blocks")).otherwise(
            F.array(_assigned_block("blocks"))
        )
        return assignments.select(
            *_CANDIDATE_KEYS,
            F.explode(tile_rows).alias("row"),
            F.lit(-1).alias("column"),
            "set_id",
            F.col("set_id").alias("class_id"),
        )

    def _block_pairs(self, assignments: DataFrame) -> DataFrame:
        """Build tiles pairing sets outside a multi-block group's largest class with all others."""
        assignments = materialise(self._crowds.join_to(assignments, _CANDIDATE_KEYS))
        class_weights = assignments.groupBy(*_CANDIDATE_KEYS, "class_id").agg(
            F.sum("weight").alias("weight")
        )
        tiling_plans = class_weights.groupBy(*_CANDIDATE_KEYS).agg(
            F.max_by("class_id", F.struct("weight", "class_id")).alias("largest"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("outside_blocks"),
        )
        planned_sets = Lookup.of(tiling_plans.filter("outside_blocks > 0")).join_to(
            assignments, _CANDIDATE_KEYS
        )
        row_coords = {
            "row": _assigned_block("outside_blocks"),
            "column": F.explode(_all_blocks("blocks")),
        }
        column_coords = {
            "row": F.explode(_all_blocks("outside_blocks")),
            "column": _assigned_block("blocks"),
        }
        row_sets = planned_sets.filter("class_id != largest").withColumns(row_coords)
        return row_sets.unionByName(planned_sets.withColumns(column_coords)).select(
            *_TILE_KEYS, "set_id", "class_id"
        )

    def _join(
        self,
        tiles: DataFrame,
        join_tile: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self._threshold
        sets_by_tile = self._sets.join(tiles.hint("shuffle_hash"), "set_id").groupBy(
            *_TILE_KEYS
        )
        return sets_by_tile.applyInArrow(
            lambda tile: join_tile(tile, threshold), schema
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id per ``JaccardJoin`` component, with all columns."""
    unique_docs = deduplicate_by_id(docs)
    components = JaccardJoin(unique_docs, words, threshold).components()
    return exclude_ids(unique_docs, components.filter("doc_id != component_id"))


def _count_singleton_shingles(
    texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, lone)``, a lower bound on the count of shingles unique to each document."""
    max_hash = min(int(PROBE_MARGIN * (1 - threshold) * 2**64) - 2**63, 2**63 - 1)

    def sample_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_bytes(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            is_sampled = shingles <= max_hash
            yield pa.record_batch(
                {"shingle": shingles[is_sampled], "doc_id": doc_ids[is_sampled]}
            )

    return (
        texts.mapInArrow(sample_shingles, "shingle bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("lone"))
    )


def _build_candidate_sets(
    texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shingle count, plus its set and fingerprint if it could match."""

    def build_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_bytes(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], words)
            sizes = np.diff(offsets)
            max_overlaps = sizes - batch["lone"].fill_null(0).to_numpy()
            candidate_mask = (sizes > 0) & (
                max_overlaps * threshold.denominator >= sizes * threshold.numerator
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingles[start:end]) if is_candidate else None
                for start, end, is_candidate in zip(
                    offsets, offsets[1:], candidate_mask
                )
            ]
            candidate_shingles = shingles[np.repeat(candidate_mask, sizes)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "shingles": ragged.to_list_array(
                        ragged.counts_to_offsets(sizes * candidate_mask),
                        candidate_shingles,
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, shingles array<bigint>"
    )
    return texts.mapInArrow(build_sets, schema)


def _visits(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to candidate groups: one per prefix hub and size band of possible matches.

    Shingles are ordered by frequency (``holders``, the number of sets containing them) and then by
    hub, so only the count per ``(holders, hub)`` matters. ``commonness`` is the mean frequency of
    the set's shingles.
    """
    tokens = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        tokens.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("hub"))
        .filter("holders > 1")
    )
    groups = salted_join(tokens, shared_shingles, ["shingle"]).groupBy(
        "set_id", "size", "holders", "hub"
    )
    set_window = Window.partitionBy("set_id")
    suffix_count = F.sum("count").over(
        set_window.orderBy(F.desc("holders"), F.desc("hub"))
    )
    mean_frequency = F.sum(F.col("count") * F.col("holders")).over(set_window) / F.col(
        "size"
    )
    min_overlap = F.expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    bands = F.sequence(_size_band(min_overlap), _size_band(F.col("size")))
    return (
        groups.count()
        .withColumns({"remaining": suffix_count, "commonness": mean_frequency})
        .filter(F.col("remaining") >= min_overlap)
        .select("hub", F.explode(bands).alias("band"), "set_id", "size", "commonness")
        .distinct()
    )


def _size_band(size: Column) -> Column:
    """Bucket sizes into factor-of-four bands. A pair is compared in the smaller set's band."""
    return F.shiftright(F.length(F.bin(size)), 1)


def _assigned_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id", *_CANDIDATE_KEYS), F.col(block_count_col))


def _all_blocks(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(block_count_col) - 1)


def _add_component_ids(
    sets: DataFrame, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each set's component id as ``output_col``. Many rows may share a ``set_id``."""
    joined = Lookup.of(components.toDF("set_id", output_col)).join_to(
        sets, ["set_id"], "left"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, "set_id"))


def _unpack_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, sizes and class ids of a tile's distinct sets."""
    tile = tile.take(np.unique(tile["set_id"].to_numpy(), return_index=True)[1])
    tokens = pc.list_flatten(tile["shingles"]).to_numpy()
    return tokens, tile["size"].to_numpy(), tile["class_id"].to_numpy()


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tokens, sizes, ids = _unpack_tile(tile)
    link_chunks = [np.empty((4, 0), dtype=np.int64)]
    for probe, matches, overlaps in find_similar_sets(tokens, sizes, threshold, ids):
        pair = np.minimum(ids[probe], ids[matches]), np.maximum(
            ids[probe], ids[matches]
        )
        link_chunks.append(
            np.stack([*pair, overlaps, sizes[probe] + sizes[matches] - overlaps])
        )
    left, right, overlaps, unions = np.concatenate(link_chunks, axis=1)
    return pa.table(
        {
            "left_id": left,
            "right_id": right,
            "overlap": overlaps,
            "similarity": overlaps / unions,
        }
    )


def _find_component_merges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Map each class id to the smallest one connected to it in the tile, omitting unchanged ids."""
    tokens, sizes, initial_classes = _unpack_tile(tile)
    classes = initial_classes.copy()
    for probe, matches, _ in find_similar_sets(tokens, sizes, threshold, classes):
        merged = np.append(classes[matches], classes[probe])
        classes[np.isin(classes, merged, kind="sort")] = merged.min()
        if (classes == classes[0]).all():
            break
    changed = classes != initial_classes
    return pa.table({"node": initial_classes[changed], "component": classes[changed]})
