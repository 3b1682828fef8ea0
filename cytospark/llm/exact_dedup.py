"""Incremental exact deduplication of documents with Structured Streaming.

For every digest seen, the RocksDB state store holds the first document's id and the location of its
text. State never expires and never contains the text itself. When a digest repeats, both texts are
fetched and compared in full, so hash collisions cannot produce false duplicates.
"""

import re
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytospark.execution.checkpoints import materialise, new_scratch_path
from cytospark.execution.joins import Lookup, salted_join
from cytospark.llm.documents import (
    ascii_lower,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
    exclude_ids,
)
from cytospark.llm.screening import add_prefilter_flag
from cytospark.sources.files import file_id
from cytospark.sources.stored import StoredTable
from cytospark.streaming.stream import Stream

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# The caller's session config overrides these defaults.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise RocksDB preallocates megabytes of disk per partition, even for tiny state.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


class ExactDeduplicator:
    """Deduplicates ``source``, a Parquet file or growing directory, storing state in ``folder``.

    Texts are compared after ASCII lowercasing, with null treated as empty. Source files must not be
    moved or deleted, because the state references them. A new instance with the same ``folder``
    resumes from the last checkpoint, and ``stream.start()`` runs it continuously. A smaller
    ``digest_bytes`` reduces state size without affecting which rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        batch_bytes: int = 256 << 30,
        digest_bytes: int = 32,
    ):
        self._schema = spark.read.parquet(source).select("doc_id", "text").schema
        self._ledger = StoredTable(spark, f"{folder}/ledger")
        new_docs = _read_document_stream(
            _create_stateful_session(spark), source, self._schema, batch_bytes
        )
        new_docs = new_docs.withColumn(
            "digest", F.substring("text_sha256", 1, digest_bytes)
        )
        # Unlike a custom stateful operator, an aggregation combines a batch's duplicates map-side.
        first_seen = F.min(F.struct("arrived", "doc_id", "locator")).alias("original")
        by_digest = new_docs.withColumn("arrived", F.current_timestamp()).groupBy(
            "digest"
        )
        state_updates = by_digest.agg(first_seen, F.count("*").alias("sightings"))
        rows = new_docs.unionByName(state_updates, allowMissingColumns=True)
        self.stream = Stream(rows, folder, self._record, self.decisions, "update")

    def run(self) -> DataFrame:
        """Process all currently available files and return the decisions for all rows so far."""
        return self.stream.drain()

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256, original_id)`` per input row.

        Exactly one row is kept per duplicate group: the one with the largest id (nulls sort first),
        with ties going to the last row by file path and row index. ``original_id`` is the id of the
        first row seen with the digest, and is not changed by later batches.
        """
        ledger = self._ledger.read()
        group_cols = ["digest", "variant"]
        row_key = F.struct("doc_id", "locator")
        groups = ledger.groupBy(*group_cols).agg(
            F.max(row_key).alias("keeper"), F.count("*").alias("size")
        )
        joined = Lookup.of(groups.filter("size > 1")).join_to(
            ledger, group_cols, "left"
        )
        kept_key = F.coalesce("keeper", row_key)
        return joined.select(
            "doc_id",
            kept_key["doc_id"].alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (kept_key == row_key).alias("kept"),
            F.lower(F.hex("text_sha256")).alias("text_sha256"),
            "original_id",
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger. On a hash collision, ``variant`` holds the text."""
        batch = materialise(batch)
        locator = F.struct("file", "row")
        new_docs = batch.filter(F.isnull("sightings")).drop("original", "sightings")
        repeated_digests = Lookup.of(
            batch.filter("sightings > 1").select(
                "digest",
                F.col("original.doc_id").alias("original_id"),
                "original.locator.*",
            )
        )
        joined = repeated_digests.join_to(new_docs, ["digest"], "left")
        is_candidate = F.isnotnull("file") & (F.col("locator") != locator)
        candidates = Lookup.of(
            joined.filter(is_candidate).select("digest", "locator.*")
        )

        text = F.col("text")
        original_text = F.col("original")
        originals = self._fetch(repeated_digests).select(
            "digest", text.alias("original")
        )
        collisions = (
            salted_join(self._fetch(candidates), originals, ["digest"])
            .filter(
                (text != original_text)
                & (ascii_lower(text) != ascii_lower(original_text))
            )
            .select(locator.alias("locator"), ascii_lower(text).alias("variant"))
        )
        original_id = F.when(is_candidate, F.col("original_id")).otherwise(
            F.col("doc_id")
        )
        entries = joined.withColumn("original_id", original_id).drop("file", "row")
        self._ledger.append(
            Lookup.of(collisions).join_to(entries, ["locator"], "left"), batch_id
        )

    def _fetch(self, locators: Lookup) -> DataFrame:
        """Add the ``text`` for each ``(file, row)`` locator, reading only the referenced files.

        If the locators are too large to broadcast, source rows are prefiltered so that few
        unrelated texts are shuffled.
        """
        file_rows = locators.frame.select("file").distinct().collect()
        if not file_rows:
            return locators.frame.withColumn("text", F.lit(""))
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.file)) for row in file_rows
        ]
        source_docs = locators.frame.sparkSession.read.schema(self._schema).parquet(
            *paths
        )
        texts = source_docs.select(
            file_id(), F.col("_metadata.row_index").alias("row"), text_or_empty()
        )
        keyed_locators = replace(
            locators, frame=locators.frame.select("*", file_id("file"))
        )
        join_keys = ["file_id", "row"]
        if not keyed_locators.fits_broadcast:
            flagged = add_prefilter_flag(
                texts, keyed_locators.frame, F.xxhash64(*join_keys)
            )
            texts = flagged.filter("may_match").drop("may_match")
        return keyed_locators.join_to(texts, join_keys)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the largest id in each group of duplicate texts, with all its columns.

    Texts are first staged in the shared scratch directory so the stream can read and reference
    them. Rows with a null id are dropped, and duplicate ids resolve to the lexicographically
    greatest text.
    """
    spark = docs.sparkSession
    unique_docs = deduplicate_by_id(docs)
    scratch_dir = new_scratch_path(spark, "copies")
    select_texts(unique_docs).write.parquet(f"{scratch_dir}/texts", compression="zstd")
    decisions = ExactDeduplicator(spark, f"{scratch_dir}/texts", scratch_dir).run()
    return exclude_ids(unique_docs, decisions.filter("NOT kept"))


def _create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the caller's config but uses the RocksDB state store."""
    session = spark.newSession()
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name) or name.startswith(_STATE_STORE_PREFIX)
    }
    settings = (
        _STATE_STORE_DEFAULTS
        | inherited
        | {f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER}
    )
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def _read_document_stream(
    spark: SparkSession, source: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    """Return a stream of ``(doc_id, locator, text_sha256)``, reading files regardless of age."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True, maxFileAge="36500d"
    )
    # The file stream source accepts a single file only when it is given as a glob pattern.
    parent, separator, name = source.rstrip("/").rpartition("/")
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    rows = reader.parquet(f"{parent}{separator}{{{name}}}").select(
        "doc_id",
        F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator"),
        F.unhex(F.sha2(ascii_lower(text_or_empty()), 256)).alias("text_sha256"),
    )
    # The stateful aggregation and the ledger reuse this shuffle, so each text is hashed only once.
    return rows.repartition("locator").withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
