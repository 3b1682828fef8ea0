"""Shared helpers for operators that process document DataFrames."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.partitions import spread

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SPLIT_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def prepare_for_text_processing(docs: DataFrame) -> DataFrame:
    """Distribute rows across all cores and limit Arrow batches to a few megabytes.

    Spark's default batch size is tuned for short rows. An explicit session setting is preserved.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_CONF, None) is None:
        conf.set(_ARROW_BATCH_CONF, ARROW_BATCH_BYTES)
    return spread(docs, _MIN_SPLIT_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for every row, with null texts replaced by the empty string."""
    return prepare_for_text_processing(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output is keyed by id.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Only the ids are shuffled unless duplicates actually exist.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if not docs_with_id.groupBy("doc_id").count().filter("count > 1").count():
        return docs_with_id
    max_text_row = F.max_by(F.struct("*"), text_or_empty()).alias("chosen")
    return docs_with_id.groupBy("doc_id").agg(max_text_row).select("chosen.*")


def join_by_id(docs: DataFrame, attributes: DataFrame, how: str = "left") -> DataFrame:
    """Join at most one small row to each document, using a shuffle hash join to avoid sorting text."""
    return docs.join(attributes.hint("shuffle_hash"), "doc_id", how)


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``, preserving the column order."""
    ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(
        ids.hint("shuffle_hash"), F.col("doc_id") == ids.unwanted_id, "left_anti"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
