"""Helpers for sampling labelled training data and applying text classifiers as UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.llm.documents import prepare_for_text_processing, text_or_empty
from cytospark.llm.ragged import iter_text_batches


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_documents`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are ignored,
    an id with both labels is treated as 1, and ``(text, label)`` pairs are deduplicated.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return prepare_for_text_processing(labelled_docs.select("text", "label").distinct())


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in batches, as an Arrow UDF."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    # Marked as non-deterministic so that Spark does not re-evaluate the UDF for every reference.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        text_or_empty()
    )
