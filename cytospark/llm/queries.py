"""Predefined reports on a folder's ``documents`` table, with one row per document.

Texts and id lists are reported as SHA-256 digests, which makes runs cheap to compare. Use the
underlying operators to get the actual texts, spans and ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import new_scratch_path
from cytospark.llm.credentials import find_credentials
from cytospark.llm.decontamination import find_contamination
from cytospark.llm.exact_dedup import ExactDeduplicator
from cytospark.llm.jaccard_join import JaccardJoin
from cytospark.llm.line_dedup import remove_duplicate_lines
from cytospark.llm.quality import QualityModel
from cytospark.llm.sentence_pieces import SentencePieceModel
from cytospark.llm.suffix_dedup import remove_duplicate_passages
from cytospark.llm.token_counts import count_tokens
from cytospark.llm.toxicity import ToxicityModel
from cytospark.llm.training import is_held_out
from cytospark.sources.tables import load_table

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
# (number of folds, index of the fold held out from training)
TOXICITY_HOLD_OUT = (5, 0)
QUALITY_HOLD_OUT = (4, 2)
CONTEXT_TOKENS = 512


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_sentencepiece_model(spark: SparkSession) -> SentencePieceModel:
    """Load the SentencePiece model used to encode the corpus."""
    return SentencePieceModel(spark, get_tokenizer_path("piece_bpe_32k.model"))


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the folder's labels, excluding the held-out fold."""
    labels = _load_training_labels(spark, folder, "quality", QUALITY_HOLD_OUT)
    return QualityModel.fit(_documents(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = _documents(spark, folder)
    model = ToxicityModel.fit(
        docs, _load_training_labels(spark, folder, "toxic", TOXICITY_HOLD_OUT)
    )
    return _select_predictions(
        model.transform(docs), TOXICITY_HOLD_OUT, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    scores = fit_quality_model(spark, folder).transform(_documents(spark, folder))
    return _select_predictions(scores, QUALITY_HOLD_OUT, QUALITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    jaccard_join = JaccardJoin(_documents(spark, folder), words=4, threshold=0.85)
    return jaccard_join.components().drop("set_id")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SentencePiece ids, including the EOS id, and their decoded text."""
    model = load_sentencepiece_model(spark)
    return model.encode(_documents(spark, folder), add_end=True).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        _sha256_digest(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2(model.decode("ids"), 256).alias("decoded_sha256"),
    )


def duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the per-document effect of removing duplicate passages of at least 200 bytes."""
    return remove_duplicate_passages(_documents(spark, folder), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    contamination = find_contamination(
        _documents(spark, folder), load_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256_digest(
            F.sort_array(F.col("item_ids").cast("array<string>")), ","
        ).alias("items_sha256"),
        "contaminated",
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report credential spans as ``kind:start:end``. The digest covers only strong matches."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return find_credentials(_documents(spark, folder), whole_matches=True).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        _sha256_digest(
            format_spans(F.filter("spans", lambda span: span.is_strong)), ","
        ).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Report lengths in bytes and byte-level BPE tokens, flagging those over the context limit."""
    counts = count_tokens(
        _documents(spark, folder), get_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group, in which the largest id is kept."""
    state_path = new_scratch_path(spark, "copies")
    return (
        ExactDeduplicator(spark, f"{folder}/documents.parquet", state_path)
        .run()
        .drop("original_id")
    )


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report the per-document effect of keeping each line only in the first document with it."""
    return remove_duplicate_lines(_documents(spark, folder), min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "documents")


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = load_table(spark, folder, "labels").filter(~is_held_out(*hold_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scores: DataFrame, hold_out: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(*hold_out).alias("held_out"), "score", predicted
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _sha256_digest(texts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(texts, separator), 256)
