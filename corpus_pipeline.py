"""Corpus pipeline: filter, deduplicate, decontaminate and tokenise raw documents.

Every stage takes ``(spark, docs_df, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return a subset of the
input rows with every column unchanged, regardless of its name. Empty input produces empty output,
and null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise_as_parquet
from cytospark.llm.decontamination import drop_contaminated
from cytospark.llm.exact_dedup import drop_exact_duplicates
from cytospark.llm.jaccard_join import drop_near_duplicates
from cytospark.llm.queries import (
    QUALITY_THRESHOLD,
    load_sentencepiece_model,
    fit_quality_model,
)
from cytospark.sources.tables import load_table


def filter_quality(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, such as empty texts. IDs are ignored."""
    return fit_quality_model(spark, sf_dir).drop_poor(docs_df, QUALITY_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ID.

    Rows with a null ID are dropped, and at most one row is kept per ID.
    """
    return drop_exact_duplicates(docs_df)


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar texts, keeping the smallest ID.

    Rows with a null ID are dropped, and at most one row is kept per ID.
    """
    return drop_near_duplicates(docs_df, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with the benchmark reaches 5%.

    Rows with a null ID are dropped, and at most one row is kept per ID.
    """
    return drop_contaminated(docs_df, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into ``(doc_id, ids, n_tokens)``, appending EOS even for empty text."""
    encoded_df = load_sentencepiece_model(spark).encode(docs_df, add_end=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs_df = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialise_as_parquet(stage(spark, docs_df, sf_dir), name)
    return docs_df
