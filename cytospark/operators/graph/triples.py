"""Filters for a table of triples. Exact predicate matches are pushed down to the scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.partitions import compute_task_count
from cytospark.vocabulary import TYPE, Term, matches_term

TASK_TRIPLES = (20_000, 500_000)


def links(triples: DataFrame, predicate: Term) -> DataFrame:
    """Return the triples with the given predicate and a non-literal object."""
    return triples.filter(matches_term("predicate", predicate) & ~F.col("is_literal"))


def filter_literals(triples: DataFrame, predicate: Term) -> DataFrame:
    """Return the triples with the given predicate and a literal object."""
    return triples.filter(matches_term("predicate", predicate) & F.col("is_literal"))


def class_assertions(triples: DataFrame) -> DataFrame:
    """Return the type triples that assert class membership, excluding OWL declarations."""
    return links(triples, TYPE).filter(~F.col("object").startswith("owl:"))


def grouping_task_count(triples: DataFrame) -> int:
    """Return a task count that bounds the partition size when grouping by individual.

    There are nearly as many groups as rows, so map-side aggregation would fill a task's memory
    with an entire split of the highly compressed input.
    """
    return compute_task_count(triples.sparkSession, triples.count(), *TASK_TRIPLES)
