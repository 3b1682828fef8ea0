"""Tests for the bitmap prefilter applied before a join."""

import pytest
from pyspark.sql import functions as F

from cytospark.llm import screening


@pytest.mark.parametrize(
    "filter_rows, most", [(screening.FILTER_ROWS, 1010), (1, 10_000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, filter_rows, most
):
    monkeypatch.setattr(screening, "FILTER_ROWS", filter_rows)
    flagged_df = screening.add_prefilter_flag(
        spark.range(10_000), spark.range(0, 10_000, 10), F.xxhash64("id")
    )
    candidate_ids = [row.id for row in flagged_df.filter("may_match").collect()]
    assert (
        set(range(0, 10_000, 10)) <= set(candidate_ids)
        and len(set(candidate_ids)) == len(candidate_ids) <= most
    )
