"""Helpers for the laboratory report feed, which has at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.copies import deduplicate_locally
from cytospark.functions.dates import utc_date


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, with no watermark as duplicates can be arbitrarily late."""
    return deduplicate_locally(messages, ["message_id"]).dropDuplicates(["message_id"])


def report_day() -> Column:
    """Return the UTC date of ``reported_at``, falling back to ``received_at``."""
    return utc_date(F.coalesce("reported_at", "received_at"))
