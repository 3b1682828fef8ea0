"""The stored sample registry, updated by upserting new and corrected reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.joins import Lookup
from cytospark.schema import MEASUREMENTS
from cytospark.sources.stored import StoredTable, UpsertTable

REPORT_COLUMNS = ("diagnosis", *MEASUREMENTS, "site")

# The latest report for each sample takes precedence; the highest message id breaks ties.
REPORT_ORDER = ("reported_at", "message_id")


class Registry:
    """Stores ``samples``, each with its source report, and a ``quarantine`` of invalid messages.

    Storing the report's timestamp and message id makes the result independent of batch boundaries,
    load order and duplicate deliveries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.samples = UpsertTable(spark, f"{folder}/samples", ["id"], REPORT_ORDER)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def initialise(self, biopsies: DataFrame) -> None:
        """Seed the registry from a table of samples. Any report supersedes these rows."""
        null_order_columns = (
            "timestamp(NULL) AS reported_at",
            "bigint(NULL) AS message_id",
        )
        self.samples.replace(
            biopsies.selectExpr("id", *REPORT_COLUMNS, "remark", *null_order_columns)
        )

    def apply(self, messages: DataFrame) -> None:
        """Upsert a batch, preserving existing remarks and quarantining messages with a null id."""
        null_id_messages = messages.filter("id IS NULL").distinct()
        self.quarantine.append(self.quarantine.unseen(null_id_messages, ["message_id"]))
        latest_reports = self.samples.winners(
            messages.filter("id IS NOT NULL").select(
                "id", *REPORT_COLUMNS, *REPORT_ORDER
            )
        )
        remarks = (
            self.samples.read()
            .select("id", "remark")
            .filter(F.col("remark").isNotNull())
        )
        matched_remarks = Lookup.of(messages.select("id").distinct()).join_to(
            remarks, ["id"], "left_semi"
        )
        self.samples.upsert(
            latest_reports.join(matched_remarks, "id", "left").select(
                "id", *REPORT_COLUMNS, "remark", *REPORT_ORDER
            )
        )
