"""Stream exports, reports and graph statements into stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.copies import deduplicate_locally
from cytospark.execution.partitions import get_shuffle_partitions
from cytospark.operators.graph.patients import (
    diagnosis_statements,
    finding_codes,
    patient_findings,
)
from cytospark.plans.exports import ExportStore
from cytospark.plans.registry import REPORT_COLUMNS, REPORT_ORDER
from cytospark.sources import files
from cytospark.sources.stored import UpsertTable
from cytospark.streaming.stream import Stream
from cytospark.vocabulary import CORE_NAMESPACE

SALTS_PER_PARTITION = 4


def ingest_exports(exports: DataFrame, folder: str) -> Stream:
    """Load ``(file_id, file_name, content)`` into an ``ExportStore``; the result is its ledger."""
    store = ExportStore(exports.sparkSession, folder)
    return Stream(
        exports,
        folder,
        lambda batch_df, _: store.load_contents(batch_df),
        store.ledger.read,
    )


def upsert_latest_reports(messages: DataFrame, folder: str) -> Stream:
    """Upsert each sample's latest report; messages without an id go to ``<folder>/quarantine``.

    The table resolves which report is newer, so no streaming state is needed and late reports are
    never dropped.
    """
    spark = messages.sparkSession
    reports = UpsertTable(spark, f"{folder}/table", ["id"], REPORT_ORDER)
    quarantine = UpsertTable(
        spark, f"{folder}/quarantine", ["message_id"], ["received_at"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(batch_df.filter("id IS NULL"), batch_id)
        valid_df = batch_df.filter("id IS NOT NULL")
        reports.upsert(
            valid_df.select("id", "message_id", "reported_at", *REPORT_COLUMNS),
            batch_id,
        )

    return Stream(messages, folder, write_batch, reports.read)


def join_cohort_members(
    triples: DataFrame, folder: str, namespace: str = CORE_NAMESPACE
) -> Stream:
    """Append ``(code, patient)`` once both the patient's link and its finding's code have arrived.

    The join key is skewed because most patients link to the same two findings, so the join state is
    salted: each link gets one salt and each code is replicated to all salts. The first run chooses
    enough salts to fill every partition and persists the count for restarts.

    Each batch is read once: codes and links share one shuffle, which feeds both sides of the join.
    Query progress reports that shuffle's row count as the ``diagnosis_statements`` metric.
    """
    spark = triples.sparkSession
    salts_path = f"{folder}/salts.json"
    if not files.exists(spark, salts_path):
        files.write_json(
            spark, salts_path, SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        )
    num_salts = files.read_json(spark, salts_path)

    def compute_salt(patient_col: str) -> Column:
        return F.pmod(F.hash(patient_col), F.lit(num_salts))

    incoming = diagnosis_statements(triples, namespace)
    statements = (
        deduplicate_locally(incoming, incoming.columns).repartition(
            "object", compute_salt("subject")
        )
        # observe() also blocks filter pushdown below the shuffle, so both join sides can reuse it.
        .observe("diagnosis_statements", F.count("*").alias("rows"))
    )
    patients = patient_findings(statements, namespace).withColumn(
        "salt", compute_salt("patient")
    )
    codes = (
        finding_codes(statements, namespace)
        .dropDuplicates()
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    members = (
        patients.join(codes, ["finding", "salt"])
        .select("code", "patient")
        .dropDuplicates()
    )
    return Stream.appending(members, folder)
