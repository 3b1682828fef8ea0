"""Jobs that compute correlations on raw CSV exports or load them into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.arrays import create_local_df
from cytospark.execution.checkpoints import ObservedMetrics, materialise
from cytospark.execution.joins import Lookup
from cytospark.operators.correlation import (
    build_full_matrix,
    merge_moments,
    record_moments,
)
from cytospark.sources.csv_exports import (
    split_into_lines,
    parse_numeric_records,
    read_lines,
    parse_typed_records,
)
from cytospark.sources.files import list_files
from cytospark.sources.outputs import Results, publish_tables
from cytospark.sources.stored import StoredTable


def run_correlation_job(lines: DataFrame, output: str) -> Results:
    """Correlate all numeric columns and the encoded diagnosis, matching columns by name.

    Publishes ``matrix`` and ``line_counts``. Malformed lines are counted and skipped.
    """
    records = parse_numeric_records(lines)
    observation = ObservedMetrics(
        records,
        records=F.count("values"),
        malformed=F.count_if(F.col("values").isNull()),
    )
    matrix = build_full_matrix(
        merge_moments(materialise(record_moments(observation.frame)))
    )
    counts = [observation.result(records).values()]
    line_counts = create_local_df(
        lines.sparkSession, counts, "records bigint, malformed bigint"
    )
    return publish_tables(output, {"matrix": matrix, "line_counts": line_counts})


class ExportStore:
    """Stores ``accepted`` records, a ``quarantine`` of rejected lines and a ``ledger`` of files.

    The ledger is written last and commits the load. If a load fails before that, the next one
    reuses the batch id and supersedes the partial output, so each file is loaded exactly once.
    Batch ids come from the ledger, so batch and streaming loads can alternate on the same store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.accepted = StoredTable(spark, f"{folder}/accepted")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.ledger = StoredTable(spark, f"{folder}/ledger")

    def load_contents(self, exports: DataFrame) -> None:
        """Load the ``(file_id, file_name, content)`` rows that are not yet in the ledger."""
        new_files = self.ledger.unseen(
            exports.select("file_id", "file_name"), ["file_id"]
        )
        if batch_id := self.ledger.version:
            exports = Lookup.of(new_files).join_to(exports, ["file_id"], "left_semi")
        self._write_batch(split_into_lines(exports), new_files, batch_id)

    def load_folder(self, folder: str) -> None:
        """Load the files under a folder that are not yet in the ledger."""
        new_files = materialise(
            self.ledger.unseen(list_files(self.spark, folder), ["file_id"])
        )
        lines = read_lines(self.spark, folder, new_files)
        self._write_batch(lines, new_files.drop("modified"), self.ledger.version)

    def _write_batch(self, lines: DataFrame, files: DataFrame, batch_id: int) -> None:
        records = materialise(parse_typed_records(lines))
        is_ok = F.col("status") == "ok"
        counts = records.groupBy("file_id").agg(
            F.count_if(is_ok).alias("accepted"),
            F.count_if(~is_ok).alias("rejected"),
            F.expr("count_if(diagnosis = 'M') AS malignant"),
            F.expr("count_if(diagnosis = 'B') AS benign"),
        )
        rejected = records.filter(~is_ok).select("file_id", "line_no", "status", "text")
        self.accepted.append(records.filter(is_ok).drop("status", "text"), batch_id)
        self.quarantine.append(rejected, batch_id)
        self.ledger.append(files.join(counts, "file_id", "left").fillna(0), batch_id)

    def all_lines(self) -> DataFrame:
        """Return all stored lines as ``(file_id, line_no, status, id, diagnosis, *measurements)``."""
        accepted = self.accepted.read().selectExpr(
            "file_id", "line_no", "'ok' AS status", "* EXCEPT (file_id, line_no)"
        )
        return accepted.unionByName(
            self.quarantine.read().drop("text"), allowMissingColumns=True
        )
