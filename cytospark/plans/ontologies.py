"""Jobs that process ontology uploads and the stored patient graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise
from cytospark.functions.labels import map_values
from cytospark.operators.graph.catalog import declared_entities
from cytospark.operators.graph.inference import infer_incremental_memberships
from cytospark.operators.graph.patients import diagnosis_cohorts, first_finding_cohorts
from cytospark.operators.graph.search import Graph
from cytospark.sources.outputs import Results, publish_tables, atomic_publish
from cytospark.sources.owl_reader import Ontologies
from cytospark.sources.stored import StoredTable
from cytospark.vocabulary import CORE_NAMESPACE, TRIPLE_COLUMNS

SECTION_BY_CODE = {"B": "benign", "M": "malignant"}


def run_ontology_job(documents: DataFrame, output: str) -> Results:
    """List each document's classes and properties and its benign and malignant patients.

    Each document is a separate graph whose terms are matched by local name. Publishes ``listings``
    and ``patients``, both ``(file_id, section, mode, iri, name)``, ``files`` with the file names,
    and a ``quarantine`` of unreadable files with the failure reason.
    """
    ontologies = Ontologies.parse(documents)
    triples = ontologies.statements()
    listings = declared_entities(triples, ["file_id"]).selectExpr(
        "file_id", "kind AS section", "'asserted' AS mode", "iri", "name"
    )
    patients = first_finding_cohorts(
        Graph(triples, ["file_id"]), namespace=None
    ).select(
        "file_id",
        map_values(F.col("code"), SECTION_BY_CODE).alias("section"),
        "mode",
        F.col("patient").alias("iri"),
        "name",
    )
    tables = {"patients": patients, "listings": listings}
    return publish_tables(output, tables | _build_file_tables(documents, ontologies))


def convert_ontologies(documents: DataFrame, output: str) -> Results:
    """Publish each document's distinct ``triples`` and its ``skipped_axioms`` counts."""
    ontologies = Ontologies.parse(documents)
    tables = {
        "triples": ontologies.statements().distinct(),
        "skipped_axioms": ontologies.skipped(),
    }
    return publish_tables(output, tables | _build_file_tables(documents, ontologies))


def export_cohorts(
    triples: DataFrame, output: str, namespace: str = CORE_NAMESPACE
) -> DataFrame:
    """Publish the inferred cohorts partitioned by ``code`` and return the output, read back."""
    spark = triples.sparkSession
    cohorts = diagnosis_cohorts(Graph(triples), namespace)
    with atomic_publish(spark, output) as version_path:
        cohorts.write.partitionBy("code").parquet(version_path)
    return (
        spark.read.schema(cohorts.schema).parquet(version_path).select(cohorts.columns)
    )


class GraphStore:
    """Stores distinct ``triples``, each with its ``first_file_id``, and a file ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.triples = StoredTable(spark, f"{folder}/triples")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def initialise(self, triples: DataFrame) -> None:
        """Seed the store with deduplicated triples that have no source file."""
        deduplicated = triples.select(*TRIPLE_COLUMNS).distinct()
        self.triples.replace(
            deduplicated.withColumn("first_file_id", F.lit(None).cast("bigint"))
        )

    def merge(self, documents: DataFrame) -> None:
        """Append the documents' triples that are not already stored."""
        ontologies = Ontologies.parse(documents)
        grouped = ontologies.statements().groupBy(*TRIPLE_COLUMNS)
        incoming = grouped.agg(F.min("file_id").alias("first_file_id"))
        self.quarantine.append(
            self.quarantine.unseen(ontologies.unreadable(), ["file_id"])
        )
        self.triples.append(self.triples.unseen(incoming, TRIPLE_COLUMNS))


def update_memberships(
    memberships: StoredTable, triples: DataFrame, documents: DataFrame
) -> DataFrame:
    """Append and return the class memberships that the documents add to those of ``triples``."""
    new_triples = Ontologies.parse(documents).statements()
    added = materialise(
        infer_incremental_memberships(triples, memberships.read(), new_triples)
    )
    memberships.append(added.select("individual", "class_iri"))
    return added


def _build_file_tables(
    documents: DataFrame, ontologies: Ontologies
) -> dict[str, DataFrame]:
    files = documents.select("file_id", "file_name")
    return {
        "files": files,
        "quarantine": files.join(ontologies.unreadable(), "file_id"),
    }
