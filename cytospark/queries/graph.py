"""Ingestion, catalog, search, inference and export queries for the patient graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import new_scratch_path
from cytospark.functions.names import local_name
from cytospark.operators.graph import catalog, inference, patients
from cytospark.operators.graph.hierarchy import Hierarchy
from cytospark.operators.graph.search import Graph
from cytospark.plans import ontologies
from cytospark.sources.owl_reader import parse_axioms, read_documents
from cytospark.sources.owl_writer import export_ontologies
from cytospark.sources.stored import StoredTable
from cytospark.sources.tables import load_table
from cytospark.vocabulary import CORE_NAMESPACE, DECIMAL


def owl_to_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each uploaded ontology file to deduplicated triples."""
    uploads = load_table(spark, folder, "ontology_files")
    return ontologies.convert_ontologies(uploads, new_scratch_path(spark, "triples"))[
        "triples"
    ]


def ontology_job(spark: SparkSession, folder: str) -> DataFrame:
    """List each uploaded file's classes, properties, and benign and malignant patients."""
    uploads = load_table(spark, folder, "ontology_files")
    results = ontologies.run_ontology_job(uploads, new_scratch_path(spark, "ontology"))
    return results["listings"].unionByName(results["patients"])


def graph_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the uploaded files into the stored graph and return its deduplicated triples."""
    store = ontologies.GraphStore(spark, new_scratch_path(spark, "graph"))
    store.initialise(_load_triples(spark, folder))
    store.merge(load_table(spark, folder, "ontology_files"))
    return store.triples.read()


def ontology_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the classes, object properties and data properties declared anywhere in the graph."""
    return catalog.declared_entities(_load_triples(spark, folder))


def entity_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index from local names to IRIs, showing which names are ambiguous."""
    return catalog.entity_names(_load_triples(spark, folder))


def graph_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples that violate the graph's property declarations or value ranges."""
    return catalog.validate_triples(_load_triples(spark, folder))


def subclass_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transitive closure of the class hierarchy, with shortest-path distances."""
    closure = Hierarchy.of(_load_triples(spark, folder)).pairs.frame
    return closure.selectExpr("lower AS subclass", "upper AS superclass", "distance")


def class_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the asserted instances of each class, including those of its subclasses."""
    return inference.class_instances(_load_triples(spark, folder))


def inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return class memberships from assertions, domains, ranges and the hierarchy."""
    memberships = StoredTable(spark, new_scratch_path(spark, "memberships"))
    memberships.replace(inference.infer_types(_load_triples(spark, folder)))
    return memberships.read()


def inference_update(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored class memberships from the uploaded files and return the new ones."""
    triples = _load_triples(spark, folder)
    uploads = load_table(spark, folder, "ontology_files")
    memberships = StoredTable(spark, new_scratch_path(spark, "memberships"))
    memberships.replace(inference.infer_types(triples).drop("asserted"))
    return ontologies.update_memberships(memberships, triples, uploads)


def inherited_values(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate the values of study-specific sub-properties to all of their super-properties."""
    return inference.inherited_values(_load_triples(spark, folder))


def diagnosis_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first asserted Diagnosis individual for each diagnosis code."""
    matches = Graph(_load_triples(spark, folder)).search_one(
        f"{CORE_NAMESPACE}Diagnosis", f"{CORE_NAMESPACE}diagnosis"
    )
    return matches.withColumnRenamed("value", "code")


def related_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the asserted patients linked to each target, by object property."""
    relations = Graph(_load_triples(spark, folder)).relations_of(
        f"{CORE_NAMESPACE}Patient"
    )
    patient = F.col("individual")
    return relations.select(
        "property",
        "target",
        patient.alias("patient"),
        local_name(patient).alias("name"),
    )


def cohort_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patients linked to each code's first Diagnosis, with and without inference."""
    return patients.first_finding_cohorts(Graph(_load_triples(spark, folder)))


def diagnosis_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the graph's benign and malignant cohorts, using every study's findings."""
    return ontologies.export_cohorts(
        _load_triples(spark, folder), new_scratch_path(spark, "cohorts")
    )


def patient_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the graph's literals into a measurement table for use as model input."""
    return patients.measurement_table(_load_triples(spark, folder))


def cohort_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measurement's mean and standard deviation per cohort (benign or malignant)."""
    return patients.cohort_statistics(_load_triples(spark, folder))


def graph_table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Join graph patients to the registry on id; flag unmatched rows and diagnosis conflicts."""
    return patients.reconcile_with_registry(
        _load_triples(spark, folder), load_table(spark, folder, "biopsies")
    )


def biopsies_to_ontology(spark: SparkSession, folder: str) -> DataFrame:
    """Export the registry as OWL/XML, read it back and return the biopsy assertions."""
    biopsies = load_table(spark, folder, "biopsies")
    export_path = export_ontologies(
        biopsies, new_scratch_path(spark, "owl"), compressed=True
    )
    is_number = F.col("datatype").eqNullSafe(DECIMAL)
    return (
        parse_axioms(read_documents(spark, export_path))
        .filter(
            (F.col("axiom") != "Declaration")
            & F.col("subject").startswith(f"{CORE_NAMESPACE}biopsy_")
        )
        .select(
            "subject",
            "predicate",
            F.when(~is_number, F.col("object")).alias("object"),
            F.when(is_number, F.col("object").cast("double")).alias("number"),
        )
    )


def _load_triples(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "triples")
