"""Query patient cohorts and measurements in the graph, and reconcile them with the registry.

A patient links by ``hasDiagnosis`` to a *finding*, whose ``diagnosis`` literal is the code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.joins import Lookup
from cytospark.functions.names import literal_array, local_name, quote_identifier
from cytospark.functions.numbers import (
    exact_mean,
    parse_integer,
    parse_number,
    population_variance,
)
from cytospark.operators.graph.search import Graph
from cytospark.operators.graph.triples import (
    grouping_task_count,
    links,
    filter_literals,
)
from cytospark.schema import LABELS, MEASUREMENTS
from cytospark.vocabulary import CORE_NAMESPACE, resolve_term


def diagnosis_cohorts(
    graph: Graph, namespace: str | None = CORE_NAMESPACE, infer: bool = True
) -> DataFrame:
    """Return ``(code, patient, name, finding)`` for Patients linked to *any* Diagnosis with a code.

    ``finding`` is the smallest IRI among the patient's Diagnoses with that code.
    """
    findings = graph.search(
        resolve_term(namespace, "Diagnosis"),
        resolve_term(namespace, "diagnosis"),
        infer,
    )
    return _find_patients_by_finding(graph, findings, namespace, infer)


def first_finding_cohorts(
    graph: Graph, namespace: str | None = CORE_NAMESPACE
) -> DataFrame:
    """Return ``(code, patient, name, finding, mode)`` for Patients of each code's *first* Diagnosis.

    The search runs in two modes, ``asserted`` and ``inferred``.
    """
    diagnosis_class = resolve_term(namespace, "Diagnosis")
    code_property = resolve_term(namespace, "diagnosis")

    def build_cohorts(mode: str, infer: bool) -> DataFrame:
        findings = graph.search_one(diagnosis_class, code_property, infer).filter(
            "individual IS NOT NULL"
        )
        return _find_patients_by_finding(graph, findings, namespace, infer).withColumn(
            "mode", F.lit(mode)
        )

    return build_cohorts("asserted", infer=False).union(
        build_cohorts("inferred", infer=True)
    )


def finding_codes(triples: DataFrame, namespace: str = CORE_NAMESPACE) -> DataFrame:
    """Return ``(finding, code)`` for each valid code triple, regardless of the finding's class."""
    codes = filter_literals(triples, f"{namespace}diagnosis").filter(
        F.col("object").isin(*LABELS)
    )
    return codes.selectExpr("subject AS finding", "object AS code")


def patient_findings(triples: DataFrame, namespace: str = CORE_NAMESPACE) -> DataFrame:
    """Return ``(patient, finding)`` for each diagnosis link, regardless of the patient's class."""
    edges = links(triples, f"{namespace}hasDiagnosis")
    return edges.selectExpr("subject AS patient", "object AS finding")


def diagnosis_statements(
    triples: DataFrame, namespace: str = CORE_NAMESPACE
) -> DataFrame:
    """Select the triples used by ``finding_codes`` and ``patient_findings`` in a single scan."""
    predicate = F.col("predicate")
    is_literal = F.col("is_literal")
    is_code = (
        (predicate == f"{namespace}diagnosis")
        & is_literal
        & F.col("object").isin(*LABELS)
    )
    is_link = (predicate == f"{namespace}hasDiagnosis") & ~is_literal
    return triples.filter(is_code | is_link).select(
        "subject", "predicate", "object", "is_literal"
    )


def patient_codes(triples: DataFrame, namespace: str = CORE_NAMESPACE) -> Lookup:
    """Return a lookup of ``(patient, B, M)`` code flags for each subject linked to a valid code."""
    codes = Lookup.of(finding_codes(triples, namespace).distinct())
    diagnoses = codes.join_to(patient_findings(triples, namespace), ["finding"])
    flags = (F.bool_or(F.col("code") == code).alias(code) for code in LABELS)
    return Lookup.of(diagnoses.groupBy("patient").agg(*flags))


def measurement_table(
    triples: DataFrame,
    namespace: str = CORE_NAMESPACE,
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Pivot measurement literals into ``(patient, *measurements, conflicts, unreadable)``.

    A measurement is null unless the patient has exactly one distinct number for it. ``conflicts``
    counts measurements with several numbers, and ``unreadable`` the distinct unparseable values.
    """
    invalid_text = F.when(F.col("number").isNull(), F.col("text")).alias("junk")
    pivot_columns = (
        F.expr(
            f"max(if(position = {position} AND low = high, low, NULL)) AS {quote_identifier(name)}"
        )
        for position, name in enumerate(measurements)
    )
    return (
        _select_measurements(triples, namespace, measurements)
        .select("patient", "position", "number", invalid_text)
        .repartition(grouping_task_count(triples), "patient")
        .groupBy("patient", "position", "junk")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
        .groupBy("patient")
        .agg(
            *pivot_columns,
            F.expr("int(count_if(low < high)) AS conflicts"),
            F.expr("int(count(junk)) AS unreadable"),
        )
    )


def cohort_statistics(
    triples: DataFrame,
    namespace: str = CORE_NAMESPACE,
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Compute ``(code, measurement, patients, n, mean, std)`` over each patient's distinct values."""
    values = _select_measurements(triples, namespace, measurements).drop("text")
    return (
        patient_codes(triples, namespace)
        .join_to(values, ["patient"])
        .distinct()
        .withColumn("code", F.explode(F.array(*_diagnosis_code_columns())))
        .filter("code IS NOT NULL AND number IS NOT NULL")
        .groupBy("code", "position")
        .agg(
            F.count_distinct("patient").alias("patients"),
            F.count("*").alias("n"),
            exact_mean("number").alias("mean"),
            F.sqrt(population_variance("number")).alias("std"),
        )
        .withColumn("position", literal_array(measurements)[F.col("position")])
        .withColumnRenamed("position", "measurement")
    )


def reconcile_with_registry(
    triples: DataFrame, registry: DataFrame, namespace: str = CORE_NAMESPACE
) -> DataFrame:
    """Return ``(id, patients, graph_codes, diagnosis, status)`` per id in the graph or registry."""
    patient_ids = (
        filter_literals(triples, f"{namespace}id")
        .select(
            F.col("subject").alias("patient"),
            parse_integer(F.col("object")).alias("id"),
        )
        .filter("id IS NOT NULL")
    )
    graph_df = (
        patient_codes(triples, namespace)
        .join_to(patient_ids, ["patient"], "left")
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("patients"),
            *(F.bool_or(code).alias(code) for code in LABELS),
        )
    )
    codes = F.concat_ws("", *_diagnosis_code_columns())
    diagnosis = F.col("diagnosis")
    status = (
        F.when(F.col("patients").isNull(), "table_only")
        .when(F.col("in_table").isNull(), "graph_only")
        .when(
            (codes == "") | diagnosis.isNull() | ~diagnosis.isin(*LABELS), "undiagnosed"
        )
        .when(codes == diagnosis, "agree")
        .otherwise("conflict")
    )
    registry_df = registry.select("id", diagnosis, F.lit(True).alias("in_table"))
    return graph_df.join(registry_df, "id", "full").select(
        "id",
        F.coalesce("patients", F.lit(0)).alias("patients"),
        codes.alias("graph_codes"),
        diagnosis,
        status.alias("status"),
    )


def _find_patients_by_finding(
    graph: Graph, findings: DataFrame, namespace: str | None, infer: bool
) -> DataFrame:
    targets = findings.filter(F.col("value").isin(*LABELS)).selectExpr(
        *graph.by, "individual AS target", "value AS code"
    )
    patient_class = resolve_term(namespace, "Patient")
    has_diagnosis = resolve_term(namespace, "hasDiagnosis")
    return (
        graph.search_related(patient_class, has_diagnosis, targets, infer)
        .groupBy(*graph.by, "code", F.col("individual").alias("patient"))
        .agg(F.min("target").alias("finding"))
        .select(
            *graph.by, "code", "patient", local_name("patient").alias("name"), "finding"
        )
    )


def _select_measurements(
    triples: DataFrame, namespace: str, measurements: Sequence[str]
) -> DataFrame:
    predicates = [namespace + name for name in measurements]
    return triples.filter(
        F.col("is_literal") & F.col("predicate").isin(predicates)
    ).select(
        F.col("subject").alias("patient"),
        (F.array_position(literal_array(predicates), F.col("predicate")) - 1).alias(
            "position"
        ),
        F.col("object").alias("text"),
        parse_number(F.col("object")).alias("number"),
    )


def _diagnosis_code_columns() -> list[Column]:
    return [F.when(F.col(code), code) for code in LABELS]
