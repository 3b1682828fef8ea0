"""Tests that compare query results on small synthetic tables with hand-computed values."""

import pytest

from cytospark.queries import evaluation, graph, preparation
from cytospark.vocabulary import CORE_NAMESPACE
from tests.helpers import assert_same_rows, frame, run_concurrently

RADIUS, AREA, HAS, CODE, ID = (
    CORE_NAMESPACE + name
    for name in ("radius_mean", "area_mean", "hasDiagnosis", "diagnosis", "id")
)
IRI_TRIPLES = [
    *((name, "rdf:type", "owl:DatatypeProperty") for name in (RADIUS, AREA, CODE, ID)),
    (HAS, "rdf:type", "owl:ObjectProperty"),
    (RADIUS, "rdfs:range", "xsd:decimal"),
    ("s#size", "rdfs:subPropertyOf", "s#extent"),
    ("s#extent", "rdfs:subPropertyOf", AREA),
    ("s#Adult", "rdfs:subClassOf", CORE_NAMESPACE + "Patient"),
    ("s#p1", "rdf:type", "s#Adult"),
    *[("s#p1", HAS, "s#benign")] * 2,
    ("t/p1", HAS, "s#benign"),
    ("t/p1", HAS, "s#malignant"),
    ("s#p3", AREA, "s#p1"),
]
LITERAL_TRIPLES = [
    ("s#benign", CODE, "B"),
    ("s#malignant", CODE, "M"),
    *(("s#p1", RADIUS, value) for value in ("12", "012.0", "large")),
    *(("t/p1", RADIUS, value) for value in ("15", "18")),
    ("s#p1", "s#size", "5"),
    ("s#p1", AREA, "5"),
    ("s#p3", HAS, "B"),
    *(("s#p1", ID, "001"), ("t/p1", ID, "2"), ("s#p3", ID, "3"), ("s#p3", ID, "9")),
]
TABLES = {
    "triples": (
        "subject string, predicate string, object string, datatype string, is_literal boolean",
        *((*triple, None, False) for triple in IRI_TRIPLES),
        *((*triple, None, True) for triple in LITERAL_TRIPLES),
    ),
    "biopsies": (
        "id bigint, diagnosis string, site string",
        *((1, "B", "north"), (2, "M", "north"), (3, "M", None), (4, "B", "south")),
    ),
    "model_outputs": (
        "run_id bigint, id bigint, fold int, label int, probabilities array<double>",
        *((7, 1, 0, 0, [0.6, 0.4]), (7, 2, 0, 1, [0.4]), (7, 2, 0, 1, [0.9])),
        *(
            (7, 3, 0, 1, [0.8]),
            (7, 99, 0, 1, [0.5]),
            (7, 4, 0, None, [0.5]),
            (7, 4, 0, 1, [-1.0]),
        ),
    ),
    "biopsy_files": (
        "file_id bigint, content string",
        (1, 'id, diagnosis,n,gap,note,\n1,M,3,4,7,\n2,B,5,NA,x\n3,B,"open\n'),
        (2, "a\n"),
        (3, None),
    ),
}

# Maps each query to the columns to compare, followed by the expected rows.
EXPECTED_OUTPUTS = {
    preparation.csv_schema_inference: (
        ["file_id", "column_name", "data_type", "role", "records", "non_missing"],
        (1, "id", "bigint", "dropped", 2, 2),
        (1, "diagnosis", "string", "label", 2, 2),
        (1, "n", "bigint", "feature", 2, 2),
        (1, "gap", "double", "feature", 2, 1),
        (1, "note", "string", "categorical", 2, 2),
        (1, "Unnamed: 5", "double", "dropped", 2, 0),
        (2, "a", "string", "categorical", 0, 0),
    ),
    graph.graph_validation: (
        ["subject", "predicate", "object", "problem"],
        ("s#p1", "s#size", "5", "undeclared_property"),
        ("s#p3", HAS, "B", "literal_for_object_property"),
        ("s#p3", AREA, "s#p1", "link_for_data_property"),
        ("s#p1", RADIUS, "large", "bad_value"),
    ),
    graph.inherited_values: (
        ["subject", "property", "value"],
        ("s#p1", "s#extent", "5"),
    ),
    graph.related_patients: (["property", "target", "name"], (HAS, "s#benign", "p1")),
    graph.patient_measurements: (
        ["patient", "radius_mean", "area_mean", "conflicts", "unreadable"],
        ("s#p1", 12.0, 5.0, 0, 1),
        ("t/p1", None, None, 1, 0),
    ),
    graph.cohort_statistics: (
        ["code", "measurement", "patients", "n", "mean", "std"],
        ("B", "radius_mean", 2, 3, 15.0, 6**0.5),
        ("B", "area_mean", 1, 1, 5.0, 0.0),
        ("M", "radius_mean", 1, 2, 16.5, 1.5),
    ),
    graph.graph_table_reconciliation: (
        ["id", "patients", "graph_codes", "status"],
        *((1, 1, "B", "agree"), (2, 1, "BM", "conflict"), (3, 1, "", "undiagnosed")),
        *((4, 0, "", "table_only"), (9, 1, "", "graph_only")),
    ),
    evaluation.metrics_by_site: (
        ["site", "n", "false_negatives", "accuracy", "auc"],
        ("north", 3, 1, 2 / 3, 0.75),
        (None, 2, 1, 0.5, None),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, schema_and_rows in TABLES.items():
        frame(spark, *schema_and_rows).write.parquet(f"{input_dir}/{name}.parquet")
    return run_concurrently(
        spark, str(input_dir), [*EXPECTED_OUTPUTS, graph.entity_names]
    )


@pytest.mark.parametrize("query", EXPECTED_OUTPUTS)
def test_query_matches_hand_computed_result(results, query):
    columns, *expected_rows = EXPECTED_OUTPUTS[query]
    assert_same_rows(results[query].result().select(columns), expected_rows)


def test_entity_names_detects_cross_namespace_ambiguity_and_excludes_literals(results):
    names_pdf = results[graph.entity_names].result().to_pandas().set_index("iri")
    assert names_pdf.loc["t/p1"].tolist() == ["t/", "p1", 2]
    assert names_pdf.loc["rdf:type"].tolist() == ["", "rdf:type", 1]
    assert len(names_pdf) == 21 and "large" not in names_pdf.index
