"""Tests for parsing, querying, merging and exporting ontologies, using synthetic documents."""

import tracemalloc
from pathlib import Path

import pytest

from cytospark.execution import joins, partitions
from cytospark.operators.graph.hierarchy import Hierarchy
from cytospark.operators.graph.inference import infer_types
from cytospark.operators.graph.search import Graph
from cytospark.plans import ontologies
from cytospark.queries import graph as queries
from cytospark.sources import owl_reader
from cytospark.sources.owl_reader import Ontologies, read_documents
from cytospark.sources.owl_writer import export_ontologies
from cytospark.sources.stored import StoredTable
from cytospark.vocabulary import CORE_NAMESPACE, LocalName
from tests.helpers import assert_same_rows, frame, to_sorted_rows, run_sql
from tests.plain_ontology import (
    compute_memberships,
    get_local_name,
    build_report,
    parse_triples,
)

TRIPLE_SCHEMA = "subject string, predicate string, object string, datatype string, is_literal boolean"
OPERAND_KINDS = {
    "Declaration": ["Class"],
    "SubClassOf": ["Class", "Class"],
    "ClassAssertion": ["Class", "NamedIndividual"],
    "ObjectPropertyDomain": ["ObjectProperty", "Class"],
    "ObjectPropertyRange": ["ObjectProperty", "Class"],
    "ObjectPropertyAssertion": ["ObjectProperty", "NamedIndividual", "NamedIndividual"],
    "DataPropertyAssertion": ["DataProperty", "NamedIndividual", "Literal"],
}


def make_owl_document(base, *axioms):
    """Build an OWL/XML document from axioms written as ``"AxiomType operand operand"``."""
    body = ""
    for axiom_type, *operands in map(str.split, axioms):
        elements = (
            (
                f"<Literal>{name}</Literal>"
                if tag == "Literal"
                else f'<{tag} IRI="#{name}"/>'
            )
            for tag, name in zip(OPERAND_KINDS[axiom_type], operands)
        )
        body += f"<{axiom_type}>{''.join(elements)}</{axiom_type}>"
    return f'<Ontology xml:base="{base}">{body}</Ontology>'


def make_uploads_df(spark, *contents):
    rows = (
        (file_id, f"{file_id}.owl", content) for file_id, content in enumerate(contents)
    )
    return frame(spark, "file_id bigint, file_name string, content string", *rows)


def links(spark, *statements):
    return frame(
        spark,
        TRIPLE_SCHEMA,
        *((*statement.split(), None, False) for statement in statements),
    )


def test_parse_resolves_iris_preserves_literals_and_counts_skipped_axioms(spark):
    content = """<?xml version="1.0" encoding="ISO-8859-1"?>
    <o:Ontology xmlns:o="urn:any" xml:base="base"><!-- a comment -->
      <o:Declaration><o:DataProperty abbreviatedIRI=":età"/></o:Declaration>
      <SubDataPropertyOf><DataProperty IRI="as/written"/>
        <DataProperty abbreviatedIRI="owl:topDataProperty"/></SubDataPropertyOf>
      <DataPropertyAssertion><DataProperty IRI="#p"/><NamedIndividual IRI="#a"/>
        <Literal datatypeIRI="xsd:integer"> 0<!-- inside -->07 &lt;&#10;<![CDATA[&]]></Literal>
      </DataPropertyAssertion>
      <DataPropertyAssertion><DataProperty IRI="#p"/><NamedIndividual IRI="#a"/><Literal/>
      </DataPropertyAssertion>
      <SubClassOf><Class IRI="#A"/><ObjectComplementOf><Class IRI="#B"/></ObjectComplementOf>
      </SubClassOf>
      <DisjointClasses><Class IRI="#A"/><Class IRI="#B"/></DisjointClasses>
      <Declaration><AnnotationProperty IRI="#note"/></Declaration>
      <Prefix name="" IRI="late#"/>
    </o:Ontology>"""
    parsed = Ontologies.parse(
        make_uploads_df(
            spark, content, None, "", content[:-5], "<html/>", "<Ontology/>"
        )
    )
    expected = [
        (0, "late#età", "rdf:type", "owl:DatatypeProperty", None, False),
        (0, "as/written", "rdfs:subPropertyOf", "owl:topDataProperty", None, False),
        (0, "base#a", "base#p", " 007 <\n&", "xsd:integer", True),
        (0, "base#a", "base#p", "", None, True),
    ]
    expected_skipped = [
        (0, axiom_type, 1)
        for axiom_type in ("SubClassOf", "DisjointClasses", "Declaration")
    ]
    assert_same_rows(parsed.statements(), expected)
    assert_same_rows(parsed.skipped(), expected_skipped)
    assert [
        file_id for file_id, reason in to_sorted_rows(parsed.unreadable()) if reason
    ] == [1, 2, 3, 4]


def test_large_document_is_parsed_without_holding_full_tree_in_memory():
    content = make_owl_document(
        "x", *(f"DataPropertyAssertion size p{n} {n}" for n in range(5000))
    )
    tracemalloc.start()
    try:
        rows = owl_reader._flatten_axioms(content)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(row[3], row[5]) for row in rows] == [
        (f"x#p{n}", str(n)) for n in range(5000)
    ]
    assert peak_bytes < 1.5 * retained_bytes


@pytest.mark.parametrize("length", [1, 7, 64, 10_000])
@pytest.mark.parametrize("encoding", [None, "utf-8", "utf-16"])
def test_parsing_is_independent_of_chunk_boundaries(monkeypatch, length, encoding):
    monkeypatch.setattr(owl_reader, "_PIECE_LENGTH", length)
    content = """<!-- before the root --><Ontology><Prefix name="" IRI="early#"/>
      <DataPropertyAssertion><Annotation><Literal>aside</Literal></Annotation>
        <DataProperty abbreviatedIRI=":età"/><NamedIndividual abbreviatedIRI="p:a"/>
        <Literal>è &amp;\r\n<![CDATA[<]]></Literal></DataPropertyAssertion>
      <Prefix name="" IRI="late#"/><Prefix name="p" IRI="people#"/><Import/>
    </Ontology><!-- after it -->"""
    assertion_row, import_row = owl_reader._flatten_axioms(
        content.encode(encoding) if encoding else content
    )
    assert assertion_row[1:] == (
        "DataProperty",
        "late#età",
        "people#a",
        None,
        "è &\n<",
        None,
        None,
    )
    assert import_row == ("Import", "", *[None] * 6)


def test_parse_error_at_end_of_large_document_rejects_whole_document(spark):
    content = make_owl_document(
        "x", *(f"ClassAssertion Patient p{n}" for n in range(1000))
    )
    wrong_root = content.replace("Ontology", "html")
    # These malformed documents are synthetic test data.
    parsed = Ontologies.parse(
        make_uploads_df(
            spark,
            content[:-3],
            content + "<more/>",
            wrong_root,
            wrong_root[:-3],
            " ",
            None,
        )
    )
    assert parsed.statements().isEmpty()
    assert [
        reason.partition(":")[0] for _, reason in to_sorted_rows(parsed.unreadable())
    ] == [
        "unclosed token",
        "junk after document element",
        "the root element is html, not Ontology",
        "unclosed token",
        "no element found",
        "the file is empty",
    ]


def test_patients_without_class_assertions_are_found_only_by_inference(spark, tmp_path):
    shared_axioms = [
        "DataPropertyAssertion diagnosis benign B",
        "DataPropertyAssertion diagnosis benign_too B",
        "ObjectPropertyAssertion hasDiagnosis one benign",
        "ObjectPropertyAssertion hasDiagnosis two benign_too",
    ]
    domain_range_axioms = [
        "ObjectPropertyDomain hasDiagnosis Patient",
        "ObjectPropertyRange hasDiagnosis Diagnosis",
    ]
    class_axioms = [
        "ClassAssertion Diagnosis benign_too",
        "ClassAssertion Case two",
        "SubClassOf Case Patient",
    ]
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "implied.owl").write_text(
        make_owl_document(
            "a", "Declaration Patient", *shared_axioms, *domain_range_axioms
        )
    )
    (input_dir / "stated.owl").write_text(
        make_owl_document("a", *shared_axioms, *class_axioms), encoding="utf-16"
    )
    (input_dir / "cut.owl").write_text("<Ontology><Declar")
    (input_dir / "empty.owl").touch()
    results = ontologies.run_ontology_job(
        read_documents(spark, str(input_dir)), str(tmp_path / "out")
    )
    patients_df = results["patients"].join(results["files"], "file_id")
    actual = {
        (Path(row.file_name).stem, row.mode, row.name) for row in patients_df.collect()
    }
    assert actual == {
        ("implied", "inferred", "one"),
        ("stated", "asserted", "two"),
        ("stated", "inferred", "two"),
    }
    assert_same_rows(
        results["listings"].drop("file_id"),
        [("class", "asserted", "a#Patient", "Patient")],
    )
    assert {Path(row.file_name).stem for row in results["quarantine"].collect()} == {
        "cut",
        "empty",
    }


@pytest.mark.parametrize(
    ("splits", "kept", "shuffled"),
    [(4, "true", False), (1, "true", True), (8, "id < 10", True)],
)
def test_documents_are_repartitioned_only_when_few_partitions_have_data(
    spark, monkeypatch, capsys, splits, kept, shuffled
):
    monkeypatch.setattr(partitions, "cores", lambda _: 4)
    monkeypatch.setattr(owl_reader, "materialise", lambda axioms: axioms)
    documents_df = spark.range(0, 80, 1, splits).filter(kept)
    Ontologies.parse(
        documents_df.selectExpr("id AS file_id", "'' AS content")
    ).axioms.explain()
    assert ("Exchange" in capsys.readouterr().out) == shuffled


def test_documents_with_same_or_null_file_id_form_one_graph_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "cores", lambda _: 2)
    axioms = [
        "ObjectPropertyDomain hasDiagnosis Patient",
        "ObjectPropertyRange hasDiagnosis Diagnosis",
    ]
    assertions = [
        "DataPropertyAssertion diagnosis d B",
        "ObjectPropertyAssertion hasDiagnosis one d",
    ]
    axioms_df, assertions_df = (
        make_uploads_df(
            spark, make_owl_document("x", "Declaration Patient", *document_axioms)
        ).selectExpr("explode(array(7L, NULL)) AS file_id", "file_name", "content")
        for document_axioms in (axioms, assertions)
    )
    results = ontologies.run_ontology_job(axioms_df.union(assertions_df), str(tmp_path))
    rows = [
        ("benign", "inferred", "x#one", "one"),
        ("class", "asserted", "x#Patient", "Patient"),
    ]
    expected = [(file_id, *row) for file_id in (7, None) for row in rows]
    assert_same_rows(results["patients"].union(results["listings"]), expected)


def test_empty_input_produces_empty_tables(spark, tmp_path):
    results = ontologies.run_ontology_job(make_uploads_df(spark), str(tmp_path))
    assert all(
        results[name].isEmpty()
        for name in ("patients", "listings", "files", "quarantine")
    )


def test_transitive_closure_handles_long_chains_cycles_and_shortcuts_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    cycle_edges = [f"{n} rdfs:subClassOf {(n + 1) % 7}" for n in range(7)]
    shortcut_edges = [
        "a rdfs:subClassOf b",
        "b rdfs:subClassOf c",
        "a rdfs:subClassOf c",
    ]
    expected = [
        (str(n), str((n + distance) % 7), distance)
        for n in range(7)
        for distance in range(1, 8)
    ]
    expected += [("a", "b", 1), ("b", "c", 1), ("a", "c", 1)]
    assert_same_rows(
        Hierarchy.of(links(spark, *cycle_edges, *shortcut_edges)).pairs.frame, expected
    )


def test_type_inference_matches_reference_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    axioms = [
        "has rdfs:domain Case",
        "has rdfs:range Finding",
        "Case rdfs:subClassOf Patient",
    ]
    triples_df = links(
        spark, *axioms, "0 rdf:type Case", *(f"{n % 2500} has hot" for n in range(5000))
    )
    asserted, all_memberships = (
        compute_memberships(to_sorted_rows(triples_df), infer)
        for infer in (False, True)
    )
    assert_same_rows(
        infer_types(triples_df), [(*pair, pair in asserted) for pair in all_memberships]
    )


def test_instance_search_shuffles_only_triples_that_can_imply_membership(
    spark, monkeypatch
):
    shuffled_rows, salted_join = [], joins.salted_join

    def recording_join(rows, lookup, on, how):
        if "predicate" in on:
            shuffled_rows.extend(
                to_sorted_rows(rows.select("subject", "predicate", "object"))
            )
        return salted_join(rows, lookup, on, how)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "salted_join", recording_join)
    axioms = [
        "size rdfs:domain Case",
        "Case rdfs:subClassOf Patient",
        "runs rdfs:domain Lab",
    ]
    triples_df = links(spark, *axioms, "lab runs assay", "one knows two")
    graph = Graph(
        triples_df.union(
            frame(spark, TRIPLE_SCHEMA, ("one", "size", "1.5", None, True))
        )
    )
    assert_same_rows(graph.instances_of("Patient", infer=True), [("one",)])
    assert shuffled_rows == [("one", "size", None)]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_instance_search_applies_edge_case_axioms_per_graph(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (None, "a#Case", "rdfs:subClassOf", "a#Patient", False),
        (None, "a#Case", "rdfs:subClassOf", "b#Patient", False),
        (None, "a#Patient", "rdfs:subClassOf", "a#Case", False),
        (None, "a#treats", "rdfs:range", "a#Case", False),
        (None, "doctor", "a#treats", "linked", False),
        (None, "doctor", "a#treats", "only a text", True),
        (None, "doctor", "b#treats", "other namespace", False),
        (None, None, "rdf:type", "a#Case", False),
        (1, "doctor", "a#treats", "other graph", False),
        (1, "rdf:type", "rdfs:domain", "a#Patient", False),
        (1, "typed", "rdf:type", "owl:NamedIndividual", False),
        (1, None, "rdfs:domain", "a#Patient", False),
        (1, "no predicate", None, None, True),
    ]
    schema = (
        "study int, subject string, predicate string, object string, is_literal boolean"
    )
    graph = Graph(frame(spark, schema, *rows, *rows), ["study"])
    expected = [(None, None), (None, "linked"), (1, "typed"), (1, "no predicate")]
    assert_same_rows(graph.instances_of(LocalName("Patient"), infer=True), expected)


def test_first_finding_uses_one_shuffle_and_requires_class_membership(
    spark, monkeypatch, capsys
):
    search_related = Graph.search_related

    def search_with_explain(graph, class_term, relation, targets, infer):
        targets.explain()
        return search_related(graph, class_term, relation, targets, infer)

    monkeypatch.setattr(Graph, "search_related", search_with_explain)
    typed_df = links(
        spark, "d rdf:type Diagnosis", "one rdf:type Patient", "one hasDiagnosis d"
    )
    rows = [
        ("d", "diagnosis", "B", None, True),
        ("untyped", "diagnosis", "M", None, True),
        (None, "diagnosis", "M", None, True),
        (None, "rdf:type", "Diagnosis", None, False),
        ("one", "hasDiagnosis", "untyped", None, False),
        ("one", "hasDiagnosis", None, None, False),
    ]
    graph = Graph(typed_df.union(frame(spark, TRIPLE_SCHEMA, *rows, *rows)))
    cohorts_df = queries.patients.first_finding_cohorts(graph, namespace=None)
    assert_same_rows(
        cohorts_df,
        [("B", "one", "one", "d", mode) for mode in ("asserted", "inferred")],
    )
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_graph_merge_is_idempotent(spark, tmp_path):
    store = ontologies.GraphStore(spark, str(tmp_path))
    store.initialise(links(spark, *["x#A rdfs:subClassOf x#B"] * 2))
    duplicate_document = make_owl_document("x", "SubClassOf A B", "SubClassOf B C")
    for _ in range(2):
        store.merge(
            make_uploads_df(spark, "<cut", duplicate_document, duplicate_document)
        )
    merged_df = store.triples.read().select("subject", "object", "first_file_id")
    assert_same_rows(merged_df, [("x#A", "x#B", None), ("x#B", "x#C", 1)])
    assert_same_rows(store.quarantine.read().select("file_id"), [(0,)])


def test_new_axioms_apply_to_existing_individuals_idempotently(spark, tmp_path):
    existing_df = links(
        spark, "x#i rdf:type x#A", "x#A rdfs:subClassOf x#B", "x#i x#knows x#j"
    )
    new_document = make_owl_document(
        "x", "SubClassOf B C", "ObjectPropertyRange knows B", "ClassAssertion A k"
    )
    membership_table = StoredTable(spark, str(tmp_path))
    membership_table.replace(infer_types(existing_df).drop("asserted"))
    added_df = ontologies.update_memberships(
        membership_table, existing_df, make_uploads_df(spark, new_document)
    )
    pairs = ["iC", "jB", "jC", "kA", "kB", "kC"]
    assert_same_rows(
        added_df,
        [
            (f"x#{individual}", f"x#{class_name}", individual == "i")
            for individual, class_name in pairs
        ],
    )
    assert ontologies.update_memberships(
        membership_table, existing_df, make_uploads_df(spark, new_document)
    ).isEmpty()
    assert membership_table.read().count() == 8


def test_each_exported_document_is_self_contained(spark, tmp_path):
    df = spark.range(-3, 27).selectExpr(
        "id", "'M' AS diagnosis", "pow(10, id - 9) AS size"
    )
    export_ontologies(
        df.limit(1).withColumn("id", df.id + 100),
        str(tmp_path),
        CORE_NAMESPACE,
        ["size"],
    )
    export_dir = Path(
        export_ontologies(
            df, str(tmp_path), CORE_NAMESPACE, ["size"], patients_per_document=10
        )
    )
    documents = [parse_triples(path.read_text()) for path in export_dir.glob("part-*")]
    sizes = [
        o
        for triples in documents
        for _, _, o, datatype, _ in triples
        if datatype == "xsd:decimal"
    ]
    assert len(documents) == 3 and not any("E" in size for size in sizes)
    assert sorted(map(float, sizes)) == sorted(row["size"] for row in df.collect())
    for triples in documents:
        declared = {
            s for s, p, o, _, _ in triples if p == "rdf:type" and o.startswith("owl:")
        }
        assert {
            term
            for triple in triples
            for term in triple[:3]
            if term.startswith(CORE_NAMESPACE)
        } <= declared
        assert {
            o for _, p, o, _, _ in triples if p == f"{CORE_NAMESPACE}diagnosis"
        } == {"B", "M"}


@pytest.fixture(scope="module")
def uploaded(tables):
    files = to_sorted_rows(
        run_sql(tables, "SELECT file_id, content FROM ontology_files")
    )
    return {file_id: parse_triples(content) for file_id, content in files}


@pytest.fixture(scope="module")
def stored_graph(tables):
    return set(to_sorted_rows(run_sql(tables, "FROM triples")))


def test_owl_to_triples_matches_reference(spark, tables, uploaded):
    expected = [
        (file_id, *triple)
        for file_id, triples in uploaded.items()
        for triple in triples
    ]
    assert_same_rows(queries.owl_to_triples(spark, tables), expected)


def test_ontology_job_matches_reference(spark, tables, uploaded):
    rows = (
        (file_id, *row)
        for file_id, triples in uploaded.items()
        for row in build_report(triples)
    )
    assert_same_rows(
        queries.ontology_job(spark, tables),
        [(*row, get_local_name(row[3])) for row in rows],
    )


def test_graph_merge_matches_reference(spark, tables, uploaded, stored_graph):
    first_file_ids = {
        triple: file_id
        for file_id in sorted(uploaded, reverse=True)
        for triple in uploaded[file_id]
    }
    expected = [
        (*triple, file_id)
        for triple, file_id in (first_file_ids | dict.fromkeys(stored_graph)).items()
    ]
    assert_same_rows(queries.graph_merge(spark, tables), expected)


def test_inference_update_matches_reference(spark, tables, uploaded, stored_graph):
    existing_memberships = compute_memberships(stored_graph)
    existing_individuals = {individual for individual, _ in existing_memberships}
    added_memberships = (
        compute_memberships(stored_graph.union(*uploaded.values()))
        - existing_memberships
    )
    expected = [(*pair, pair[0] in existing_individuals) for pair in added_memberships]
    assert_same_rows(queries.inference_update(spark, tables), expected)


def test_compressed_documents_round_trip_and_corrupt_file_is_reported(spark, tmp_path):
    df = spark.range(200).selectExpr("id", "'B' AS diagnosis", "id / 8 AS size")
    plain_path, compressed_path = (
        next(
            Path(
                export_ontologies(
                    df, str(tmp_path), CORE_NAMESPACE, ["size"], **options
                )
            ).glob("part-*")
        )
        for options in ({}, {"compressed": True})
    )
    assert compressed_path.stat().st_size < plain_path.stat().st_size / 10
    # Simulate a corrupt file with a truncated copy.
    compressed_path.with_name("damaged.gz").write_bytes(
        compressed_path.read_bytes()[:100]
    )
    expected, actual = (
        Ontologies.parse(read_documents(spark, str(path.parent)))
        for path in (plain_path, compressed_path)
    )
    assert_same_rows(
        actual.statements().drop("file_id"), expected.statements().drop("file_id")
    )
    assert ["damaged" in row.reason for row in actual.unreadable().collect()] == [True]


def test_measurement_table_partition_count_scales_with_graph_size(spark, monkeypatch):
    monkeypatch.setattr("cytospark.operators.graph.triples.TASK_TRIPLES", (10, 10))
    for count in (30, 120):
        rows = [
            (f"p{n}", f"{CORE_NAMESPACE}size", str(n), None, True) for n in range(count)
        ]
        measurements_df = queries.patients.measurement_table(
            frame(spark, TRIPLE_SCHEMA, *rows), CORE_NAMESPACE, ["size"]
        )
        assert measurements_df.rdd.getNumPartitions() == count // 10
        assert_same_rows(
            measurements_df, [(f"p{n}", float(n), 0, 0) for n in range(count)]
        )


def test_type_inference_partition_count_scales_with_graph_size(spark, monkeypatch):
    monkeypatch.setattr("cytospark.operators.graph.triples.TASK_TRIPLES", (10, 10))
    axioms = [
        ("has", "rdfs:domain", "A", None, False),
        ("has", "rdfs:range", "B", None, False),
    ]
    for count in (28, 118):
        rows = [(f"p{n}", "has", "popular", None, False) for n in range(count)]
        types_df = infer_types(frame(spark, TRIPLE_SCHEMA, *axioms, *rows))
        assert types_df.rdd.getNumPartitions() == (count + 2) // 10
        assert_same_rows(
            types_df, [("popular", "B", False), *((row[0], "A", False) for row in rows)]
        )


def test_partition_size_stays_bounded_when_hierarchy_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("cytospark.operators.graph.triples.TASK_TRIPLES", (10, 10))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [(f"p{n}", "rdf:type", "A", None, False) for n in range(119)]
    types_df = infer_types(
        frame(spark, TRIPLE_SCHEMA, ("A", "rdfs:subClassOf", "B", None, False), *rows)
    )
    assert types_df.rdd.getNumPartitions() == 12
    assert_same_rows(
        types_df, [(row[0], class_name, True) for row in rows for class_name in "AB"]
    )
