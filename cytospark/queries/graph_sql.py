"""DuckDB reference SQL for the queries on the stored graph."""

from cytospark.queries.common_sql import (
    MEASUREMENT_NAMES,
    STD_EXPR,
    try_cast_integer,
    try_cast_finite,
    for_each_measurement,
    unpivot_finite_values,
)
from cytospark.vocabulary import CORE_NAMESPACE


def _local_name(iri: str) -> str:
    return f"regexp_extract({iri}, '[^#/]*$')"


def _transitive_closure_ctes(predicate: str) -> str:
    return f"""edges AS (
    SELECT DISTINCT subject AS low, object AS high FROM links WHERE predicate = '{predicate}'),
above AS (
    SELECT * FROM edges
    UNION SELECT above.low, edges.high FROM above JOIN edges ON above.high = edges.low)"""


_GRAPH_CTES = """links AS (SELECT * FROM triples WHERE NOT is_literal),
literals AS (SELECT * FROM triples WHERE is_literal)"""

_MEMBERSHIP_CTES = f"""{_GRAPH_CTES}, {_transitive_closure_ctes("rdfs:subClassOf")},
starts AS (
    SELECT subject AS individual, object AS class_iri, true AS asserted
    FROM links WHERE predicate = 'rdf:type' AND object NOT LIKE 'owl:%'
    UNION SELECT t.subject, a.object, false FROM triples t JOIN links a
        ON a.subject = t.predicate AND a.predicate = 'rdfs:domain'
    UNION SELECT t.object, a.object, false FROM links t JOIN links a
        ON a.subject = t.predicate AND a.predicate = 'rdfs:range'),
members AS (
    SELECT *, true AS direct FROM starts
    UNION SELECT individual, high, asserted, false FROM starts JOIN above ON class_iri = low),
patients AS (SELECT * FROM members WHERE class_iri = '{CORE_NAMESPACE}Patient'),
diagnoses AS (SELECT * FROM members WHERE class_iri = '{CORE_NAMESPACE}Diagnosis')"""

_PATIENT_FINDINGS_CTE = f"""reached AS (
    SELECT DISTINCT c.object AS code, d.subject AS patient, d.object AS finding
    FROM links d JOIN literals c ON d.object = c.subject
    WHERE d.predicate = '{CORE_NAMESPACE}hasDiagnosis' AND c.predicate = '{CORE_NAMESPACE}diagnosis'
        AND c.object IN ('B', 'M'))"""

_MEASUREMENTS_CTE = f"""measured AS (
    SELECT DISTINCT subject AS patient, measurement, object, {try_cast_finite("object")} AS value
    FROM literals JOIN (SELECT unnest({MEASUREMENT_NAMES}) AS measurement)
        ON predicate = '{CORE_NAMESPACE}' || measurement)"""

COHORT_MEMBERS = f"WITH {_GRAPH_CTES}, {_PATIENT_FINDINGS_CTE} SELECT DISTINCT code, patient FROM reached"

ONTOLOGY_CATALOG = f"""
WITH {_GRAPH_CTES}
SELECT DISTINCT kind, subject AS iri, {_local_name("subject")} AS name
FROM links JOIN (VALUES ('owl:Class', 'class'), ('owl:ObjectProperty', 'object_property'),
    ('owl:DatatypeProperty', 'data_property')) kinds(object, kind) USING (object)
WHERE predicate = 'rdf:type'"""

ENTITY_NAMES = f"""
WITH {_GRAPH_CTES},
entities AS (
    SELECT subject AS iri FROM triples UNION SELECT predicate FROM triples
    UNION SELECT object FROM links)
SELECT iri, regexp_replace(iri, '[^#/]*$', '') AS namespace, {_local_name("iri")} AS name,
    count(*) OVER (PARTITION BY name) AS same_name
FROM entities"""


def _predicate_declared_with(predicate: str, value: str) -> str:
    return f"""predicate IN (
        SELECT subject FROM links WHERE predicate = '{predicate}' AND object = '{value}')"""


GRAPH_VALIDATION = f"""
WITH {_GRAPH_CTES},
checked AS (
    SELECT DISTINCT subject, predicate, object, datatype, is_literal FROM triples
    WHERE NOT regexp_matches(predicate, '^rdfs?:'))
SELECT *, 'undeclared_property' AS problem FROM checked
WHERE NOT {_predicate_declared_with("rdf:type", "owl:ObjectProperty")}
    AND NOT {_predicate_declared_with("rdf:type", "owl:DatatypeProperty")}
UNION SELECT *, 'literal_for_object_property' FROM checked
WHERE is_literal AND {_predicate_declared_with("rdf:type", "owl:ObjectProperty")}
UNION SELECT *, 'link_for_data_property' FROM checked
WHERE NOT is_literal AND {_predicate_declared_with("rdf:type", "owl:DatatypeProperty")}
UNION SELECT *, 'bad_value' FROM checked
WHERE is_literal AND {_predicate_declared_with("rdfs:range", "xsd:integer")} AND {try_cast_integer("object")} IS NULL
UNION SELECT *, 'bad_value' FROM checked
WHERE is_literal AND {_predicate_declared_with("rdfs:range", "xsd:decimal")} AND {try_cast_finite("object")} IS NULL"""

SUBCLASS_CLOSURE = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_transitive_closure_ctes("rdfs:subClassOf")},
ancestors AS (SELECT low, count(*) AS longest FROM above GROUP BY low),
walks AS (
    SELECT low, high, 1 AS steps, longest FROM edges JOIN ancestors USING (low)
    UNION SELECT walks.low, edges.high, steps + 1, longest
    FROM walks JOIN edges ON walks.high = edges.low WHERE steps < longest)
SELECT low AS subclass, high AS superclass, min(steps) AS distance FROM walks GROUP BY ALL"""

CLASS_INSTANCES = f"""
WITH RECURSIVE {_MEMBERSHIP_CTES}
SELECT class_iri, individual, bool_or(direct) AS direct FROM members WHERE asserted GROUP BY ALL"""

INFERRED_TYPES = f"""
WITH RECURSIVE {_MEMBERSHIP_CTES}
SELECT individual, class_iri, bool_or(asserted) AS asserted FROM members GROUP BY ALL"""

INHERITED_VALUES = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_transitive_closure_ctes("rdfs:subPropertyOf")}
SELECT subject, high AS property, object AS value, datatype
FROM literals JOIN above ON predicate = low
EXCEPT SELECT subject, predicate, object, datatype FROM literals"""

DIAGNOSIS_LOOKUP = f"""
WITH RECURSIVE {_MEMBERSHIP_CTES}
SELECT object AS code, count(DISTINCT individual) AS matches, min(individual) AS individual
FROM literals LEFT JOIN diagnoses ON subject = individual AND asserted
WHERE predicate = '{CORE_NAMESPACE}diagnosis' GROUP BY object"""

RELATED_PATIENTS = f"""
WITH RECURSIVE {_MEMBERSHIP_CTES}
SELECT DISTINCT predicate AS property, object AS target, subject AS patient,
    {_local_name("subject")} AS name
FROM links WHERE {_predicate_declared_with("rdf:type", "owl:ObjectProperty")}
    AND subject IN (SELECT individual FROM patients WHERE asserted)"""

COHORT_SEARCH = f"""
WITH RECURSIVE {_MEMBERSHIP_CTES}, {_PATIENT_FINDINGS_CTE},
firsts AS (
    SELECT mode, object AS code, min(subject) AS finding
    FROM literals JOIN diagnoses ON subject = individual,
        (VALUES ('asserted'), ('inferred')) m(mode)
    WHERE predicate = '{CORE_NAMESPACE}diagnosis' AND (asserted OR mode = 'inferred') GROUP BY ALL)
SELECT DISTINCT code, patient, {_local_name("patient")} AS name, finding, mode
FROM reached JOIN firsts USING (code, finding) JOIN patients ON patient = individual
WHERE asserted OR mode = 'inferred'"""

DIAGNOSIS_COHORTS = f"""
WITH RECURSIVE {_MEMBERSHIP_CTES}, {_PATIENT_FINDINGS_CTE}
SELECT code, patient, {_local_name("patient")} AS name, min(finding) AS finding FROM reached
WHERE patient IN (SELECT individual FROM patients) AND finding IN (SELECT individual FROM diagnoses)
GROUP BY ALL"""

PATIENT_MEASUREMENTS = f"""
WITH {_GRAPH_CTES}, {_MEASUREMENTS_CTE}
SELECT patient, {for_each_measurement("max(value) FILTER (measurement = '{0}' AND numbers = 1) AS {0}")},
    (count(*) FILTER (numbers > 1))::INT AS conflicts, sum(others)::INT AS unreadable
FROM (SELECT patient, measurement, count(DISTINCT value) AS numbers, max(value) AS value,
        count(*) - count(value) AS others FROM measured GROUP BY patient, measurement)
GROUP BY patient"""

COHORT_STATISTICS = f"""
WITH {_GRAPH_CTES}, {_PATIENT_FINDINGS_CTE}, {_MEASUREMENTS_CTE}
SELECT code, measurement, count(DISTINCT patient) AS patients, count(*) AS n, avg(value) AS mean,
    {STD_EXPR} AS std
FROM (SELECT DISTINCT code, patient, measurement, value FROM reached JOIN measured USING (patient))
WHERE value IS NOT NULL GROUP BY code, measurement"""

GRAPH_TABLE_RECONCILIATION = f"""
WITH {_GRAPH_CTES}, {_PATIENT_FINDINGS_CTE},
carried AS (
    SELECT id, count(DISTINCT patient) AS subjects,
        string_agg(DISTINCT code, '' ORDER BY code) AS codes
    FROM (SELECT subject AS patient, {try_cast_integer("object")} AS id
          FROM literals WHERE predicate = '{CORE_NAMESPACE}id')
    LEFT JOIN reached USING (patient) WHERE id IS NOT NULL GROUP BY id)
SELECT id, coalesce(subjects, 0) AS patients, coalesce(codes, '') AS graph_codes, diagnosis,
    CASE WHEN carried.id IS NULL THEN 'table_only' WHEN biopsies.id IS NULL THEN 'graph_only'
        WHEN codes IS NULL OR coalesce(diagnosis, '') NOT IN ('B', 'M') THEN 'undiagnosed'
        WHEN codes = diagnosis THEN 'agree' ELSE 'conflict' END AS status
FROM carried FULL JOIN biopsies USING (id)"""

BIOPSIES_TO_ONTOLOGY = f"""
SELECT '{CORE_NAMESPACE}biopsy_' || id AS subject, predicate, object, number FROM (
    SELECT id, '{CORE_NAMESPACE}' || feature AS predicate, NULL::VARCHAR AS object, value AS number
    FROM ({unpivot_finite_values("biopsies", "id")})
    UNION ALL SELECT id, 'rdf:type', '{CORE_NAMESPACE}Patient', NULL FROM biopsies
    UNION ALL SELECT id, '{CORE_NAMESPACE}id', id::VARCHAR, NULL FROM biopsies
    UNION ALL SELECT id, '{CORE_NAMESPACE}hasDiagnosis',
        '{CORE_NAMESPACE}finding_' || if(diagnosis = 'B', 'benign', 'malignant'), NULL
    FROM biopsies WHERE diagnosis IN ('B', 'M'))"""
