"""Publish a table of samples as self-contained OWL/XML documents."""

import math
from collections.abc import Sequence
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.partitions import compute_task_count
from cytospark.functions.labels import map_values
from cytospark.functions.names import literal_array
from cytospark.functions.numbers import double_array, finite_or_null, plain_decimal
from cytospark.schema import MEASUREMENTS
from cytospark.sources.outputs import atomic_publish
from cytospark.vocabulary import CORE_NAMESPACE, DECIMAL, INTEGER

PATIENTS_PER_DOCUMENT = 500
DOCUMENTS_PER_TASK = 1000

# The named individual that represents each diagnosis code.
FINDING_BY_CODE = {"B": "finding_benign", "M": "finding_malignant"}


def export_ontologies(
    df: DataFrame,
    output: str,
    namespace: str = CORE_NAMESPACE,
    measurements: Sequence[str] = MEASUREMENTS,
    patients_per_document: int = PATIENTS_PER_DOCUMENT,
    compressed: bool = False,
) -> str:
    """Publish one file per document under ``output``, and return the folder that contains them.

    Each row becomes the Patient ``biopsy_<id>`` with its id, its finding and its finite
    measurements. Rows are hash-partitioned into documents by id before rendering, so the shuffle
    moves numeric values rather than XML, which is twenty times larger. Set ``compressed`` to gzip
    each document, which is recommended for large tables.
    """
    spark, row_count = df.sparkSession, df.count()
    num_documents = max(1, math.ceil(row_count / patients_per_document))
    rendered = (
        df.select(
            F.pmod(F.xxhash64("id"), F.lit(num_documents))
            .cast("int")
            .alias("document"),
            "id",
            "diagnosis",
            double_array(measurements).alias("values"),
        )
        .repartitionById(
            compute_task_count(spark, num_documents, 1, DOCUMENTS_PER_TASK), "document"
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "diagnosis", "values"))).alias(
                "rows"
            )
        )
        .select(
            F.transform(
                "rows", lambda row: _render_patient_axioms(row, measurements)
            ).alias("axioms")
        )
    )
    parts = (
        F.lit(_render_preamble(namespace, measurements)),
        "axioms",
        F.lit("</Ontology>"),
    )
    with atomic_publish(spark, output) as staging_dir:
        writer = rendered.select(F.concat_ws("\n", *parts)).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(staging_dir, compression="gzip" if compressed else None)
    return staging_dir


def _render_entity(tag: str, name: str) -> str:
    return f"<{tag} abbreviatedIRI={quoteattr(':' + name)}/>"


def _render_axiom(tag: str, *operands: str) -> str:
    return f"<{tag}>{''.join(operands)}</{tag}>"


def _render_preamble(namespace: str, measurements: Sequence[str]) -> str:
    """Render the shared document header, which declares the vocabulary and both findings."""
    entities = [
        _render_entity("Class", "Patient"),
        _render_entity("Class", "Diagnosis"),
        _render_entity("ObjectProperty", "hasDiagnosis"),
        *(
            _render_entity("DataProperty", name)
            for name in ("id", "diagnosis", *measurements)
        ),
    ]
    lines = [
        '<?xml version="1.0"?>',
        '<Ontology xmlns="http://www.w3.org/2002/07/owl#" '
        f"xml:base={quoteattr(namespace.removesuffix('#'))}>",
        f'<Prefix name="" IRI={quoteattr(namespace)}/>',
        *(_render_axiom("Declaration", entity) for entity in entities),
    ]
    for code, name in FINDING_BY_CODE.items():
        finding = _render_entity("NamedIndividual", name)
        literal = _render_axiom("Literal", code)
        lines += [
            _render_axiom("Declaration", finding),
            _render_axiom(
                "ClassAssertion", _render_entity("Class", "Diagnosis"), finding
            ),
            _render_axiom(
                "DataPropertyAssertion",
                _render_entity("DataProperty", "diagnosis"),
                finding,
                literal,
            ),
        ]
    return "\n".join(lines)


def _render_patient_axioms(row: Column, measurements: Sequence[str]) -> Column:
    """Render one row's axioms as XML. Axioms with a null operand become null and are omitted."""

    def concat_parts(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, parts))

    def build_axiom(tag: str, *operands: Column | str) -> Column:
        return concat_parts(f"<{tag}>", *operands, f"</{tag}>")

    def build_data_assertion(
        data_property: Column | str, datatype: str, literal: Column
    ) -> Column:
        typed_literal = concat_parts(
            f'<Literal datatypeIRI="{datatype}">', literal, "</Literal>"
        )
        return build_axiom(
            "DataPropertyAssertion", data_property, patient, typed_literal
        )

    sample_id = row["id"].cast("string")
    patient = concat_parts(
        '<NamedIndividual abbreviatedIRI=":biopsy_', sample_id, '"/>'
    )
    findings = {
        code: _render_entity("NamedIndividual", name)
        for code, name in FINDING_BY_CODE.items()
    }
    finding = map_values(row["diagnosis"], findings)
    measurement_axioms = F.zip_with(
        literal_array(_render_entity("DataProperty", name) for name in measurements),
        F.transform(row["values"], finite_or_null),
        lambda data_property, x: build_data_assertion(
            data_property, DECIMAL, plain_decimal(x)
        ),
    )
    return F.concat_ws(
        "\n",
        build_axiom("Declaration", patient),
        build_axiom("ClassAssertion", _render_entity("Class", "Patient"), patient),
        build_axiom(
            "ObjectPropertyAssertion",
            _render_entity("ObjectProperty", "hasDiagnosis"),
            patient,
            finding,
        ),
        build_data_assertion(_render_entity("DataProperty", "id"), INTEGER, sample_id),
        measurement_axioms,
    )
