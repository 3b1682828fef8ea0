"""Read OWL/XML documents into triples, one document per task at a time.

Spark's XML source loses the order of differently named children and drops whitespace-only
literals. Instead, the standard library parser flattens each document to one row per axiom, and
column expressions convert the axioms to triples. Documents may be gzip-compressed.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark import vocabulary
from cytospark.execution.checkpoints import materialise
from cytospark.execution.partitions import spread
from cytospark.execution.workers import freeze_libraries
from cytospark.functions.labels import map_values
from cytospark.sources import files

# The rdf:type that a Declaration assigns to each entity type.
DECLARATION_TYPES = {
    "Class": vocabulary.CLASS,
    "ObjectProperty": vocabulary.OBJECT_PROPERTY,
    "DataProperty": vocabulary.DATA_PROPERTY,
    "NamedIndividual": vocabulary.INDIVIDUAL,
}

# The predicate for each axiom type that links its first operand to its second.
AXIOM_PREDICATES = {
    "SubClassOf": vocabulary.SUBCLASS_OF,
    "SubDataPropertyOf": vocabulary.SUBPROPERTY_OF,
    "ObjectPropertyDomain": vocabulary.DOMAIN,
    "DataPropertyDomain": vocabulary.DOMAIN,
    "ObjectPropertyRange": vocabulary.RANGE,
    "DataPropertyRange": vocabulary.RANGE,
}

_XML_BASE = "{http://www.w3.org/XML/1998/namespace}base"
_AXIOM_FIELDS = (
    "axiom",
    "entity",
    "first",
    "second",
    "third",
    "literal",
    "datatype",
    "reason",
)
_ROWS_PER_BATCH = 20_000
_PIECE_LENGTH = 8 << 10
_GZIP_SIGNATURE = b"\x1f\x8b"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as ``(file_id, file_name, content)``; empty files have null content."""
    empty_files = (
        files.list_files(spark, folder).filter("modified IS NULL").drop("modified")
    )
    documents = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    ).select(
        files.file_id(), F.col("_metadata.file_path").alias("file_name"), "content"
    )
    return documents.unionByName(empty_files, allowMissingColumns=True)


@dataclass(frozen=True)
class Ontologies:
    """Parsed documents: one row per axiom (with its triple, if any) and one per unreadable file."""

    axioms: DataFrame

    @classmethod
    def parse(cls, documents: DataFrame) -> "Ontologies":
        """Parse ``(file_id, content)`` rows and materialise the result for reuse."""
        contents = spread(documents.select("file_id", "content"), unless_even=True)
        return cls(materialise(parse_axioms(contents)))

    def statements(self) -> DataFrame:
        """Return ``file_id`` and the triple of each supported axiom, including duplicates."""
        return self.axioms.filter("subject IS NOT NULL").select(
            "file_id", *vocabulary.TRIPLE_COLUMNS
        )

    def unreadable(self) -> DataFrame:
        """Return ``(file_id, reason)`` for the documents that failed to parse."""
        return self.axioms.filter("reason IS NOT NULL").select("file_id", "reason")

    def skipped(self) -> DataFrame:
        """Return ``(file_id, axiom, count)`` for unsupported axiom types and nested expressions."""
        unsupported = self.axioms.filter("subject IS NULL AND reason IS NULL")
        return unsupported.groupBy("file_id", "axiom").count()


def parse_axioms(documents: DataFrame) -> DataFrame:
    """Return ``(file_id, axiom, reason, *triple)``; the subject is null if there is no triple."""
    axiom = F.col("axiom")
    first = F.col("first")
    second = F.col("second")
    type_predicate = F.lit(vocabulary.TYPE)
    triple = (
        F.when(axiom == "DataPropertyAssertion", F.array(second, first, "literal"))
        .when(axiom == "ObjectPropertyAssertion", F.array(second, first, "third"))
        .when(axiom == "ClassAssertion", F.array(second, type_predicate, first))
        .when(
            axiom == "Declaration",
            F.array(
                first, type_predicate, map_values(F.col("entity"), DECLARATION_TYPES)
            ),
        )
        .otherwise(F.array(first, map_values(axiom, AXIOM_PREDICATES), second))
    )
    schema = "file_id bigint, " + ", ".join(f"{name} string" for name in _AXIOM_FIELDS)
    return (
        documents.select("file_id", "content")
        .mapInArrow(_flatten_documents, schema)
        .withColumn("triple", triple)
        .selectExpr(
            "file_id",
            "axiom",
            "reason",
            "if(triple[1] IS NULL OR triple[2] IS NULL, NULL, triple[0]) AS subject",
            "triple[1] AS predicate",
            "triple[2] AS object",
            "datatype",
            "literal IS NOT NULL AS is_literal",
        )
    )


def _flatten_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    freeze_libraries()
    for batch in batches:
        file_ids, rows = [], []
        for position, (file_id, content) in enumerate(zip(*batch.columns), 1):
            try:
                rows += _flatten_axioms(_decompress(content.as_py()))
            except (ElementTree.ParseError, LookupError, ValueError) as error:
                rows.append((*[None] * (len(_AXIOM_FIELDS) - 1), str(error)))
            file_ids += [file_id.as_py()] * (len(rows) - len(file_ids))
            if len(rows) >= _ROWS_PER_BATCH or (rows and position == len(batch)):
                columns = (pa.array(column, pa.string()) for column in zip(*rows))
                yield pa.record_batch(
                    [pa.array(file_ids), *columns], ["file_id", *_AXIOM_FIELDS]
                )
                file_ids, rows = [], []


def _decompress(content: str | bytes | None) -> str | bytes | None:
    if not (isinstance(content, bytes) and content.startswith(_GZIP_SIGNATURE)):
        return content
    try:
        return gzip.decompress(content)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"the gzip file is damaged: {error}") from error


def _flatten_axioms(
    content: str | bytes | None, prefixes: dict[str, str] | None = None
) -> list[tuple]:
    """Return one ``_AXIOM_FIELDS`` tuple per axiom, with None for operands that have no IRI.

    Prefixes apply to the whole document. If one is declared after an axiom, the document is parsed
    a second time with all of its ``prefixes`` passed in.
    """
    if not content:
        raise ValueError("the file is empty")
    elements = _iter_root_and_children(content)
    root = next(elements)
    base_iri = root.get(_XML_BASE, "")
    declared_prefixes = {}
    has_late_prefix = False
    get_local_name = cache(lambda tag: tag.rpartition("}")[2])

    @cache
    def expand_iri(abbreviated: str | None) -> str | None:
        if abbreviated is None:
            return None
        prefix_map = prefixes or declared_prefixes
        prefix, colon, name = abbreviated.partition(":")
        return (
            prefix_map[prefix] + name if colon and prefix in prefix_map else abbreviated
        )

    def resolve_iri(entity: ElementTree.Element) -> str | None:
        if (iri := entity.get("IRI")) is None:
            return expand_iri(entity.get("abbreviatedIRI"))
        return base_iri + iri if iri.startswith("#") else iri

    rows, padding = [], [ElementTree.Element("")] * 3
    for axiom in elements:
        if (axiom_type := get_local_name(axiom.tag)) == "Prefix":
            declared_prefixes[axiom.get("name", "")] = axiom.get("IRI", "")
            has_late_prefix = bool(rows)
            continue
        operands = [e for e in axiom[:] if get_local_name(e.tag) != "Annotation"]
        first, second, third = (
            operands if len(operands) == 3 else (operands + padding)[:3]
        )
        if get_local_name(third.tag) == "Literal":
            target = None
            literal = third.text or ""
            datatype = third.get("datatypeIRI")
        else:
            target = resolve_iri(third)
            literal = None
            datatype = None
        entity_type = get_local_name(first.tag)
        rows.append(
            (
                axiom_type,
                entity_type,
                resolve_iri(first),
                resolve_iri(second),
                target,
                literal,
                datatype,
                None,
            )
        )
    if get_local_name(root.tag) != "Ontology":
        raise ValueError(
            f"the root element is {get_local_name(root.tag)}, not Ontology"
        )
    return (
        _flatten_axioms(content, declared_prefixes)
        if has_late_prefix and not prefixes
        else rows
    )


def _iter_root_and_children(content: str | bytes) -> Iterator[ElementTree.Element]:
    """Yield a document's root element, then each child once it is fully parsed.

    The text is parsed in chunks and completed children are removed from the tree. A full tree would
    use ten times the memory of its text, and the garbage collector would traverse it repeatedly.
    """
    # TreeBuilder only exposes the root on close, so nest it in a wrapper element for early access.
    builder, root = ElementTree.TreeBuilder(), None
    wrapper = builder.start("holder", {})
    parser = ElementTree.XMLParser(target=builder)
    for offset in range(0, len(content), _PIECE_LENGTH):
        parser.feed(content[offset : offset + _PIECE_LENGTH])
        if offset + _PIECE_LENGTH >= len(content):
            parser.close()
        if root is None and len(wrapper):
            root = wrapper[0]
            yield root
        if root is not None:
            yield from root[:-1]
            del root[:-1]
    yield from root
