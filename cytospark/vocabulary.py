"""The vocabulary of the patient graph.

*Triples* are rows of ``subject``, ``predicate``, ``object``, ``datatype`` and ``is_literal``. A
triple whose object is an IRI is a *link*; otherwise it is a *literal* and the object is its text.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytospark.functions.names import local_name

TRIPLE_COLUMNS = ("subject", "predicate", "object", "datatype", "is_literal")

# Standard terms are stored as prefixed names; all other IRIs are stored in full.
TYPE = "rdf:type"
SUBCLASS_OF = "rdfs:subClassOf"
SUBPROPERTY_OF = "rdfs:subPropertyOf"
DOMAIN = "rdfs:domain"
RANGE = "rdfs:range"
CLASS = "owl:Class"
OBJECT_PROPERTY = "owl:ObjectProperty"
DATA_PROPERTY = "owl:DatatypeProperty"
INDIVIDUAL = "owl:NamedIndividual"
INTEGER = "xsd:integer"
DECIMAL = "xsd:decimal"

CORE_NAMESPACE = "http://core.example/onto#"


@dataclass(frozen=True)
class LocalName:
    """Matches any entity with this local name, regardless of namespace."""

    name: str


Term = str | LocalName
"""An exact IRI, or a local name."""


def matches_term(column: str, term: Term) -> Column:
    """Return a condition that is true where the IRI in ``column`` matches ``term``."""
    return (
        local_name(column) == term.name
        if isinstance(term, LocalName)
        else F.col(column) == term
    )


def resolve_term(namespace: str | None, name: str) -> Term:
    """Return the full IRI for ``name``, or a ``LocalName`` if ``namespace`` is None."""
    return LocalName(name) if namespace is None else namespace + name
