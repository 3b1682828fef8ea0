"""Unoptimized reference implementation of OWL/XML parsing and inference, used to verify the Spark jobs."""

import re
from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

PAIR_PREDICATES = {
    "SubClassOf": "rdfs:subClassOf",
    "SubDataPropertyOf": "rdfs:subPropertyOf",
    "ObjectPropertyDomain": "rdfs:domain",
    "DataPropertyDomain": "rdfs:domain",
    "ObjectPropertyRange": "rdfs:range",
    "DataPropertyRange": "rdfs:range",
}
KIND_BY_OWL_TYPE = {
    "owl:Class": "class",
    "owl:ObjectProperty": "object_property",
    "owl:DatatypeProperty": "data_property",
}


def get_local_name(iri):
    return re.split("[#/]", iri)[-1]


def _child_elements(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def parse_triples(content):
    try:
        root = minidom.parseString(content or "").documentElement
    except ExpatError:
        return set()
    prefix_nodes = (
        node for node in _child_elements(root) if node.localName == "Prefix"
    )
    prefixes = {
        node.getAttribute("name") + ":": node.getAttribute("IRI")
        for node in prefix_nodes
    }

    def resolve_term(node):
        if node.localName == "Literal":
            return "".join(
                child.data
                for child in node.childNodes
                if isinstance(child, minidom.Text)
            )
        if node.hasAttribute("IRI"):
            return re.sub(
                "^(?=#)", root.getAttribute("xml:base"), node.getAttribute("IRI")
            )
        abbreviated_iri = node.getAttribute("abbreviatedIRI")
        return (
            re.sub(
                "^[^:]*:",
                lambda prefix: prefixes.get(prefix[0], prefix[0]),
                abbreviated_iri,
            )
            or None
        )

    triples = set()
    for axiom in _child_elements(root):
        axiom_type, operands = axiom.localName, _child_elements(axiom)
        terms = [resolve_term(operand) for operand in operands]
        if None in terms:
            continue
        if axiom_type == "Declaration":
            entity_type = operands[0].localName.replace(
                "DataProperty", "DatatypeProperty"
            )
            triples.add((terms[0], "rdf:type", f"owl:{entity_type}", None, False))
        elif axiom_type == "ClassAssertion":
            triples.add((terms[1], "rdf:type", terms[0], None, False))
        elif axiom_type in PAIR_PREDICATES:
            triples.add((terms[0], PAIR_PREDICATES[axiom_type], terms[1], None, False))
        elif axiom_type in ("ObjectPropertyAssertion", "DataPropertyAssertion"):
            datatype = operands[2].getAttribute("datatypeIRI") or None
            triples.add(
                (terms[1], terms[0], terms[2], datatype, axiom_type.startswith("Data"))
            )
    return triples


def compute_memberships(triples, infer=True):
    object_index = defaultdict(set)
    for subject, predicate, obj, _, is_literal in triples:
        if not is_literal:
            object_index[subject, predicate].add(obj)
    frontier = set()
    for subject, predicate, obj, _, is_literal in triples:
        if predicate == "rdf:type" and not is_literal and not obj.startswith("owl:"):
            frontier.add((subject, obj))
        if infer:
            frontier |= {
                (subject, domain) for domain in object_index[predicate, "rdfs:domain"]
            }
            frontier |= {
                (obj, cls)
                for cls in object_index[predicate, "rdfs:range"]
                if not is_literal
            }
    memberships = set()
    while frontier:
        memberships |= frontier
        frontier = {
            (iri, parent)
            for iri, cls in frontier
            for parent in object_index[cls, "rdfs:subClassOf"]
        } - memberships
    return memberships


def build_report(triples):
    """Return ``(section, mode, iri)`` rows for one document's classes, properties and patients."""
    edges = [triple[:3] for triple in triples if not triple[4]]
    diagnosis_codes = [
        (s, o)
        for s, p, o, _, is_literal in triples
        if is_literal and get_local_name(p) == "diagnosis"
    ]
    rows = {
        (KIND_BY_OWL_TYPE[o], "asserted", s)
        for s, p, o in edges
        if p == "rdf:type" and o in KIND_BY_OWL_TYPE
    }
    for mode in ("asserted", "inferred"):
        memberships = {
            (iri, get_local_name(cls))
            for iri, cls in compute_memberships(triples, mode == "inferred")
        }
        for section, code in (("benign", "B"), ("malignant", "M")):
            first_diagnosis = min(
                (
                    s
                    for s, o in diagnosis_codes
                    if o == code and (s, "Diagnosis") in memberships
                ),
                default=None,
            )
            rows |= {
                (section, mode, s)
                for s, p, o in edges
                if get_local_name(p) == "hasDiagnosis"
                and o == first_diagnosis
                and (s, "Patient") in memberships
            }
    return rows
