"""Search a graph for individuals by class, value and relation."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.joins import Lookup
from cytospark.operators.graph.hierarchy import Hierarchy
from cytospark.operators.graph.inference import (
    implied_classes,
    property_axioms,
    asserted_classes,
)
from cytospark.operators.graph.triples import links, filter_literals
from cytospark.vocabulary import OBJECT_PROPERTY, TYPE, Term, matches_term


class Graph:
    """A searchable set of triples whose class hierarchy and axioms are cached across searches.

    Each ``by`` group is a separate graph, and results include the ``by`` columns. Searches follow
    class assertions and subclass links. With ``infer`` they also apply property domains and
    ranges, which is required for ontologies without class assertions.
    """

    def __init__(self, triples: DataFrame, by: Sequence[str] = ()):
        self.triples = triples
        self.by = list(by)
        self._found: dict[tuple[Term, bool], Lookup] = {}

    @cached_property
    def _classes(self) -> Hierarchy:
        return Hierarchy.of(self.triples, by=self.by)

    @cached_property
    def _axioms(self) -> Lookup:
        return property_axioms(self.triples, self.by)

    def instances_of(self, class_term: Term, infer: bool = False) -> DataFrame:
        """Return the distinct members of a class as ``(individual)``."""
        columns = [*self.by, "individual"]
        if asserted := self._found.get((class_term, False)):
            members = asserted.frame
        else:
            members = self._within(asserted_classes(self.triples, self.by), class_term)
        if infer:
            # Propagate the axioms up the hierarchy to avoid doing so for every matching triple.
            axioms = Lookup.of(
                self._within(self._axioms.frame, class_term, are_distinct=True)
            )
            implied = implied_classes(self.triples, axioms, self.by)
            members = members.select(columns).union(implied.select(columns))
        return members.select(columns).distinct()

    def search(
        self, class_term: Term, data_property: Term, infer: bool = False
    ) -> DataFrame:
        """Return the distinct ``(individual, value)`` pairs of a property for a class's members."""
        return self._of_members(self._values(data_property), class_term, infer)

    def search_one(
        self, class_term: Term, data_property: Term, infer: bool = False
    ) -> DataFrame:
        """Return ``(value, matches, individual)`` for every value of a property.

        ``individual`` is the smallest IRI among the class's members with that value, or null.
        """
        members = self._members(class_term, infer)
        return (
            Lookup(
                members.frame.withColumn("member", F.col("individual")),
                2 * members.size_bytes,
            )
            .join_to(self._values(data_property), [*self.by, "individual"], "left")
            .groupBy(*self.by, "value")
            .agg(
                F.count_distinct("member").alias("matches"),
                F.min("member").alias("individual"),
            )
        )

    def search_related(
        self, class_term: Term, relation: Term, targets: DataFrame, infer: bool = False
    ) -> DataFrame:
        """Return ``(individual, *targets)`` for each link from a class member to a ``target``."""
        edges = links(self.triples, relation).selectExpr(
            *self.by, "subject AS individual", "object AS target"
        )
        matched_edges = Lookup.of(targets).join_to(edges, [*self.by, "target"])
        return self._of_members(matched_edges, class_term, infer)

    def relations_of(self, class_term: Term, infer: bool = False) -> DataFrame:
        """Return members' ``(individual, property, target)`` for declared object properties."""
        declared = links(self.triples, TYPE).filter(F.col("object") == OBJECT_PROPERTY)
        edges = self.triples.filter("NOT is_literal").selectExpr(
            *self.by,
            "subject AS individual",
            "predicate AS property",
            "object AS target",
        )
        properties = Lookup.of(
            declared.selectExpr(*self.by, "subject AS property").distinct()
        )
        matched_edges = properties.join_to(edges, [*self.by, "property"], "left_semi")
        return self._of_members(matched_edges, class_term, infer)

    def _values(self, data_property: Term) -> DataFrame:
        values = filter_literals(self.triples, data_property)
        return values.selectExpr(*self.by, "subject AS individual", "object AS value")

    def _of_members(self, df: DataFrame, class_term: Term, infer: bool) -> DataFrame:
        """Return the distinct rows whose ``individual`` is a member of the class."""
        members = self._members(class_term, infer)
        return members.join_to(df, [*self.by, "individual"], "left_semi").distinct()

    def _members(self, class_term: Term, infer: bool) -> Lookup:
        """Return the members of a class, cached across searches."""
        if (class_term, infer) not in self._found:
            self._found[class_term, infer] = Lookup.of(
                self.instances_of(class_term, infer)
            )
        return self._found[class_term, infer]

    def _within(
        self, df: DataFrame, class_term: Term, are_distinct: bool = False
    ) -> DataFrame:
        """Return rows whose ``class_iri`` is the class or a subclass, rolled up to that class."""
        expanded = self._classes.towards(class_term).at_or_above(
            df, "class_iri", are_distinct
        )
        return expanded.filter(matches_term("class_iri", class_term)).drop("direct")
