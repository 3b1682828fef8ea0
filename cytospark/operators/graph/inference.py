"""Derive class memberships and inherited values from an ontology's axioms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise
from cytospark.execution.copies import deduplicate_locally
from cytospark.execution.joins import Lookup
from cytospark.functions.names import local_name
from cytospark.operators.graph.hierarchy import Hierarchy
from cytospark.operators.graph.triples import (
    class_assertions,
    grouping_task_count,
    links,
)
from cytospark.vocabulary import (
    DOMAIN,
    RANGE,
    SUBCLASS_OF,
    SUBPROPERTY_OF,
    TRIPLE_COLUMNS,
)

NAME_BUCKETS = 1 << 16


def class_instances(triples: DataFrame) -> DataFrame:
    """Return ``(class_iri, individual, direct)`` using only class assertions and subclass links."""
    return (
        Hierarchy.of(triples)
        .at_or_above(asserted_classes(triples), "class_iri")
        .groupBy("class_iri", "individual")
        .agg(F.bool_or("direct").alias("direct"))
    )


def infer_types(triples: DataFrame) -> DataFrame:
    """Infer ``(individual, class_iri, asserted)`` from assertions, domains, ranges and subclasses.

    ``asserted`` marks the memberships that hold without any domain or range axiom.
    """
    direct_types = asserted_classes(triples).union(
        implied_classes(triples, property_axioms(triples))
    )
    # Deduplicate before the shuffle to avoid skew: every link to a hot key implies the same row.
    direct_types = deduplicate_locally(direct_types, direct_types.columns)
    hierarchy = Hierarchy.of(triples)
    num_partitions = grouping_task_count(triples)
    all_types = hierarchy.at_or_above(
        direct_types.repartition(num_partitions, "individual"), "class_iri"
    )
    if not hierarchy.lifts_in_place:
        # The shuffle join partitioned the rows by class, in partitions sized before its fan-out.
        all_types = all_types.repartition(num_partitions, "individual")
    return all_types.groupBy("individual", "class_iri").agg(
        F.bool_or("asserted").alias("asserted")
    )


def infer_incremental_memberships(
    old_triples: DataFrame, memberships: DataFrame, new_triples: DataFrame
) -> DataFrame:
    """Return ``(individual, class_iri, known)`` for the memberships added by ``new_triples``.

    ``memberships`` holds those already inferred from ``old_triples``. Only the delta is derived:
    new triples under all axioms, old triples under new domains and ranges, and existing members of
    classes that gained a parent. ``known`` is true if the individual already had a membership.
    """
    old_triples = old_triples.select(*TRIPLE_COLUMNS)
    new_triples = new_triples.select(*TRIPLE_COLUMNS)
    all_triples = old_triples.union(new_triples)
    keys = ["individual", "class_iri"]
    is_axiom = F.col("predicate").isin(DOMAIN, RANGE, SUBCLASS_OF)
    new_axioms = materialise(
        new_triples.filter(is_axiom).subtract(old_triples.filter(is_axiom).distinct())
    )
    reparented_classes = Lookup.of(
        links(new_axioms, SUBCLASS_OF).selectExpr("subject AS class_iri")
    )
    seeds = (
        asserted_classes(new_triples)
        .union(implied_classes(new_triples, property_axioms(all_triples)))
        .union(implied_classes(old_triples, property_axioms(new_axioms)))
        .select(*keys)
        .union(
            reparented_classes.join_to(
                memberships.select(*keys), ["class_iri"], "left_semi"
            )
        )
    )
    with_ancestors = Hierarchy.of(all_triples).at_or_above(seeds, "class_iri")
    derived = materialise(with_ancestors.select(*keys).distinct())
    affected_individuals = Lookup.of(derived.select("individual").distinct())
    existing = materialise(
        affected_individuals.join_to(
            memberships.select(*keys), ["individual"], "left_semi"
        )
    )
    known_individuals = existing.select(
        "individual", F.lit(True).alias("known")
    ).distinct()
    added = derived.join(existing, keys, "left_anti")
    return added.join(known_individuals, "individual", "left").fillna(False, ["known"])


def inherited_values(triples: DataFrame) -> DataFrame:
    """Return ``(subject, property, value, datatype)`` for literals implied only by sub-properties."""
    hierarchy = Hierarchy.of(triples, SUBPROPERTY_OF)
    asserted_literals = triples.filter("is_literal").selectExpr(
        "subject", "predicate AS property", "object AS value", "datatype"
    )
    return (
        hierarchy.at_or_above(
            hierarchy.involved(asserted_literals, "property"), "property"
        )
        .groupBy(*asserted_literals.columns)
        .agg(F.bool_or("direct").alias("stated"))
        .filter("NOT stated")
        .drop("stated")
    )


def asserted_classes(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, individual, class_iri, asserted)`` for each class assertion."""
    return class_assertions(triples).selectExpr(
        *by, "subject AS individual", "object AS class_iri", "true AS asserted"
    )


def property_axioms(triples: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Return a lookup of ``(*by, predicate, class_iri, is_domain)`` for domain and range axioms."""
    axioms = triples.filter(
        F.col("predicate").isin(DOMAIN, RANGE) & ~F.col("is_literal")
    ).select(
        *by,
        F.col("subject").alias("predicate"),
        F.col("object").alias("class_iri"),
        (F.col("predicate") == DOMAIN).alias("is_domain"),
    )
    return Lookup.of(axioms.distinct())


def implied_classes(
    triples: DataFrame, axioms: Lookup, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, individual, class_iri, asserted)`` implied by domain and range axioms.

    Domains apply to subjects, and ranges to non-literal objects.
    """
    if not axioms.fits_broadcast:
        triples = _prefilter_triples(triples, axioms.frame)
    return (
        axioms.join_to(triples.drop("datatype"), [*by, "predicate"])
        .filter("is_domain OR NOT is_literal")
        .selectExpr(
            *by,
            "if(is_domain, subject, object) AS individual",
            "class_iri",
            "false AS asserted",
        )
    )


def _prefilter_triples(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Keep the triples whose predicate may have an axiom, and set literal values to null.

    Predicates are filtered by a hash of their local name, so at most ``NAME_BUCKETS`` values are
    broadcast however many graphs and namespaces there are. Collisions only cause false positives.
    """
    bucket = F.pmod(F.hash(local_name("predicate")), F.lit(NAME_BUCKETS))
    axiom_buckets = F.broadcast(axioms.select(bucket.alias("_bucket")).distinct())
    candidates = triples.join(axiom_buckets, bucket == F.col("_bucket"), "left_semi")
    return candidates.withColumn(
        "object", F.when(~F.col("is_literal"), F.col("object"))
    )
