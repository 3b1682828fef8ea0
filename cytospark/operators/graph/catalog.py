"""List a graph's entities and validate its triples against its property declarations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise
from cytospark.execution.joins import Lookup
from cytospark.functions.labels import map_values
from cytospark.functions.names import local_name, namespace
from cytospark.functions.numbers import parse_integer, parse_number
from cytospark.operators.graph.triples import links
from cytospark.vocabulary import (
    CLASS,
    DATA_PROPERTY,
    DECIMAL,
    INTEGER,
    OBJECT_PROPERTY,
    RANGE,
    TRIPLE_COLUMNS,
    TYPE,
)

KINDS = {
    CLASS: "class",
    OBJECT_PROPERTY: "object_property",
    DATA_PROPERTY: "data_property",
}

# Property flags used in validation, each mapped to the (predicate, object) pair that declares it.
_PROPERTY_FACTS = {
    "takes_links": (TYPE, OBJECT_PROPERTY),
    "takes_literals": (TYPE, DATA_PROPERTY),
    "takes_integers": (RANGE, INTEGER),
    "takes_decimals": (RANGE, DECIMAL),
}


def declared_entities(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, kind, iri, name)`` for declared classes, object and data properties."""
    return (
        links(triples, TYPE)
        .filter(F.col("object").isin(*KINDS))
        .select(
            *by,
            map_values(F.col("object"), KINDS).alias("kind"),
            F.col("subject").alias("iri")
        )
        .distinct()
        .withColumn("name", local_name("iri"))
    )


def entity_names(triples: DataFrame) -> DataFrame:
    """Return ``(iri, namespace, name, same_name)``; ``same_name`` counts IRIs with that name."""
    iris = F.expr(
        "explode(array(subject, predicate, if(is_literal, subject, object))) AS iri"
    )
    entities = materialise(
        triples.select(iris).distinct().withColumn("name", local_name("iri"))
    )
    ambiguous_names = Lookup.of(entities.groupBy("name").count().filter("count > 1"))
    return ambiguous_names.join_to(entities, ["name"], "left").select(
        "iri",
        namespace("iri").alias("namespace"),
        "name",
        F.coalesce("count", F.lit(1)).alias("same_name"),
    )


def validate_triples(triples: DataFrame) -> DataFrame:
    """Check triples against property declarations; return a row per triple and ``problem``."""
    predicate = F.col("predicate")
    obj = F.col("object")
    is_literal = F.col("is_literal")
    flag_conditions = {
        name: (predicate == p) & (obj == o) for name, (p, o) in _PROPERTY_FACTS.items()
    }
    property_flags = (
        triples.filter(~is_literal & obj.isin([o for _, o in _PROPERTY_FACTS.values()]))
        .groupBy("subject")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in flag_conditions.items()
            )
        )
        .withColumnRenamed("subject", "predicate")
    )

    def has_flag(name: str) -> Column:
        return F.coalesce(name, F.lit(False))

    invalid_integer = has_flag("takes_integers") & parse_integer(obj).isNull()
    invalid_decimal = has_flag("takes_decimals") & parse_number(obj).isNull()
    checks = {
        "undeclared_property": ~has_flag("takes_links") & ~has_flag("takes_literals"),
        "literal_for_object_property": is_literal & has_flag("takes_links"),
        "link_for_data_property": ~is_literal & has_flag("takes_literals"),
        "bad_value": is_literal & (invalid_integer | invalid_decimal),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    data_triples = triples.filter(
        ~predicate.startswith("rdf:") & ~predicate.startswith("rdfs:")
    )
    return (
        Lookup.of(property_flags)
        .join_to(data_triples, ["predicate"], "left")
        .select(*TRIPLE_COLUMNS, F.explode(violations).alias("problem"))
        .filter("problem IS NOT NULL")
        .distinct()
    )
