"""Transitive closure of subclass or sub-property links, supporting any depth and cycles."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise, materialise_with_metrics
from cytospark.execution.joins import Lookup, estimate_row_bytes
from cytospark.operators.graph.triples import links
from cytospark.vocabulary import SUBCLASS_OF, Term, matches_term


@dataclass(frozen=True)
class Hierarchy:
    """A closure table of ``(*by, lower, upper, distance)``, with shortest-path distances."""

    by: Sequence[str]
    pairs: Lookup

    @classmethod
    def of(
        cls, triples: DataFrame, predicate: str = SUBCLASS_OF, by: Sequence[str] = ()
    ) -> "Hierarchy":
        """Compute the transitive closure of ``predicate``, separately for each ``by`` group.

        Each join extends the longest known paths by every known path, which doubles the depth
        covered, so the number of joins is logarithmic in the hierarchy's depth.
        """
        paths = links(triples, predicate).selectExpr(
            *by, "subject AS lower", "object AS upper", "1 AS distance"
        )
        depth = 1
        while True:
            by_endpoints = paths.groupBy(*by, "lower", "upper")
            shortest_paths = by_endpoints.agg(F.min("distance").alias("distance"))
            closure, metrics = materialise_with_metrics(
                shortest_paths,
                longest=F.max("distance"),
                size=F.sum(estimate_row_bytes(shortest_paths)),
            )
            if metrics["longest"] != depth:
                return cls(by, Lookup(closure, metrics["size"] or 0))
            extensions = closure.selectExpr(
                *by, "lower AS upper", "upper AS top", "distance AS further"
            )
            extended = Lookup(extensions, metrics["size"]).join_to(
                closure.filter(F.col("distance") == depth), [*by, "upper"]
            )
            paths = closure.union(
                extended.selectExpr(*by, "lower", "top", "distance + further")
            )
            depth *= 2

    @property
    def lifts_in_place(self) -> bool:
        """Whether ``at_or_above`` broadcasts the closure and so preserves the input partitioning."""
        return Lookup(self.pairs.frame, 2 * self.pairs.size_bytes).fits_broadcast

    def towards(self, term: Term) -> "Hierarchy":
        """Filter the closure to paths that end at ``term``."""
        pairs = replace(
            self.pairs, frame=self.pairs.frame.filter(matches_term("upper", term))
        )
        return replace(
            self, pairs=pairs if pairs.fits_broadcast else Lookup.of(pairs.frame)
        )

    def involved(self, df: DataFrame, column: str) -> DataFrame:
        """Keep the rows whose term in ``column`` has a parent or a child in the hierarchy."""
        direct_edges = self.pairs.frame.filter("distance = 1")
        terms = direct_edges.select(
            *self.by, F.explode(F.array("lower", "upper")).alias(column)
        )
        lookup = Lookup(terms.distinct(), 2 * self.pairs.size_bytes)
        return lookup.join_to(df, [*self.by, column], "left_semi")

    def at_or_above(
        self, df: DataFrame, column: str, assume_distinct: bool = False
    ) -> DataFrame:
        """Return each row with ``direct`` set, plus a copy for each ancestor of its ``column`` term.

        The input is scanned once, and duplicates may or may not be removed. For stored, distinct
        input, ``assume_distinct`` skips the deduplication shuffle but may scan the input twice.
        """
        pairs = self.pairs.frame.withColumnRenamed("lower", column)
        self_pairs = (
            pairs.select(*self.by, column).distinct().withColumn("upper", F.lit(None))
        )
        ancestors = Lookup(
            pairs.drop("distance").union(self_pairs), 2 * self.pairs.size_bytes
        )
        if not (self.lifts_in_place or assume_distinct):
            # Many triples imply the same row, so deduplicate before the join shuffles them all.
            df = materialise(df.distinct())
        joined = ancestors.join_to(df, [*self.by, column], "left")
        output_columns = {
            column: F.coalesce("upper", column),
            "direct": F.col("upper").isNull(),
        }
        return joined.withColumns(output_columns).drop("upper")
