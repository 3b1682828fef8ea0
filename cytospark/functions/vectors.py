"""Vector arithmetic on fixed-length array columns.

Expressions are unrolled element by element so that Spark can use code generation. ``zip_with`` and
``aggregate`` are interpreted, which is many times slower.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_of(elements: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(elements)})")


def optimisation_barrier(value: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into each filter that uses it."""
    return F.explode(F.array(value))


def squared_norm(vector_col: str, dim: int) -> Column:
    """Return the squared L2 norm of an array column."""
    return F.expr(" + ".join(f"pow({vector_col}[{i}], 2)" for i in range(dim)))


def squared_distance(vector_col: str, point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance between an array column and a fixed point."""
    terms = (
        f"pow({vector_col}[{i}] - double('{float(x)!r}'), 2)"
        for i, x in enumerate(point)
    )
    return F.expr(" + ".join(terms))
