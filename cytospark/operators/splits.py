"""Reproducible splits, folds and draws of exact size.

All of them are functions of the rows' ids and labels alone, so they do not depend on row order,
partitioning or task retries. ``randomSplit`` and ``sampleBy`` give neither that nor exact sizes.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.execution.arrays import to_matrix
from cytospark.execution.ordering import SortOrder, build_rank_conditions

SEED = 42
NUM_FOLDS = 5

# Stands in for the held-out fold of a model that trains on every row.
NO_FOLD = -1


def stratified_split(
    samples: DataFrame, test_size: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ceil(test_size * n) rows, in equal class shares."""
    return stratified_splits(samples, {"split": test_size}, seed)


def stratified_splits(
    samples: DataFrame, test_sizes: Mapping[str, float], seed: int = SEED
) -> DataFrame:
    """Add one ``train``/``test`` column per entry of ``test_sizes``, for the price of one."""
    if not all(0 < size < 1 for size in test_sizes.values()):
        raise ValueError("A test size must lie strictly between 0 and 1")
    held_out = build_rank_conditions(
        samples,
        F.col("label"),
        _hash_order(seed),
        lambda sizes: [
            _allocate_train_counts(sizes, size) for size in test_sizes.values()
        ],
    )
    columns = (F.when(is_test, "test").otherwise("train") for is_test in held_out)
    return samples.withColumns(dict(zip(test_sizes, columns)))


def split_train_test(
    samples: DataFrame, test_size: float = 0.2, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """The two sides of ``stratified_split``."""
    split = stratified_split(samples, test_size, seed)
    return split.filter("split = 'train'").drop("split"), split.filter(
        "split = 'test'"
    ).drop("split")


def assign_stratified_folds(samples: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold``: each class is cut, in id order, into consecutive blocks.

    The blocks are sized as if all rows, class after class, were dealt out like cards. Fold sizes
    therefore differ by at most one, both overall and within each class.
    """

    def block_starts(sizes: Mapping[int, int]) -> list[dict[int, int]]:
        starts, dealt = [{} for _ in range(1, folds)], 0
        for label, size in sizes.items():
            for fold, start in enumerate(starts, 1):
                start[label] = _count_rows_before_fold(fold, dealt + size, folds)
                start[label] -= _count_rows_before_fold(fold, dealt, folds)
            dealt += size
        return starts

    return _with_fold(
        samples,
        build_rank_conditions(samples, F.col("label"), _id_order(), block_starts),
    )


def assign_shuffled_folds(
    samples: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` at random, without regard to class; the first folds take the leftover rows."""

    def fold_starts(sizes: Mapping[int, int]) -> list[dict[int, int]]:
        return [
            {0: _count_rows_before_fold(fold, sum(sizes.values()), folds)}
            for fold in range(1, folds)
        ]

    return _with_fold(
        samples,
        build_rank_conditions(samples, F.lit(0), _hash_order(seed), fold_starts),
    )


def seeded_uniform(seed: int) -> Column:
    """A number from 0 to 1 that looks random and depends only on ``id`` and the seed."""
    return F.xxhash64("id", F.lit(seed)) / 2.0**64 + 0.5


def sample_features(
    samples: DataFrame, count: int, size: int, seed: int = SEED
) -> np.ndarray:
    """The features of at most ``size`` random rows out of ``count``, to lay out a model with."""
    # The filter leaves little more than ``size`` rows for the top-n merge, however many tasks run.
    generous_share = (size + 64 + min(size, 32 * math.isqrt(size))) / max(count, 1)
    drawn = (
        samples.select("id", "features", seeded_uniform(seed).alias("draw"))
        .filter(F.col("draw") <= generous_share)
        .orderBy("draw", "id")
        .limit(size)
    )
    return to_matrix(drawn.toArrow()["features"])


def _hash_order(seed: int) -> SortOrder:
    """Ascending by the MD5 digest of ``<seed>:<id>``, which any other tool can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    return SortOrder(digest, F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"))


def _id_order() -> SortOrder:
    return SortOrder(F.col("id"), F.col("id").cast("bigint"))


def _count_rows_before_fold(fold: int, rows: int, folds: int) -> int:
    """How many of ``rows`` cards, dealt out in turn, go to the folds before ``fold``."""
    return fold * (rows // folds) + min(fold, rows % folds)


def _allocate_train_counts(
    sizes: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Share the training places among the classes by largest remainder, ties to the lower label."""
    total = sum(sizes.values())
    places = total - math.ceil(Fraction(str(test_size)) * total)
    quotas = {label: places * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(places * sizes[label] % total), label)
    )
    for label in by_remainder[: places - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _with_fold(samples: DataFrame, fold_reached: Sequence[Column]) -> DataFrame:
    if not fold_reached:
        raise ValueError("Cross-validation needs at least two folds")
    return samples.withColumn(
        "fold", sum(reached.cast("int") for reached in fold_reached)
    )
