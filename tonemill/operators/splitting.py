"""Stratified train/test splits and cross-validation folds with exact sizes.

Within each class, reviews are ordered by a seeded hash of ``review_id`` and split at exact ranks.
Ranking them would shuffle the corpus and sort each class in a single task. Instead, a few histogram passes over
the ID and label columns find the hash at each boundary, and rows are assigned by comparison with these thresholds.
"""

import itertools
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from tonemill.errors import TrainingDataError
from tonemill.functions.hashing import DEFAULT_SEED, random_bits

TRAIN, TEST = "train", "test"
TEST_PERCENT = 20

_BITS_PER_PASS = 12

ClassSizes = dict[str, int]


@dataclass(frozen=True)
class PartAssignment:
    """Assignment of rows to parts: ``number`` is the zero-based part index; ``sizes`` holds the part sizes per class."""

    number: Column
    sizes: dict[str, list[int]]


@dataclass(frozen=True)
class Split:
    """A train/test split: reviews with a ``split`` column, and the training row count per class."""

    rows: DataFrame
    train_sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(col("split") == TEST)


@dataclass
class _RankBoundary:
    """Radix selection state for the hash at a given rank in a class: the known prefix and the rank within it."""

    label: str
    rank: int
    prefix: int = 0
    rows_with_prefix: int = 0

    def narrow(self, histogram) -> None:
        bins = histogram[histogram["sentiment"] == self.label]
        counts = bins["count"].to_numpy()
        bin_index = int(np.searchsorted(counts.cumsum(), self.rank, side="right"))
        self.rank -= int(counts[:bin_index].sum())
        self.prefix, self.rows_with_prefix = int(bins["prefix"].iloc[bin_index]), int(
            counts[bin_index]
        )


def _hash_prefix_histogram(hashes_df: DataFrame, shift: int):
    """Count rows by class and hash prefix, collecting at most 4,096 bins per class or boundary."""
    bins_df = hashes_df.groupBy(
        "sentiment", shiftright("draw", shift).alias("prefix")
    ).count()
    return bins_df.toArrow().sort_by("prefix").to_pandas()


def assign_parts(
    labeled_df: DataFrame,
    get_part_sizes: Callable[[ClassSizes], dict[str, list[int]]],
    seed: int = DEFAULT_SEED,
) -> PartAssignment:
    """Assign reviews pseudo-randomly to parts whose sizes ``get_part_sizes`` computes from the class sizes.

    ``review_id`` must be a unique integer.
    """
    row_hash = random_bits(seed, "split", col("review_id").cast("bigint"))
    hashes_df = labeled_df.select("sentiment", row_hash.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    histogram = _hash_prefix_histogram(hashes_df, shift)
    class_sizes = {
        label: int(size)
        for label, size in histogram.groupby("sentiment")["count"].sum().items()
    }
    part_sizes = get_part_sizes(class_sizes)
    boundaries = [
        _RankBoundary(label, rank)
        for label, sizes in part_sizes.items()
        for rank in itertools.accumulate(sizes)
        if rank < class_sizes[label]
    ]
    for boundary in boundaries:
        boundary.narrow(histogram)
    while shift and boundaries:
        fits_in_one_pass = (
            max(boundary.rows_with_prefix for boundary in boundaries)
            <= 2**_BITS_PER_PASS
        )
        next_shift = 0 if fits_in_one_pass else max(shift - _BITS_PER_PASS, 0)
        prefix_filters = [
            (col("sentiment") == boundary.label)
            & (shiftright("draw", shift) == boundary.prefix)
            for boundary in boundaries
        ]
        histogram = _hash_prefix_histogram(
            hashes_df.where(reduce(operator.or_, prefix_filters)), next_shift
        )
        for boundary in boundaries:
            boundary.narrow(
                histogram[
                    histogram["prefix"].to_numpy() >> (shift - next_shift)
                    == boundary.prefix
                ]
            )
        shift = next_shift
    threshold_flags = [
        ((col("sentiment") == boundary.label) & (row_hash >= boundary.prefix)).cast(
            "int"
        )
        for boundary in boundaries
    ]
    return PartAssignment(sum(threshold_flags, lit(0)), part_sizes)


def training_quotas(
    class_sizes: ClassSizes, test_percent: int = TEST_PERCENT
) -> ClassSizes:
    """Allocate training rows per class using the largest remainder method, breaking ties alphabetically."""
    if singleton_classes := sorted(
        label for label, size in class_sizes.items() if size < 2
    ):
        raise TrainingDataError(
            f"A class of one review cannot be split: {', '.join(singleton_classes)}"
        )
    total = sum(class_sizes.values())
    train_size = total * (100 - test_percent) // 100
    quotas = {label: size * train_size // total for label, size in class_sizes.items()}
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * train_size % total), label),
    )
    for label in labels_by_remainder[: train_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def fold_sizes(size: int, folds: int) -> list[int]:
    return [size // folds + (fold < size % folds) for fold in range(folds)]


def stratified_split(
    labeled_df: DataFrame,
    test_percent: int = TEST_PERCENT,
    seed: int = DEFAULT_SEED,
    folds: int = 1,
) -> Split:
    """Split reviews into training and test sets, preserving class proportions.

    If ``folds`` is greater than 1, the same training rows also get a ``fold``, which is null for test rows.
    """

    def get_part_sizes(class_sizes: ClassSizes) -> dict[str, list[int]]:
        quotas = training_quotas(class_sizes, test_percent)
        return {
            label: [*fold_sizes(quota, folds), class_sizes[label] - quota]
            for label, quota in quotas.items()
        }

    assignment = assign_parts(labeled_df, get_part_sizes, seed)
    is_train = assignment.number < folds
    split_df = labeled_df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))
    if folds > 1:
        split_df = split_df.withColumn("fold", when(is_train, assignment.number))
    return Split(
        split_df,
        {
            label: quota
            for label, sizes in assignment.sizes.items()
            if (quota := sum(sizes[:folds]))
        },
    )


def stratified_folds(
    labeled_df: DataFrame, folds: int, seed: int = DEFAULT_SEED
) -> PartAssignment:
    """Split each class into folds whose sizes differ by at most one row, with larger folds first."""
    return assign_parts(
        labeled_df,
        lambda sizes: {label: fold_sizes(size, folds) for label, size in sizes.items()},
        seed,
    )
