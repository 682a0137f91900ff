"""Stratified holdouts and folds with exact sizes.

Employees are ordered by a seeded hash of their id, which has no ties because the hash is one-to-one
on bigints. Only the hash values at the split boundaries are looked up. Membership is then a plain
column expression: it needs no shuffle and does not depend on row order.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from crewlens.operators.ranking import find_values_at_ranks

SEED = 42
HOLDOUT_FRACTION = Fraction(1, 5)
FOLDS = 5


@dataclass(frozen=True)
class LabelCounts:
    """Row counts for label 0 and label 1."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        """The total row count."""
        return self.negatives + self.positives

    def by_label(self) -> dict[int, int]:
        """Return the row count per label, omitting labels with no rows."""
        return {
            label: n for label, n in enumerate((self.negatives, self.positives)) if n
        }

    def balancing_weight(self) -> Column:
        """Return a row weight that gives both classes the same total weight."""
        ratio = self.negatives / max(self.positives, 1)
        return when(col("label") == 1, ratio).otherwise(1.0)


@dataclass(frozen=True)
class Holdout:
    """A predicate that selects the training rows, and their label counts."""

    is_train: Column
    training: LabelCounts


def count_labels(df: DataFrame) -> LabelCounts:
    """Count the rows of each label."""
    total, positives = df.agg(count("*"), count_if(col("label") == 1)).first()
    return LabelCounts(total - positives, positives)


def stratified_holdout(
    df: DataFrame, fraction: Fraction = HOLDOUT_FRACTION, seed: int = SEED
) -> Holdout:
    """Hold out `fraction` of the rows, rounded up and stratified by label."""
    counts = count_labels(df)
    size = math.ceil(counts.total * fraction)
    positives = round(Fraction(size * counts.positives, max(counts.total, 1)))
    held_out = LabelCounts(size - positives, positives)
    cut_points = list(held_out.by_label().items())
    return Holdout(
        is_train=_count_remaining_cuts(df, cut_points, seed) == 0,
        training=LabelCounts(
            counts.negatives - held_out.negatives, counts.positives - positives
        ),
    )


def with_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `is_train` and the class-balancing `weight`, which is null in the holdout."""
    holdout = stratified_holdout(df, seed=seed)
    weight = when(holdout.is_train, holdout.training.balancing_weight())
    return df.withColumns({"is_train": holdout.is_train, "weight": weight})


def assign_stratified_fold(
    df: DataFrame, counts: LabelCounts, num_folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Return each row's 1-based fold number. Within a label, fold sizes differ by at most one."""
    cut_points = [
        (label, math.ceil(Fraction(size * fold, num_folds)))
        for label, size in counts.by_label().items()
        for fold in range(1, num_folds)
    ]
    return num_folds - _count_remaining_cuts(df, cut_points, seed)


def _count_remaining_cuts(
    df: DataFrame, cut_points: list[tuple[int, int]], seed: int
) -> Column:
    """Count the (label, rank) cut points at or after each row in its label's hash order."""
    id_hash = xxhash64(lit(seed), "employee_id")
    targets = [(col("label") == label, rank) for label, rank in cut_points]
    boundaries = find_values_at_ranks(df, id_hash, targets)
    indicators = (
        (has_label & (id_hash <= boundary)).cast("int")
        for (has_label, _), boundary in zip(targets, boundaries, strict=True)
    )
    return sum(indicators, lit(0))
