"""Stratified splits and folds of exact sizes, without shuffling the payments.

Rows are ordered by a seeded hash of their id (the ``ticket`` column). Once the boundary hashes of
each class are known, a row is assigned to a split by comparing its hash with a few literals. The
result depends only on the ids and the seed, so it is stable under reordering, repartitioning and
retries.

Finding the boundaries scans the ids and labels twice, or three times for a class of a billion
rows, so these two columns are worth caching.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.payments import class_counts, fraud_rate_pct
from paysift.runtime import create_small_dataframe
from paysift.schema import CLASSES, FRAUD, LABEL, LEGITIMATE, SEED, ClassSizes

TEST_FRACTION = Fraction(1, 5)

SLOT_BITS = 14
MAX_SORTED_TICKETS = 50_000
"""Hashes are counted in 2**14 equal-width buckets. Buckets above this size are split recursively."""


@dataclass(frozen=True)
class Split:
    """A predicate that identifies test rows, and the resulting train and test class sizes."""

    is_test: Column
    train_sizes: ClassSizes
    test_sizes: ClassSizes

    @property
    def side(self) -> Column:
        """The ``split`` column: train or test."""
        return F.when(self.is_test, "test").otherwise("train").alias("split")


def class_sizes(df: DataFrame) -> ClassSizes:
    """Count the rows of each class."""
    counts = df.agg(*class_counts()).first()
    return {LEGITIMATE: counts.n_legitimate, FRAUD: counts.n_fraud}


def allocate_train_sizes(
    sizes: ClassSizes, test_fraction: Fraction = TEST_FRACTION
) -> ClassSizes:
    """Return the number of training rows for each class.

    The test size is rounded up. Training rows are allocated proportionally using the largest
    remainder method, with ties going to the lower label.
    """
    total = sum(sizes.values())
    n_train = total - math.ceil(total * test_fraction)
    quotas = {
        label: Fraction(size * n_train, total or 1) for label, size in sizes.items()
    }
    train_sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (train_sizes[label] - quotas[label], label)
    )
    for label in by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return train_sizes


def stratified_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Build a random train/test split of labelled rows that preserves the fraud ratio."""
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie strictly between 0 and 1")

    def get_boundary_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        if min(sizes.values()) < 2:
            raise ValueError(
                f"each class needs at least two rows to be split, but has {sizes}"
            )
        return {
            label: [n_train]
            for label, n_train in allocate_train_sizes(sizes, test_fraction).items()
        }

    split_index, sizes = _assign_stratified_splits(df, get_boundary_ranks, seed)
    train_sizes = allocate_train_sizes(sizes, test_fraction)
    return Split(
        split_index == 1,
        train_sizes,
        {label: sizes[label] - train_sizes[label] for label in sizes},
    )


def stratified_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> Column:
    """Assign each labelled row a random 1-based fold; per-class fold sizes differ by at most one."""

    def get_boundary_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [size * fold // n_folds for fold in range(1, n_folds)]
            for label, size in sizes.items()
        }

    split_index, _ = _assign_stratified_splits(df, get_boundary_ranks, seed)
    return split_index + 1


def mark_held_out(df: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add ``is_test``, which is true if the row's ``txn_id`` appears in ``held_out``."""
    test_ids = held_out.select("txn_id").distinct().withColumn("is_test", F.lit(True))
    return df.join(test_ids, "txn_id", "left").fillna({"is_test": False})


def split_profile(df: DataFrame, test_fraction: Fraction = TEST_FRACTION) -> DataFrame:
    """Return row counts and fraud rates for the full, train, test and oversampled train sets.

    All values are derived from the two class sizes; no data is actually split or oversampled.
    """
    sizes = class_sizes(df)
    train_sizes = allocate_train_sizes(sizes, test_fraction)
    n_majority = max(train_sizes.values())
    n_minority = min(train_sizes.values())
    stages = [
        ("all", sizes[FRAUD], sizes[LEGITIMATE], 0),
        ("train", train_sizes[FRAUD], train_sizes[LEGITIMATE], 0),
        (
            "test",
            sizes[FRAUD] - train_sizes[FRAUD],
            sizes[LEGITIMATE] - train_sizes[LEGITIMATE],
            0,
        ),
        ("train_balanced", n_majority, n_majority, n_majority - n_minority),
    ]
    schema = "stage string, n_fraud bigint, n_legitimate bigint, n_synthetic bigint"
    return create_small_dataframe(df.sparkSession, stages, schema).select(
        "stage",
        F.expr("n_fraud + n_legitimate AS n_rows"),
        "n_fraud",
        "n_legitimate",
        "n_synthetic",
        fraud_rate_pct("n_fraud", "n_fraud + n_legitimate"),
    )


class _BucketPosition(NamedTuple):
    """Position of a hash: its class, bucket (``slot``), rank within the bucket and bucket size."""

    label: int
    slot: int
    rank: int
    size: int


class _HashHistogram:
    """Per-class counts of row hashes, bucketed by their leading ``bits`` bits."""

    def __init__(self, hashes_df: DataFrame, bits: int):
        self.bits = bits
        self.slotted = hashes_df.withColumn("slot", F.shiftright("ticket", 64 - bits))
        bucket_counts = (
            self.slotted.groupBy("slot").agg(*class_counts()).toArrow().sort_by("slot")
        )
        self.slots = bucket_counts["slot"].to_numpy()
        self.counts = {
            LEGITIMATE: bucket_counts["n_legitimate"].to_numpy(),
            FRAUD: bucket_counts["n_fraud"].to_numpy(),
        }

    def locate(
        self, label: int, rank: int, bucket_mask: np.ndarray | bool = True
    ) -> _BucketPosition:
        """Locate the hash with this rank among the buckets in ``bucket_mask`` (all by default)."""
        counts = self.counts[label] * bucket_mask
        end_ranks = counts.cumsum()
        i = np.searchsorted(end_ranks, rank, side="right")
        return _BucketPosition(
            label, int(self.slots[i]), int(rank - end_ranks[i] + counts[i]), counts[i]
        )

    def tickets_at(self, positions: Sequence[_BucketPosition]) -> list[int]:
        """Return the hash at each position, sorting only those buckets after splitting large ones."""
        if not positions:
            return []
        _, buckets, ranks, sizes = zip(*positions, strict=True)
        candidates = self.slotted.filter(F.col("slot").isin(*buckets))
        if max(sizes) > MAX_SORTED_TICKETS and self.bits + SLOT_BITS < 64:
            refined = _HashHistogram(candidates, self.bits + SLOT_BITS)
            parent_buckets = refined.slots >> SLOT_BITS
            return refined.tickets_at(
                [
                    refined.locate(label, rank, parent_buckets == bucket)
                    for label, bucket, rank, _ in positions
                ]
            )
        rank = (
            F.row_number().over(Window.partitionBy(LABEL, "slot").orderBy("ticket")) - 1
        )
        ranked = candidates.withColumn("rank", rank).filter(F.col("rank").isin(*ranks))
        hash_by_position = {
            (row[LABEL], row.slot, row.rank): row.ticket for row in ranked.collect()
        }
        return [hash_by_position[pos.label, pos.slot, pos.rank] for pos in positions]


def _assign_stratified_splits(
    df: DataFrame,
    get_boundary_ranks: Callable[[ClassSizes], Mapping[int, Sequence[int]]],
    seed: int,
) -> tuple[Column, ClassSizes]:
    """Return a column with each row's 0-based split index, and the class sizes.

    ``get_boundary_ranks`` returns, per class, the 0-based hash ranks at which the second and later
    splits start. Hashes never collide because xxHash64 is one-to-one on 64-bit integers.
    """
    hash_sql = f"xxhash64({seed}L, bigint(txn_id))"
    histogram = _HashHistogram(df.selectExpr(LABEL, f"{hash_sql} AS ticket"), SLOT_BITS)
    sizes = {label: int(histogram.counts[label].sum()) for label in CLASSES}
    positions = [
        histogram.locate(label, rank)
        for label, ranks in get_boundary_ranks(sizes).items()
        for rank in ranks
        if rank < sizes[label]
    ]
    boundaries = zip(positions, histogram.tickets_at(positions), strict=True)
    indicators = [
        f"int({LABEL} = {pos.label} AND {hash_sql} >= {boundary}L)"
        for pos, boundary in boundaries
    ]
    return F.expr(" + ".join(indicators) or "0"), sizes
