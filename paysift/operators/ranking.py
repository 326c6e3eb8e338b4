"""Distributed running totals that avoid sorting a large group in a single task.

A window over ``partitionBy(model)`` sends all of a model's rows to one core. Instead, the sort
column is split into ranges of similar size. Each range is summed independently, then offset by the
totals of the preceding ranges. Inputs that fit in a single range use a plain window.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.runtime import materialize
from paysift.schema import SEED

RANGE_COLUMN = "range_no"
ROWS_PER_RANGE = 50_000
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16


def assign_range_buckets(df: DataFrame, column: str) -> DataFrame:
    """Materialize ``df`` and add ``range_no``, which is non-decreasing in the finite ``column``.

    Equal values share a range, so callers first reduce each group to one row per distinct value.
    """
    df = materialize(df)
    return _assign_sampled_ranges(df, column, df.count())


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    at_most: float = math.inf,
) -> DataFrame:
    """Add ``<column>_before`` (exclusive prefix sum) and ``<column>_total`` per group of ``keys``.

    ``order_by`` must be a finite numeric column that is unique within a group. ``at_most`` is an
    upper bound on the row count; a small enough bound avoids counting the rows.
    """
    if at_most > ROWS_PER_RANGE:
        df = materialize(df)
        at_most = df.count()
    if at_most <= ROWS_PER_RANGE:
        return _window_totals(df, keys, order_by, columns)
    return _range_partitioned_totals(
        _assign_sampled_ranges(df, order_by, at_most), keys, order_by, columns
    )


def block_offsets(
    df: DataFrame, unique_key: str, size_col: str, at_most: float = math.inf
) -> DataFrame:
    """Assign each row a block of ``size_col`` indices starting at ``<size_col>_before``.

    Blocks are contiguous, non-overlapping and ordered by key, regardless of the row count.
    """
    if at_most <= ROWS_PER_RANGE:
        totals = _window_totals(df, [], unique_key, [size_col])
    else:
        bucketed_df = df.repartitionByRange(unique_key).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
        totals = _range_partitioned_totals(
            materialize(bucketed_df), [], unique_key, [size_col]
        )
    return totals.drop(f"{size_col}_total")


def sum_before(column: str, partition_by: Sequence[str], order_by: str) -> Column:
    """Return the exclusive prefix sum within a bounded window partition; 0 for the first row."""
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _assign_sampled_ranges(df: DataFrame, column: str, n_rows: int) -> DataFrame:
    """Assign ranges using edges from a bounded sample, which affects task balance but not results."""
    n_ranges = min(math.ceil(n_rows / ROWS_PER_RANGE), MAX_RANGES)
    if n_ranges <= 1:
        return df.withColumn(RANGE_COLUMN, F.lit(0))
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows)
    sample = df.select(column).sample(fraction, SEED).toArrow()[column].to_numpy()
    # Adding 0.0 normalizes -0.0 to 0.0; the binary search would treat them as distinct.
    edges = (
        np.unique([0.0, *np.sort(sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]]) + 0.0
    )
    splits = [-math.inf, *edges.tolist(), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=RANGE_COLUMN
    ).transform(df)
    return bucketed_df.withColumn(RANGE_COLUMN, F.col(RANGE_COLUMN).cast("int"))


def _window_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return df.select(
        "*",
        *[
            sum_before(column, keys, order_by).alias(f"{column}_before")
            for column in columns
        ],
        *[
            F.sum(column).over(group_window).alias(f"{column}_total")
            for column in columns
        ],
    )


def _range_partitioned_totals(
    bucketed_df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    range_keys = [*keys, RANGE_COLUMN]
    range_totals = bucketed_df.groupBy(*range_keys).agg(
        *[F.sum(column).alias(column) for column in columns]
    )
    offsets = _window_totals(range_totals, keys, RANGE_COLUMN, columns).selectExpr(
        *[f"{name} AS offset_{name}" for name in range_keys],
        *[f"{column}_before AS {column}_offset" for column in columns],
        *[f"{column}_total" for column in columns],
    )
    local_sums = bucketed_df.withColumns(
        {
            f"{column}_local": sum_before(column, range_keys, order_by)
            for column in columns
        }
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> offset_{name}" for name in range_keys)
    )
    return local_sums.join(offsets, join_condition).selectExpr(
        *[name for name in bucketed_df.columns if name != RANGE_COLUMN],
        *[f"{column}_offset + {column}_local AS {column}_before" for column in columns],
        *[f"{column}_total" for column in columns],
    )
