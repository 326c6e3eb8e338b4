"""Exact and approximate quantiles of a finite ``value`` column, per group.

Spark's built-in exact ``percentile`` collects all distinct values of a group in one buffer. The
exact operators here keep them distributed across the cluster.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numeric import double_sql
from paysift.operators.ranking import running_totals
from paysift.runtime import broadcast_if_small

RANK_ERROR = 0.001
"""Maximum rank error of an approximate quantile, as a fraction of the row count."""

# Monotonically non-decreasing bucketing function. The fourth root maps values of typical magnitude
# to a few thousand buckets and, unlike a logarithm, sqrt is correctly rounded.
_BUCKET_EXPR = "int(signum(value) * least(sqrt(sqrt(abs(value))), 128d) * 1024)"


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct value, with its count ``n``."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("n"))


def add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], at_most: float = math.inf
) -> DataFrame:
    """Add per-group ``n_before`` (count of lower values) and ``n_total`` to :func:`value_counts`."""
    return running_totals(counts, keys, "value", ["n"], at_most)


def interpolated_quantile(fraction: float) -> Column:
    """Return an aggregate that interpolates the value at position ``(n - 1) * fraction``.

    Expects the output of :func:`add_cumulative_counts`.
    """
    position = f"(n_total - 1) * {double_sql(fraction)}"
    lower = f"max(if(n_before <= floor({position}), value, NULL))"
    upper = f"max(if(n_before <= ceil({position}), value, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def exact_quantiles(
    cumulative_counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and each named quantile per group from :func:`add_cumulative_counts`."""
    quantiles = [interpolated_quantile(q).alias(name) for name, q in fractions.items()]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_values"), *quantiles
    )


def equal_frequency_bin_edges(df: DataFrame, key: str, bins: int) -> DataFrame:
    """Return the :func:`add_cumulative_counts` rows at ranks ``ceil(k * n / bins)``, 0 < k < bins.

    Intended for high-cardinality columns that are too expensive to rank in full. The first scan
    counts values in coarse buckets, and the second ranks only the buckets containing a target rank.
    """
    contains_edge = f"{bins} * n_before div n_total < least({bins - 1}, {bins} * (n_before + n) div n_total)"
    bucket_counts = value_counts(df.selectExpr(key, f"{_BUCKET_EXPR} AS value"), [key])
    edge_buckets = (
        add_cumulative_counts(bucket_counts, [key])
        .filter(contains_edge)
        .selectExpr(
            key, "value AS slot", "n_before AS slot_start", "n_total AS group_size"
        )
    )
    candidates = df.withColumn("slot", F.expr(_BUCKET_EXPR)).join(
        broadcast_if_small(edge_buckets), [key, "slot"]
    )
    return (
        add_cumulative_counts(
            value_counts(candidates, edge_buckets.columns), [key, "slot"]
        )
        .selectExpr(
            key,
            "value",
            "n",
            "slot_start + n_before AS n_before",
            "group_size AS n_total",
        )
        .filter(contains_edge)
    )


def quantile_sketch(
    fractions: Sequence[float], rank_error: float = RANK_ERROR
) -> Column:
    """Return an aggregate that yields an array of quantiles, each accurate to ``rank_error``.

    The sketch uses twice the requested accuracy to allow for its rounding of ranks.
    """
    fractions_sql = ", ".join(map(double_sql, fractions))
    return F.expr(
        f"percentile_approx(value, array({fractions_sql}), {round(2 / rank_error)})"
    )


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Approximate :func:`exact_quantiles` from raw values in one pass, shuffling only sketches."""
    sketch = quantile_sketch(list(fractions.values())).alias("estimates")
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_values"), sketch)
        .selectExpr(
            *keys,
            "n_values",
            *[f"estimates[{i}] AS {name}" for i, name in enumerate(fractions)],
        )
    )
