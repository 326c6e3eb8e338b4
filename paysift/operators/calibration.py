"""Reliability tables and isotonic calibration of model scores against observed fraud rates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.metrics import BY_MODEL, ranged_class_counts
from paysift.operators.ranking import RANGE_COLUMN
from paysift.schema import LABEL

RELIABILITY_BANDS = 10
RANGES_PER_MERGE = 256

_STEPS_SCHEMA = (
    "model_name string, first_range int, last_range int, lowest double, highest double,"
    " rows bigint, frauds bigint"
)


def reliability_table(
    scores_df: DataFrame, n_bins: int = RELIABILITY_BANDS
) -> DataFrame:
    """Compare the mean score with the observed fraud rate per model and non-empty score bin.

    Each bin spans from ``band_start`` up to the start of the next; the last bin includes 1.
    """
    bin_sql = " + ".join(
        f"int(probability >= {i}d / {n_bins})" for i in range(1, n_bins)
    )
    return scores_df.groupBy(
        "model_name", F.expr(f"({bin_sql}) / {n_bins}d AS band_start")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"sum({LABEL}) AS n_fraud"),
        F.expr("avg(probability) AS mean_probability"),
        F.expr(f"avg({LABEL}) AS fraud_rate"),
        F.expr(f"avg(pow(probability - {LABEL}, 2)) AS brier_score"),
    )


def isotonic_calibration(scores_df: DataFrame) -> DataFrame:
    """Return counts and the isotonic regression fraud rate per model and distinct probability.

    The pool adjacent violators algorithm (PAVA) is independent of merge order, so it runs in three
    stages: per score range, per group of 256 adjacent ranges, and per model. Steps have strictly
    increasing rational rates, so ``n`` rows produce at most about ``n ** (2 / 3)`` steps, and in
    practice a few dozen.
    """
    counts_df = ranged_class_counts(scores_df, BY_MODEL, "probability").selectExpr(
        "model_name",
        RANGE_COLUMN,
        "probability",
        "n_fraud + n_legitimate AS n_rows",
        "n_fraud",
    )
    initial_steps_df = counts_df.selectExpr(
        "model_name",
        f"{RANGE_COLUMN} AS first_range",
        f"{RANGE_COLUMN} AS last_range",
        "probability AS lowest",
        "probability AS highest",
        "n_rows AS rows",
        "n_fraud AS frauds",
    )
    steps_df = (
        initial_steps_df.groupBy("model_name", "first_range")
        .applyInArrow(_pool_violators, _STEPS_SCHEMA)
        .groupBy("model_name", F.expr(f"first_range DIV {RANGES_PER_MERGE}"))
        .applyInArrow(_pool_violators, _STEPS_SCHEMA)
        .groupBy("model_name")
        .applyInArrow(_pool_violators, _STEPS_SCHEMA)
        .selectExpr(
            "model_name",
            f"explode(sequence(first_range, last_range)) AS {RANGE_COLUMN}",
            "lowest",
            "highest",
            "frauds / rows AS calibrated",
        )
    )
    return (
        counts_df.join(steps_df, ["model_name", RANGE_COLUMN])
        .filter(F.expr("probability BETWEEN lowest AND highest"))
        .select("model_name", "probability", "n_rows", "n_fraud", "calibrated")
    )


def _pool_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until their fraud rates are strictly increasing.

    The pooled steps are the edges of the lower convex hull of the cumulative counts. A step without
    frauds cannot start a higher rate, so only the few steps with frauds are candidate vertices.
    """
    steps = steps.sort_by("lowest")
    cum_rows, cum_frauds = (
        np.append(0, np.cumsum(steps[name])) for name in ("rows", "frauds")
    )
    candidates = np.union1d([0, steps.num_rows], np.flatnonzero(steps["frauds"]))
    vertices = candidates[
        _lower_hull(cum_rows[candidates].tolist(), cum_frauds[candidates].tolist())
    ]
    first = steps.take(vertices[:-1])
    last = steps.take(vertices[1:] - 1)
    return pa.table(
        {
            **{name: first[name] for name in ("model_name", "first_range", "lowest")},
            **{name: last[name] for name in ("last_range", "highest")},
            "rows": np.diff(cum_rows[vertices]),
            "frauds": np.diff(cum_frauds[vertices]),
        }
    )


def _lower_hull(x: list[int], y: list[int]) -> list[int]:
    """Return lower convex hull indices for points sorted by ``x``, using exact Python integers."""
    hull: list[int] = []
    for i in range(len(x)):
        while len(hull) > 1:
            a, b = hull[-2:]
            if (y[b] - y[a]) * (x[i] - x[b]) < (y[i] - y[b]) * (x[b] - x[a]):
                break
            hull.pop()
        hull.append(i)
    return hull
