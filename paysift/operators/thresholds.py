"""Decision thresholds on the grid 0.10, 0.11, ... 0.89; scores at or above a threshold are flagged.

Scores are first aggregated into a histogram of at most 81 bins per group. The 80 thresholds are
evaluated against that histogram, so a sweep needs only one scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.decisions import (
    DEFAULT_THRESHOLD,
    METRICS,
    confusion_counts,
    default_flag,
    response_columns,
    rounded_metrics,
)
from paysift.functions.numeric import all_finite, round_aggregate
from paysift.functions.payments import DAY_SECONDS, class_counts, elapsed_periods
from paysift.operators.joins import lookup_join
from paysift.operators.metrics import BY_MODEL, CONFUSION_CELLS
from paysift.operators.ranking import sum_before
from paysift.schema import LABEL

# Inclusive bounds of the threshold grid, in percent.
MIN_THRESHOLD_PERCENT = 10
MAX_THRESHOLD_PERCENT = 89

DEFAULT_COSTS = {"review_cost": 5.0, "chargeback_fee": 0.0}
"""Costs in euros per alert and per missed fraud, used if a merchant's are missing or invalid."""


def threshold_bin() -> Column:
    """Return ``bin``: the highest grid threshold, in percent, that flags the probability, else 9.

    ``floor(100 * p)`` would be one too low at 0.29, 0.57 and 0.58, so this rounds to the nearest
    percent and then compares it with the probability.
    """
    nearest_percent = "rint(probability * 100)"
    floor_percent = (
        f"int({nearest_percent}) - int(probability < {nearest_percent} / 100)"
    )
    return F.expr(
        f"greatest({MIN_THRESHOLD_PERCENT - 1}, least({MAX_THRESHOLD_PERCENT}, {floor_percent})) AS bin"
    )


def score_histogram(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return class counts per group and :func:`threshold_bin`. Supports streaming DataFrames."""
    return scores.groupBy(*keys, threshold_bin()).agg(*class_counts())


def sweep_thresholds(histogram: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per threshold from a score histogram."""
    counts = _aggregate_by_threshold(
        histogram,
        keys,
        tp="if(flagged, n_fraud, 0)",
        fp="if(flagged, n_legitimate, 0)",
        fn="if(flagged, 0, n_fraud)",
        tn="if(flagged, 0, n_legitimate)",
    )
    return counts.withColumns(rounded_metrics())


def select_best_f1(curve: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return each group's row with the highest rounded F1, breaking ties by lowest threshold."""
    best = _first_per_group(curve, keys, F.desc("f1"), F.asc("threshold"))
    return best.withColumnRenamed("threshold", "best_threshold")


def best_thresholds(scores: DataFrame) -> DataFrame:
    """Return each model's best threshold and its metrics, plus the F1 of the default rule."""
    model_window = Window.partitionBy("model_name")
    histogram = (
        scores.groupBy("model_name", threshold_bin())
        .agg(*class_counts(), *confusion_counts(default_flag()))
        .withColumns({cell: F.sum(cell).over(model_window) for cell in CONFUSION_CELLS})
        .withColumn("default_f1", rounded_metrics()["f1"])
    )
    best = select_best_f1(sweep_thresholds(histogram, ["model_name", "default_f1"]))
    return best.select("model_name", "best_threshold", *METRICS, "default_f1")


def apply_best_thresholds(scores: DataFrame) -> DataFrame:
    """Convert each score to a response using its model's best threshold."""
    best = select_best_f1(sweep_thresholds(score_histogram(scores))).select(
        "model_name", "best_threshold"
    )
    return lookup_join(scores, best, "model_name", "inner").select(
        "model_name", "txn_id", *response_columns(F.col("best_threshold"))
    )


def sum_amounts_by_threshold(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum caught fraud, missed fraud and blocked legitimate euro amounts per model and threshold."""
    amount_exprs = {
        "caught_amount": f"if(flagged AND {LABEL} = 1, amount, 0d)",
        "missed_amount": f"if(NOT flagged AND {LABEL} = 1, amount, 0d)",
        "blocked_amount": f"if(flagged AND {LABEL} = 0, amount, 0d)",
    }
    totals = _aggregate_by_threshold(
        _amount_histogram(scores, payments), BY_MODEL, **amount_exprs
    )
    return totals.withColumns({name: round_aggregate(name, 2) for name in amount_exprs})


def find_min_cost_thresholds(
    scores: DataFrame, payments: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return each model's minimum-cost threshold and its saving, breaking ties by lowest threshold.

    Each alert costs the merchant's ``review_cost``, and each missed fraud costs its amount plus the
    merchant's ``chargeback_fee``. The saving is relative to a baseline that misses every fraud.
    """
    costs_with_defaults = {
        name: F.when(all_finite(name) & (F.col(name) >= 0), F.col(name)).otherwise(
            default
        )
        for name, default in DEFAULT_COSTS.items()
    }
    payments = payments.select("txn_id", "merchant_id", "amount")
    payment_costs = lookup_join(
        payments, costs, "merchant_id", row_bytes=64
    ).withColumns(costs_with_defaults)
    totals = _aggregate_by_threshold(
        _amount_histogram(scores, payment_costs, *DEFAULT_COSTS),
        BY_MODEL,
        n_alerts="if(flagged, n, 0)",
        reviews="if(flagged, review_cost, 0d)",
        missed=f"if(NOT flagged AND {LABEL} = 1, amount, 0d)",
        fees=f"if(NOT flagged AND {LABEL} = 1, chargeback_fee, 0d)",
        at_stake=f"if({LABEL} = 1, amount + chargeback_fee, 0d)",
    )
    total_cost = F.expr("reviews + missed + fees")
    curve = totals.select(
        "model_name",
        "threshold",
        "n_alerts",
        round_aggregate("missed", 2).alias("missed_amount"),
        round_aggregate(total_cost, 2).alias("total_cost"),
        round_aggregate(F.col("at_stake") - total_cost, 2).alias("saving"),
    )
    return _first_per_group(curve, BY_MODEL, F.asc("total_cost"), F.asc("threshold"))


def backtest(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Evaluate each model per day using the threshold with the best F1 over all previous days.

    A model's first day has no history and falls back to 0.5.
    """
    txn_days = payments.filter(all_finite("time_s")).select(
        "txn_id", elapsed_periods(DAY_SECONDS).alias("day")
    )
    keys = ["model_name", "day"]
    daily_metrics = sweep_thresholds(
        score_histogram(scores.join(txn_days, "txn_id"), keys), keys
    )
    history = daily_metrics.select(
        *keys,
        "threshold",
        F.struct(*CONFUSION_CELLS, "f1").alias("today"),
        *[
            sum_before(cell, ["model_name", "threshold"], "day").alias(cell)
            for cell in CONFUSION_CELLS
        ],
    )
    is_fallback = F.expr(f"tp + fp + fn + tn = 0 AND threshold = {DEFAULT_THRESHOLD}d")
    selected = _first_per_group(
        history,
        keys,
        is_fallback.desc(),
        rounded_metrics()["f1"].desc(),
        F.asc("threshold"),
    )
    return selected.select(*keys, "threshold", "today.*")


def _amount_histogram(
    scores: DataFrame, payments: DataFrame, *cost_cols: str
) -> DataFrame:
    """Aggregate payments with finite, non-negative amounts per model, class and bin."""
    valid_payments = payments.filter(all_finite("amount") & (F.col("amount") >= 0))
    return (
        scores.join(valid_payments.select("txn_id", "amount", *cost_cols), "txn_id")
        .groupBy("model_name", LABEL, threshold_bin())
        .agg(
            F.count("*").alias("n"),
            *[F.sum(name).alias(name) for name in ("amount", *cost_cols)],
        )
    )


def _aggregate_by_threshold(
    histogram: DataFrame, keys: Sequence[str], **exprs: str
) -> DataFrame:
    """Sum SQL expressions over the histogram bins per threshold; they may reference ``flagged``."""
    grid = f"sequence({MIN_THRESHOLD_PERCENT}, {MAX_THRESHOLD_PERCENT})"
    return (
        histogram.selectExpr("*", f"explode({grid}) AS percent")
        .selectExpr("*", "percent / 100d AS threshold", "bin >= percent AS flagged")
        .groupBy(*keys, "threshold")
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()])
    )


def _first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
