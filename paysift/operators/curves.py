"""ROC and precision-recall curves over all score thresholds, and their summary metrics."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.payments import class_counts
from paysift.operators.joins import lookup_join
from paysift.operators.metrics import BY_MODEL
from paysift.operators.quantiles import quantile_sketch
from paysift.operators.ranking import running_totals, sum_before
from paysift.schema import FRAUD, LABEL

FALSE_POSITIVE_BUDGETS = (1, 5, 10, 50)
"""False positives per 1,000 legitimate payments that an operations team might tolerate."""

SEARCH_STEPS = 10
"""Binary search depth for bounded AUC; bin edges are 2**10 - 1 fraud score quantiles per model."""


def cumulative_class_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count each class per group and distinct value, with running ``_before`` and ``_total``."""
    counts_df = df.groupBy(*keys, value_col).agg(*class_counts())
    return running_totals(counts_df, keys, value_col, ["n_fraud", "n_legitimate"])


def score_curves(scores_df: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _counts_by_threshold(scores_df, keys).selectExpr(
        *keys,
        "cutoff",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, n_fraud_total) AS recall",
        "try_divide(fp, n_legitimate_total) AS false_positive_rate",
    )


def average_precision(
    scores_df: DataFrame, keys: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute average precision, the maximum F1 and the lowest threshold that achieves that F1."""
    precision = "(tp / (tp + fp))"
    f1 = "2 * tp / (tp + fp + n_fraud_total)"
    return (
        _counts_by_threshold(scores_df, keys)
        # Only thresholds that add a true positive matter; the lowest retains fraud-free groups.
        .filter("n_fraud > 0 OR fp = n_legitimate_total")
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_fraud) AS n_fraud"),
            F.expr(
                f"try_divide(sum(n_fraud * {precision}), sum(n_fraud)) AS average_precision"
            ),
            F.expr(
                f"min(struct(-({f1}) AS loss, cutoff)) FILTER (WHERE n_fraud > 0) AS best"
            ),
        )
        .selectExpr(
            "* EXCEPT (best)", "-best.loss AS max_f1", "best.cutoff AS max_f1_cutoff"
        )
    )


def operating_points(
    scores_df: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    budgets_per_mille: Sequence[int] = FALSE_POSITIVE_BUDGETS,
) -> DataFrame:
    """Find the lowest threshold within each false positive budget, with its counts and recall."""
    budget_filter = "FILTER (WHERE 1000 * fp <= budget_per_mille * n_legitimate_total)"
    return (
        _counts_by_threshold(scores_df, keys)
        .withColumn("budget_per_mille", F.explode(F.lit(list(budgets_per_mille))))
        .groupBy(*keys, "budget_per_mille")
        .agg(
            F.expr(f"min(cutoff) {budget_filter} AS cutoff"),
            F.expr(f"coalesce(max(tp) {budget_filter}, 0) AS tp"),
            F.expr(f"coalesce(max(fp) {budget_filter}, 0) AS fp"),
            F.expr("max(n_fraud_total) AS n_fraud"),
        )
        .selectExpr("* EXCEPT (n_fraud)", "try_divide(tp, n_fraud) AS recall")
    )


def auc_intervals(
    scores_df: DataFrame, keys: Sequence[str] = BY_MODEL, confidence: float = 0.95
) -> DataFrame:
    """Compute the exact AUC with its standard error and confidence interval (DeLong et al., 1988).

    A row's placement value is the fraction of the other class it is correctly ranked against. The
    AUC variance sums the variances of each class's mean placement, and requires two rows per class.
    """
    placements_df = cumulative_class_counts(scores_df, keys, "probability").selectExpr(
        "*",
        "try_divide(n_legitimate_before + n_legitimate / 2, n_legitimate_total) AS fraud",
        "1 - try_divide(n_fraud_before + n_fraud / 2, n_fraud_total) AS legitimate",
    )

    def variance_of_mean(label: str) -> str:
        mean = f"try_divide(sum(n_{label} * {label}), sum(n_{label}))"
        mean_square = f"try_divide(sum(n_{label} * {label} * {label}), sum(n_{label}))"
        return f"try_divide(abs({mean_square} - pow({mean}, 2)), sum(n_{label}) - 1)"

    variance = f"{variance_of_mean('fraud')} + {variance_of_mean('legitimate')}"
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        placements_df.groupBy(*keys)
        .agg(
            F.expr("try_divide(sum(n_fraud * fraud), sum(n_fraud)) AS roc_auc"),
            F.expr(f"sqrt({variance}) AS error"),
        )
        .selectExpr(
            *keys,
            "roc_auc",
            "error AS std_error",
            f"nvl2(error, greatest(0d, roc_auc - {z_score}d * error), NULL) AS auc_low",
            f"nvl2(error, least(1d, roc_auc + {z_score}d * error), NULL) AS auc_high",
        )
    )


def bounded_auc(scores_df: DataFrame) -> DataFrame:
    """Estimate each model's AUC with guaranteed bounds, in two scans that shuffle only aggregates.

    Scores are binned at and between quantiles of the model's fraud scores. Only pairs in the same
    bin between two quantiles have an unknown order. Each such bin holds about 0.1% of the frauds,
    so the bounds are less than 0.002 apart regardless of the score distribution.
    """
    n_bins = 2**SEARCH_STEPS
    sketch = quantile_sketch(
        [i / n_bins for i in range(1, n_bins)], rank_error=0.25 / n_bins
    )
    edges_df = (
        scores_df.filter(F.col(LABEL) == FRAUD)
        .withColumnRenamed("probability", "value")
        .groupBy("model_name")
        .agg(sketch.alias("edges"))
    )
    joined_df = lookup_join(scores_df, edges_df, "model_name", row_bytes=8 * n_bins)
    # Binary search for the number of bin edges below the score, using one projection per step.
    joined_df = joined_df.withColumn("below", F.lit(0))
    for step in (n_bins >> shift for shift in range(1, SEARCH_STEPS + 1)):
        increment = f"if(edges[below + {step - 1}] < probability, {step}, 0)"
        joined_df = joined_df.withColumn("below", F.expr(f"below + {increment}"))
    binned_df = joined_df.groupBy(
        "model_name",
        F.expr("2 * below + int(get(edges, below) <=> probability) AS bin"),
    ).agg(*class_counts())
    return (
        binned_df.withColumn("lower", sum_before("n_legitimate", BY_MODEL, "bin"))
        .groupBy("model_name")
        .agg(
            F.expr("sum(n_fraud) AS n_fraud"),
            F.expr("sum(n_legitimate) AS n_legitimate"),
            F.expr("sum(n_fraud * (lower + n_legitimate / 2)) AS wins"),
            F.expr("sum(if(bin % 2 = 0, n_fraud * (n_legitimate / 2), 0d)) AS doubt"),
        )
        .selectExpr(
            "model_name",
            "n_fraud",
            "n_legitimate",
            "try_divide(wins, double(n_fraud) * n_legitimate) AS roc_auc",
            "try_divide(wins - doubt, double(n_fraud) * n_legitimate) AS auc_low",
            "try_divide(wins + doubt, double(n_fraud) * n_legitimate) AS auc_high",
        )
    )


def _counts_by_threshold(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the fraud (``tp``) and legitimate (``fp``) rows at or above each distinct score."""
    return cumulative_class_counts(scores_df, keys, "probability").selectExpr(
        *keys,
        "probability AS cutoff",
        "n_fraud_total - n_fraud_before AS tp",
        "n_legitimate_total - n_legitimate_before AS fp",
        "n_fraud",
        "n_fraud_total",
        "n_legitimate_total",
    )
