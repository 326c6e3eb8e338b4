"""Expressions for fraud decisions, risk levels and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.functions.numeric import ratio_or_zero, round_half_even
from paysift.schema import LABEL

DEFAULT_THRESHOLD = 0.5

# Inclusive lower probability bounds of the MEDIUM and HIGH risk levels.
MEDIUM_RISK_FROM = 0.4
HIGH_RISK_FROM = 0.7

MIN_LIKELIHOOD = 1e-15
"""Keeps the log loss finite when a fully confident prediction is wrong."""

METRICS = ("precision", "recall", "f1")


def is_scored() -> Column:
    """Check that a row can be evaluated: it has a binary label and a probability in [0, 1]."""
    return F.expr(f"{LABEL} IN (0, 1) AND probability >= 0d AND probability <= 1d")


def default_flag(probability_col: str = "probability") -> Column:
    """Flag fraud when the probability is strictly above the default threshold.

    Tuned thresholds, by contrast, are inclusive.
    """
    return F.col(probability_col) > DEFAULT_THRESHOLD


def risk_level(probability_col: str = "probability") -> Column:
    """Return LOW, MEDIUM or HIGH regardless of the decision threshold; null for null input."""
    probability = F.col(probability_col)
    return (
        F.when(probability < MEDIUM_RISK_FROM, "LOW")
        .when(probability < HIGH_RISK_FROM, "MEDIUM")
        .when(probability.isNotNull(), "HIGH")
    )


def response_columns(
    threshold: Column, probability_col: str = "probability"
) -> list[Column]:
    """Return the four columns of a scoring response. Only the reported probability is rounded."""
    return [
        (F.col(probability_col) >= threshold).alias("is_fraud"),
        round_half_even(probability_col).alias("fraud_probability"),
        threshold.alias("threshold_used"),
        risk_level(probability_col).alias("risk_level"),
    ]


def confusion_counts(flagged: Column) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``; fraud is the positive class."""
    fraud = F.expr(f"{LABEL} = 1")
    legitimate = F.expr(f"{LABEL} = 0")
    return [
        F.count_if(flagged & fraud).alias("tp"),
        F.count_if(flagged & legitimate).alias("fp"),
        F.count_if(~flagged & fraud).alias("fn"),
        F.count_if(~flagged & legitimate).alias("tn"),
    ]


def exact_metrics(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> dict[str, Column]:
    """Compute precision, recall and F1 from count columns; each is 0 if its denominator is 0."""
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def rounded_metrics() -> dict[str, Column]:
    """Round precision, recall and F1 to 4 places. Models and thresholds are compared on these."""
    return {name: round_half_even(value) for name, value in exact_metrics().items()}


def log_loss(
    n_fraud: str, n_legitimate: str, probability_col: str = "probability"
) -> Column:
    """Compute the total log loss for the given fraud and legitimate counts at one probability."""
    epsilon = f"{MIN_LIKELIHOOD}d"
    return F.expr(
        f"0d - ({n_fraud}) * ln(greatest({probability_col}, {epsilon}))"
        f" - ({n_legitimate}) * ln(greatest(1 - {probability_col}, {epsilon}))"
    )
