"""Responses to scoring requests and monitoring reports on request traffic.

Reports accept parsed requests that may contain duplicates. They select the few columns they need
before deduplicating, so raw request bodies are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.decisions import (
    confusion_counts,
    response_columns,
    risk_level,
    rounded_metrics,
)
from paysift.models.bundle import Bundle
from paysift.operators.prediction import predictions
from paysift.schema import LABEL

QUEUE_LENGTH = 50


def with_responses(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the bundle's four response columns, null for invalid requests. Supports streaming."""
    is_valid = F.col("is_valid")
    scored = requests.withColumn("probability", F.when(is_valid, bundle.probability()))
    return scored.select(
        "*", *response_columns(F.when(is_valid, bundle.threshold))
    ).drop("probability")


def daily_performance(
    valid: DataFrame, outcomes: DataFrame, bundle: Bundle
) -> DataFrame:
    """Evaluate the bundle's fraud flags against known outcomes, grouped by date received."""
    flags = with_responses(valid, bundle).selectExpr(
        "request_id", "date(received_at) AS received_on", "is_fraud"
    )
    return (
        flags.dropDuplicates(["request_id"])
        .join(outcomes.select("request_id", LABEL), "request_id", "left")
        .groupBy("received_on")
        .agg(
            F.count("*").alias("n_scored"),
            F.expr(f"count_if({LABEL} IS NULL) AS n_pending"),
            *confusion_counts(F.col("is_fraud")),
        )
        .withColumns(rounded_metrics())
    )


def shadow_comparison(
    valid: DataFrame, live: Bundle, shadows: Sequence[Bundle]
) -> DataFrame:
    """Compare each shadow bundle's risk levels and fraud flags with those of the live bundle."""
    live_scored = with_responses(valid, live).withColumnsRenamed(
        {"is_fraud": "live_flag", "risk_level": "live_level"}
    )
    decisions = predictions(
        live_scored, shadows, ["request_id", "live_flag", "live_level"]
    ).select(
        "request_id",
        F.col("bundle_name").alias("shadow_bundle"),
        "live_level",
        risk_level().alias("shadow_level"),
        "live_flag",
        F.expr("probability >= threshold AS shadow_flag"),
    )
    return (
        decisions.distinct()
        .groupBy("shadow_bundle", "live_level", "shadow_level")
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(live_flag AND shadow_flag) AS both_flag"),
            F.expr("count_if(live_flag AND NOT shadow_flag) AS only_live_flags"),
            F.expr("count_if(NOT live_flag AND shadow_flag) AS only_shadow_flags"),
        )
    )


def review_queue(
    valid: DataFrame, bundle: Bundle, top_n: int = QUEUE_LENGTH
) -> DataFrame:
    """Return each day's top requests by reported fraud probability, breaking ties by lowest ID.

    Spark keeps only ``top_n`` rows per task and day before shuffling by day.
    """
    columns = ["request_id", "amount", "fraud_probability", "is_fraud", "risk_level"]
    window = Window.partitionBy("received_on").orderBy(
        F.desc("fraud_probability"), "request_id"
    )
    return (
        with_responses(valid, bundle)
        .selectExpr("date(received_at) AS received_on", *columns)
        .distinct()
        .select("received_on", F.row_number().over(window).alias("position"), *columns)
        .filter(F.col("position") <= top_n)
    )


def reject_report(requests: DataFrame) -> DataFrame:
    """Count rejections per merchant, field and reason, with merchant totals and last-seen times."""
    deduplicated = requests.select(
        "request_id", "merchant_id", "received_at", "errors"
    ).distinct()
    # Append a null error to every request so merchant totals are computed in the same pass.
    return (
        deduplicated.selectExpr(
            "*", "explode(array_append(errors, string(NULL))) AS error"
        )
        .groupBy("merchant_id", "error")
        .agg(
            F.count("*").alias("n_requests"),
            F.max("received_at").alias("last_received_at"),
        )
        .selectExpr(
            "*", "max(n_requests) OVER (PARTITION BY merchant_id) AS merchant_requests"
        )
        .filter("error IS NOT NULL")
        .selectExpr(
            "merchant_id",
            "split_part(error, ':', 1) AS field",
            "split_part(error, ':', 2) AS reason",
            "n_requests",
            "merchant_requests",
            "last_received_at",
        )
    )
