"""Resolve ground-truth labels from outcome reports that may be late, duplicated or superseded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.payments import is_labelled
from paysift.schema import LABEL


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return the latest labelled report for each request, breaking ties by highest report ID.

    ``first_reported_at`` is the time of the earliest labelled report, and ``disputed`` is true if
    the request has conflicting labels.
    """
    labelled = reports.filter(is_labelled())
    return combine_outcomes(
        labelled.selectExpr(
            "*", "reported_at AS first_reported_at", "false AS disputed"
        )
    )


def combine_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge outcomes from multiple batches of reports into one row per request.

    The result is unaffected by row order or duplicate rows.
    """
    return (
        outcomes.groupBy("request_id")
        .agg(
            F.expr(f"max(struct(reported_at, report_id, {LABEL})) AS latest"),
            F.expr("min(first_reported_at) AS first_reported_at"),
            F.expr(f"bool_or(disputed) OR min({LABEL}) < max({LABEL}) AS disputed"),
        )
        .select(
            "request_id",
            "latest.report_id",
            "latest.reported_at",
            f"latest.{LABEL}",
            "first_reported_at",
            "disputed",
        )
    )


def outcome_delays(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count outcomes by class and reporting delay, with the cumulative fraction within each class.

    The delay is the number of whole days from a request to its final report. Negative delays are
    clamped to 0.
    """
    request_times = requests.select("request_id", "received_at").dropDuplicates(
        ["request_id"]
    )
    delay = F.expr(
        "greatest(0L, timestampdiff(DAY, received_at, reported_at)) AS delay_days"
    )
    grouped = request_times.join(outcomes, "request_id").groupBy(LABEL, delay)
    class_window = Window.partitionBy(LABEL)
    cumulative_count = F.sum("n_outcomes").over(class_window.orderBy("delay_days"))
    return grouped.agg(F.count("*").alias("n_outcomes")).withColumn(
        "share_known", cumulative_count / F.sum("n_outcomes").over(class_window)
    )
