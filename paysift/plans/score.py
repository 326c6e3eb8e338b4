"""Batch-score requests and update stored decisions when the model changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.models.bundle import Bundle
from paysift.operators.monitoring import with_responses
from paysift.runtime import cached
from paysift.schema import double_columns_ddl
from paysift.sources.requests import (
    REQUEST_COLUMNS,
    parse_requests,
    format_rejection_reasons,
    valid_requests,
)
from paysift.sources.sinks import MergedTable, QuarantinedTable

RESPONSE_FIELDS = ("is_fraud", "fraud_probability", "threshold_used", "risk_level")
RESPONSE_SCHEMA = (
    "request_id bigint, is_fraud boolean, fraud_probability double, threshold_used double,"
    " risk_level string"
)
REJECT_SCHEMA = "request_id bigint, body string, reasons string"

RESCORE_LOOKBACK_DAYS = 7

_DECISION_COLUMNS = ("bundle_name", *RESPONSE_FIELDS)


def validate_requests(requests: DataFrame, output: str) -> QuarantinedTable:
    """Write typed, deduplicated rows to ``requests``; quarantine rejects with body and reasons."""
    accepted_schema = f"request_id bigint, {double_columns_ddl(REQUEST_COLUMNS)}"
    table = QuarantinedTable(
        requests.sparkSession, f"{output}/requests", accepted_schema, REJECT_SCHEMA
    )
    table.replace(
        parse_requests(requests).select("*", format_rejection_reasons()),
        "is_valid",
        drop_copies=True,
    )
    return table


def responses_table(spark: SparkSession, output: str) -> QuarantinedTable:
    """Return the table that :func:`score_requests` writes under ``output``."""
    return QuarantinedTable(
        spark, f"{output}/responses", RESPONSE_SCHEMA, REJECT_SCHEMA
    )


def score_requests(
    requests: DataFrame, bundle: Bundle, output: str
) -> QuarantinedTable:
    """Write one response per valid request and quarantine rejects with their body and reasons.

    Parsing and scoring run in one map stage; deduplication shuffles only the narrow response rows.
    """
    table = responses_table(requests.sparkSession, output)
    scored = with_responses(parse_requests(requests), bundle).select(
        "*", format_rejection_reasons()
    )
    table.replace(scored, "is_valid", drop_copies=True)
    return table


def decisions_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of each request's current decision, partitioned by arrival date."""
    schema = (
        "request_id bigint, bundle_name string, is_fraud boolean, fraud_probability double,"
        " threshold_used double, risk_level string, last_action string, flag_changed boolean,"
        " merge_id string, received_on date"
    )
    return MergedTable(spark, f"{output}/decisions", schema, partition="received_on")


def store_decisions(requests: DataFrame, bundle: Bundle, table: MergedTable) -> None:
    """Initialize the decisions table by scoring the valid requests with ``bundle``."""
    initial_decisions = _build_decisions(requests, bundle).selectExpr(
        "*",
        "'kept' AS last_action",
        "false AS flag_changed",
        "string(NULL) AS merge_id",
    )
    table.replace(initial_decisions)


def rescore(
    requests: DataFrame,
    bundle: Bundle,
    table: MergedTable,
    through: int,
    lookback_days: int = RESCORE_LOOKBACK_DAYS,
) -> None:
    """Rescore the requests in the lookback window and upsert the decisions by request.

    ``through`` is the inclusive end as an epoch day, e.g. from :func:`get_latest_arrival_day`.
    Each row records the ID of the merge that wrote it, so repeating a merge is idempotent.
    """
    merge_id = F.lit(f"{bundle.name} at {bundle.threshold} through {through}")

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        joined = existing.alias("old").join(
            updates.alias("new"), ["request_id", "received_on"], "full"
        )
        should_upsert = F.col("new.is_fraud").isNotNull() & ~F.col(
            "old.merge_id"
        ).eqNullSafe(merge_id)
        new_values = {
            **{field: F.col(f"new.{field}") for field in _DECISION_COLUMNS},
            "last_action": F.expr("if(old.is_fraud IS NULL, 'inserted', 'updated')"),
            "flag_changed": F.expr("(old.is_fraud <> new.is_fraud) IS TRUE"),
            "merge_id": merge_id,
        }
        merged_columns = [
            F.when(should_upsert, value).otherwise(F.col(f"old.{name}")).alias(name)
            for name, value in new_values.items()
        ]
        return joined.select("request_id", "received_on", *merged_columns)

    recent = requests.filter(
        received_before(through + 1) & ~received_before(through + 1 - lookback_days)
    )
    with cached(_build_decisions(recent, bundle)) as updates:
        table.merge(updates, upsert)


def get_latest_arrival_day(requests: DataFrame) -> int:
    """Return the arrival day of the latest request, valid or not, or 0 if there is none.

    Uses days since the Unix epoch, because Spark supports a wider date range than Python.
    """
    return requests.selectExpr("unix_date(date(max(received_at)))").first()[0] or 0


def received_before(day: int) -> Column:
    """Build a filter for requests received before an epoch day; supports predicate pushdown."""
    return F.expr(f"received_at < CAST(date_from_unix_date({day}) AS timestamp_ntz)")


def _build_decisions(requests: DataFrame, bundle: Bundle) -> DataFrame:
    scored = with_responses(valid_requests(requests), bundle)
    decisions = scored.withColumn("bundle_name", F.lit(bundle.name))
    return decisions.selectExpr(
        "request_id", *_DECISION_COLUMNS, "date(received_at) AS received_on"
    ).distinct()
