"""Streaming jobs that score requests, aggregate hourly counts and join predictions to outcomes.

Requests may be duplicated or arrive days late. A watermark would drop some of them, and without one
Spark's state would grow unbounded. These jobs are therefore stateless: they compare each batch with
the affected days of their own output tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.functions.payments import is_labelled
from paysift.models.bundle import Bundle
from paysift.operators.monitoring import with_responses
from paysift.plans.score import REJECT_SCHEMA, RESPONSE_FIELDS, RESPONSE_SCHEMA
from paysift.runtime import cached, run_in_parallel
from paysift.sources.requests import (
    parse_requests,
    format_rejection_reasons,
    valid_requests,
)
from paysift.sources.sinks import InsertOnlyTable, MergedTable
from paysift.sources.tables import REPORTS
from paysift.streaming.runner import start_stream

OUTCOME_WINDOW_DAYS = 7

# Maps each hourly count column to its SQL condition.
_COUNT_CONDITIONS = {
    "n_requests": "true",
    "n_rejected": "risk_level IS NULL",
    "n_low": "risk_level = 'LOW'",
    "n_medium": "risk_level = 'MEDIUM'",
    "n_high": "risk_level = 'HIGH'",
    "n_flagged": "is_fraud",
}


@dataclass(frozen=True)
class ScoringStream:
    """Writes one response per request; invalid ones go to a reject table with body and reasons."""

    spark: SparkSession
    output: str
    interval: str | None = None

    @property
    def responses(self) -> InsertOnlyTable:
        """The table of scoring responses."""
        return _request_table(self.spark, f"{self.output}/responses", RESPONSE_SCHEMA)

    @property
    def rejects(self) -> InsertOnlyTable:
        """The table of invalid requests."""
        return _request_table(self.spark, f"{self.output}/rejects", REJECT_SCHEMA)

    def start(self, requests: DataFrame, bundle: Bundle) -> StreamingQuery:
        """Start or resume scoring with a preloaded model bundle."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            sinks = {"is_valid": self.responses, "NOT is_valid": self.rejects}
            run_in_parallel(
                self.spark,
                lambda condition: sinks[condition].insert(batch_df.filter(condition)),
                sinks,
            )

        responses = with_responses(parse_requests(requests), bundle).select(
            "request_id",
            "received_at",
            "is_valid",
            *RESPONSE_FIELDS,
            F.expr("if(is_valid, NULL, body) AS body"),
            format_rejection_reasons(),
        )
        return start_stream(responses, write_batch, self.output, self.interval)

    def read(self) -> DataFrame:
        """Return each processed request with its ``status`` and, if it was scored, its response."""
        responses = self.responses.read()
        rejects = self.rejects.read()
        scored = responses.selectExpr(
            "request_id", "'scored' AS status", *RESPONSE_FIELDS
        )
        rejected = rejects.selectExpr("request_id", "'rejected' AS status")
        return scored.unionByName(rejected, allowMissingColumns=True)


@dataclass(frozen=True)
class RiskWindowStream:
    """Counts requests, rejects, risk levels and fraud flags in hourly event-time windows."""

    spark: SparkSession
    output: str
    interval: str | None = None

    @property
    def hours(self) -> MergedTable:
        """The table of hourly counts; each row records the last batch merged into it."""
        count_fields = ", ".join(f"{name} bigint" for name in _COUNT_CONDITIONS)
        schema = (
            f"window_start timestamp_ntz, {count_fields}, batch_id bigint, year int"
        )
        return MergedTable(self.spark, f"{self.output}/hours", schema, partition="year")

    def start(self, requests: DataFrame, bundle: Bundle) -> StreamingQuery:
        """Start or resume the aggregation. Each request is counted only in its first batch."""
        seen_requests = InsertOnlyTable(
            self.spark,
            f"{self.output}/requests",
            "request_id bigint, received_at timestamp_ntz, sent_at timestamp_ntz,"
            " risk_level string, is_fraud boolean, batch_id bigint",
            key="request_id",
            clock="received_at",
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            extent = seen_requests.insert(
                batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            new_requests = seen_requests.read(extent.days).filter(
                F.col("batch_id") == batch_id
            )
            with cached(_hourly_counts(new_requests)) as additions:
                self.hours.merge(additions, _merge_counts_idempotently)

        responses = with_responses(parse_requests(requests), bundle).select(
            "request_id", "received_at", "sent_at", "risk_level", "is_fraud"
        )
        return start_stream(responses, write_batch, self.output, self.interval)

    def read(self) -> DataFrame:
        """Return the stored counts, one row per hour with at least one request."""
        return self.hours.read().select("window_start", *_COUNT_CONDITIONS)


@dataclass(frozen=True)
class OutcomeJoinStream:
    """Joins fraud flags to the outcomes reported within a week, regardless of arrival order."""

    spark: SparkSession
    output: str
    interval: str | None = None

    @property
    def matches(self) -> InsertOnlyTable:
        """The table of matched reports, one row each, with a ``verdict`` of tp, fp, fn or tn."""
        schema = (
            "report_id bigint, request_id bigint, received_at timestamp_ntz,"
            " reported_at timestamp_ntz, is_fraud boolean, class_label int, verdict string"
        )
        path = f"{self.output}/matches"
        return InsertOnlyTable(
            self.spark, path, schema, key="report_id", clock="received_at"
        )

    def start(
        self, requests: DataFrame, reports: DataFrame, bundle: Bundle
    ) -> StreamingQuery:
        """Start or resume the join. Both streams share one checkpoint."""
        spark, output = self.spark, self.output
        flags = _request_table(
            spark, f"{output}/flags", "request_id bigint, is_fraud boolean"
        )
        outcomes = InsertOnlyTable(
            spark,
            f"{output}/reports",
            REPORTS.schema,
            key="report_id",
            clock="reported_at",
        )
        flag_columns = ["request_id", "received_at", "is_fraud"]
        day_offsets = range(OUTCOME_WINDOW_DAYS + 1)

        def write_batch(batch_df: DataFrame, _: int) -> None:
            incoming = {
                flags: batch_df.filter("report_id IS NULL").select(flag_columns),
                outcomes: batch_df.filter("report_id IS NOT NULL").select(
                    reports.columns
                ),
            }
            flag_extent, outcome_extent = run_in_parallel(
                spark, lambda table: table.insert(incoming[table]), incoming
            )
            stored_outcomes = outcomes.read(
                {day + offset for day in flag_extent.days for offset in day_offsets}
            )
            stored_flags = flags.read(
                {day - offset for day in outcome_extent.days for offset in day_offsets}
            )
            flag_matches = _join_flags_to_outcomes(
                incoming[flags].distinct(),
                stored_outcomes.filter(flag_extent.spans("request_id")),
            )
            request_id_bounds = (
                incoming[outcomes].agg(F.min("request_id"), F.max("request_id")).first()
            )
            stored_flags = stored_flags.filter(
                F.col("request_id").between(*request_id_bounds)
            )
            self.matches.insert(
                flag_matches.unionByName(
                    _join_flags_to_outcomes(stored_flags, incoming[outcomes].distinct())
                )
            )

        flag_stream = with_responses(valid_requests(requests), bundle).select(
            flag_columns
        )
        combined_stream = flag_stream.unionByName(
            reports.filter(is_labelled()), allowMissingColumns=True
        )
        return start_stream(combined_stream, write_batch, output, self.interval)

    def read(self) -> DataFrame:
        """Return the stored matches."""
        return self.matches.read()


def _request_table(spark: SparkSession, path: str, schema: str) -> InsertOnlyTable:
    full_schema = f"{schema}, received_at timestamp_ntz"
    return InsertOnlyTable(
        spark, path, full_schema, key="request_id", clock="received_at"
    )


def _hourly_counts(responses: DataFrame) -> DataFrame:
    """Aggregate counts by batch and ``sent_at`` hour, falling back to ``received_at`` if null."""
    window_start = F.window(F.coalesce("sent_at", "received_at"), "1 hour")["start"]
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    hourly_counts = responses.groupBy(
        window_start.alias("window_start"), "batch_id"
    ).agg(*count_exprs)
    return hourly_counts.withColumn("year", F.year("window_start"))


def _merge_counts_idempotently(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """Add a batch's counts to the stored totals, skipping windows merged by an earlier attempt."""
    pending = additions.join(stored, ["window_start", "batch_id"], "left_anti")
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_CONDITIONS]
    grouped = stored.unionByName(pending).groupBy("window_start", "year")
    return grouped.agg(*sum_exprs, F.max("batch_id").alias("batch_id"))


def _join_flags_to_outcomes(flags: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join flags to outcomes within the window. Each request has one flag, so there is no fan-out."""
    within_window = f"reported_at BETWEEN received_at AND received_at + INTERVAL {OUTCOME_WINDOW_DAYS} DAYS"
    verdict_expr = (
        "if(is_fraud, if(class_label = 1, 'tp', 'fp'), if(class_label = 1, 'fn', 'tn'))"
    )
    return (
        outcomes.join(flags, "request_id")
        .filter(within_window)
        .withColumn("verdict", F.expr(verdict_expr))
    )
