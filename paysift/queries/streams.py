"""Queries that replay a full stored table through a streaming job in several batches.

The job is stopped and resumed between batches, and its final output is returned. If ``output`` is
set, the sinks, checkpoint and input files are stored there, and a second call resumes the job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysift.queries import inputs
from paysift.sources.tables import PAYMENTS, REPORTS, SCORES
from paysift.streaming.ingest import ExportStream
from paysift.streaming.replay import (
    assign_deliveries_by_arrival,
    assign_deliveries_by_key,
    replay,
)
from paysift.streaming.scoring import OutcomeJoinStream, RiskWindowStream, ScoringStream
from paysift.streaming.statistics import BestThresholdStream, ClassProfileStream


def score_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once and route invalid ones to a reject table."""
    job = ScoringStream(spark, inputs.folder(spark, output))
    start_query = partial(job.start, bundle=inputs.live(spark, data_dir))
    replay(start_query, job.output, _read_request_batches(spark, data_dir))
    return job.read()


def stream_risk_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate request volume, rejections, risk levels and fraud flags in hourly windows."""
    job = RiskWindowStream(spark, inputs.folder(spark, output))
    start_query = partial(job.start, bundle=inputs.live(spark, data_dir))
    replay(start_query, job.output, _read_request_batches(spark, data_dir))
    return job.read()


def stream_outcome_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join scored requests to outcomes reported within seven days to surface errors early."""
    job = OutcomeJoinStream(spark, inputs.folder(spark, output))
    start_query = partial(job.start, bundle=inputs.live(spark, data_dir))
    reports = assign_deliveries_by_arrival(REPORTS.read(spark, data_dir), "report_id")
    replay(start_query, job.output, _read_request_batches(spark, data_dir), reports)
    return job.read()


def stream_read_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming CSV exports to the payments table and return per-file ingestion counts."""
    job = ExportStream(spark, inputs.folder(spark, output))
    exports = assign_deliveries_by_key(
        inputs.read_export_lines(spark, data_dir), "file_name"
    )
    replay(job.start, job.output, exports, whole=True)
    return job.read()


def stream_class_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update per-class feature statistics as labelled payments arrive."""
    job = ClassProfileStream(spark, inputs.folder(spark, output))
    replay(
        job.start,
        job.output,
        assign_deliveries_by_arrival(PAYMENTS.read(spark, data_dir), "txn_id"),
    )
    return job.read()


def stream_best_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's best threshold as labelled scores arrive."""
    job = BestThresholdStream(spark, inputs.folder(spark, output))
    replay(
        job.start,
        job.output,
        assign_deliveries_by_arrival(SCORES.read(spark, data_dir), "txn_id"),
    )
    return job.read()


def _read_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_deliveries_by_arrival(inputs.requests(spark, data_dir), "request_id")
