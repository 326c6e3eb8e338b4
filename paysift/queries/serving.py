"""Queries that score requests and monitor the predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysift.models.bundle import (
    filter_complete_bundles,
    load_latest_bundles,
    map_bundle_groups,
)
from paysift.operators import drift, explanation, monitoring, outcomes
from paysift.plans import score
from paysift.plans.outcomes import merge_reports, read_outcomes
from paysift.queries import inputs
from paysift.schema import FEATURES
from paysift.sources.requests import parse_requests, valid_requests
from paysift.sources.tables import BUNDLES, REPORTS, REQUESTS
from paysift.streaming.replay import (
    DEFAULT_DELIVERY_COUNT,
    assign_deliveries_by_arrival,
)


def preprocess_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's features, scaled for the live model and in training order."""
    valid_df = valid_requests(inputs.requests(spark, data_dir))
    scaled = inputs.live(spark, data_dir).scaler.apply(valid_df)
    return scaled.selectExpr("request_id", *FEATURES).dropDuplicates(["request_id"])


def score_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each valid request with the live bundle, and quarantine the invalid ones."""
    live_bundle = inputs.live(spark, data_dir)
    requests = inputs.requests(spark, data_dir)
    return score.score_requests(
        requests, live_bundle, inputs.folder(spark, output)
    ).accepted()


def rescore_and_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a rollout on the latest day: write the old model's decisions, rescore a week."""
    bundles = load_latest_bundles(BUNDLES.read(spark, data_dir), 2)
    live_bundle = bundles[0]
    previous_bundle = bundles[-1]
    requests = inputs.requests(spark, data_dir)
    latest_day = score.get_latest_arrival_day(requests)
    table = score.decisions_table(spark, inputs.folder(spark, output))
    score.store_decisions(
        requests.filter(score.received_before(latest_day)), previous_bundle, table
    )
    score.rescore(requests, live_bundle, table, through=latest_day)
    return table.read().drop("merge_id", "received_on")


def merge_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the reports in batches into a table of each request's latest ground-truth label."""
    output = inputs.folder(spark, output)
    reports = assign_deliveries_by_arrival(REPORTS.read(spark, data_dir), "report_id")
    for delivery in range(DEFAULT_DELIVERY_COUNT):
        merge_reports(reports.filter(f"delivery = {delivery}").drop("delivery"), output)
    return read_outcomes(spark, output)


def live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's daily precision and recall against the outcomes reported later."""
    valid_df = valid_requests(inputs.requests(spark, data_dir))
    latest_outcomes = outcomes.get_latest_outcomes(REPORTS.read(spark, data_dir))
    return monitoring.daily_performance(
        valid_df, latest_outcomes, inputs.live(spark, data_dir)
    )


def outcome_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label delay in days per class, which indicates when a day's recall is final."""
    latest_outcomes = outcomes.get_latest_outcomes(REPORTS.read(spark, data_dir))
    return outcomes.outcome_delays(REQUESTS.read(spark, data_dir), latest_outcomes)


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how flags and risk levels change if another stored model replaces the live one."""
    live_bundle = inputs.live(spark, data_dir)
    bundles_df = filter_complete_bundles(BUNDLES.read(spark, data_dir))
    shadow_bundles = bundles_df.filter(bundles_df["bundle_name"] != live_bundle.name)
    valid_df = valid_requests(inputs.requests(spark, data_dir))
    return map_bundle_groups(
        shadow_bundles, partial(monitoring.shadow_comparison, valid_df, live_bundle)
    )


def top_risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 50 highest-risk requests for manual review."""
    valid_df = valid_requests(inputs.requests(spark, data_dir))
    return monitoring.review_queue(valid_df, inputs.live(spark, data_dir))


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every flagged request by recomputing its probability with each feature ablated."""
    valid_df = valid_requests(inputs.requests(spark, data_dir))
    return explanation.explain_alerts(valid_df, inputs.live(spark, data_dir))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request validation failures by merchant, field and reason."""
    return monitoring.reject_report(parse_requests(inputs.requests(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) of valid requests from the labelled payments, per day and feature."""
    valid_df = valid_requests(inputs.requests(spark, data_dir))
    return drift.population_stability(
        inputs.read_repartitioned_payments(spark, data_dir), valid_df
    )
