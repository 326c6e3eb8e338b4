"""Tests for streams and merges with late data, cross-batch duplicates and injected failures."""

import json
import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from paysift.plans.outcomes import merge_reports, read_outcomes
from paysift.queries import inputs, streams
from paysift.queries.sql import duckdb_sql
from paysift.sources import sinks
from paysift.sources.tables import (
    BUNDLES,
    EXPORT_LINES,
    PAYMENTS,
    REPORTS,
    REQUESTS,
    SCORES,
)
from paysift.streaming import ingest, runner, scoring, statistics
from paysift.streaming.json_lines import JsonLinesStream
from paysift.streaming.replay import assign_deliveries_by_arrival, replay
from tests import samples
from tests.compare import assert_same_table, collect_sorted_rows, run_sql


def shuffled_deliveries(spark, table):
    """Randomly split edge-case rows into two deliveries so duplicates and late rows span batches."""
    records = samples.edge_case_tables()[table]
    random.Random(1).shuffle(records)
    return [samples.as_frame(spark, table, records[offset::2]) for offset in range(2)]


def as_feed(deliveries):
    first_df, second_df = deliveries
    return first_df.selectExpr("*", "0 AS delivery").union(
        second_df.selectExpr("*", "1 AS delivery")
    )


@pytest.fixture
def replay_with_failures(monkeypatch, output):
    """Return a replay function that fails each batch once, between write and checkpoint commit."""
    failed_batch_ids = set()
    original_start_stream = runner.start_stream

    def start_failing_stream(stream, write_batch, *args, **kwargs):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise OSError("power cut")

        return original_start_stream(stream, write_then_fail, *args, **kwargs)

    def replay_job(start_job, *feeds):
        def fail_then_restart(*stream_dfs):
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_job(*stream_dfs).awaitTermination()
            return start_job(*stream_dfs)

        replay(fail_then_restart, output, *map(as_feed, feeds))

    for module in (ingest, runner, scoring, statistics):
        monkeypatch.setattr(module, "start_stream", start_failing_stream)
    return replay_job


@pytest.mark.parametrize(
    ("name", "job_type", "tables"),
    [
        ("score_stream", scoring.ScoringStream, [REQUESTS]),
        ("stream_risk_windows", scoring.RiskWindowStream, [REQUESTS]),
        ("stream_outcome_join", scoring.OutcomeJoinStream, [REQUESTS, REPORTS]),
        ("stream_class_profile", statistics.ClassProfileStream, [PAYMENTS]),
        ("stream_best_threshold", statistics.BestThresholdStream, [SCORES]),
    ],
)
def test_stream_output_is_exactly_once_across_restarts(
    spark, odd_dir, output, replay_with_failures, name, job_type, tables
):
    job = job_type(spark, output)
    options = {"bundle": inputs.live(spark, odd_dir)} if REQUESTS in tables else {}

    feeds = [shuffled_deliveries(spark, table) for table in tables]
    replay_with_failures(partial(job.start, **options), *feeds)

    assert_same_table(job.read(), run_sql(duckdb_sql(name), odd_dir))


def test_exports_are_loaded_exactly_once_across_restarts(
    spark, odd_dir, output, replay_with_failures
):
    job = ingest.ExportStream(spark, output)
    lines_df = EXPORT_LINES.read(spark, odd_dir)
    deliveries = [lines_df.where("file_name < 'p'"), lines_df.where("file_name >= 'p'")]

    replay_with_failures(job.start, deliveries)

    assert_same_table(
        job.read(), run_sql(duckdb_sql("stream_read_transactions"), odd_dir)
    )
    txn_ids = collect_sorted_rows(job.payments.accepted(), "txn_id")
    assert len(set(txn_ids)) == len(txn_ids)


def test_watch_parses_each_new_file_with_its_own_header(spark, tmp_path, output):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    job = ingest.ExportStream(spark, output)

    for name, header in (
        ("a [1] 100%.csv", samples.HEADER),
        ("b.csv", samples.HEADER_WITH_NOTE),
    ):
        lines = [",".join(header), samples.make_csv_line(1, header), "made-up junk"]
        (input_dir / name).write_text("\n".join(lines))
        job.watch(str(input_dir)).awaitTermination()

    assert collect_sorted_rows(job.read(), "n_accepted", "n_rejected") == [
        (1, 1),
        (1, 1),
    ]
    assert (
        collect_sorted_rows(job.payments.accepted(), "v5")
        == [(samples.make_payment(9_001)["v5"],)] * 2
    )


def test_each_row_is_assigned_to_exactly_one_delivery(spark, odd_dir):
    reports_df = REPORTS.read(spark, odd_dir)

    feed_df = assign_deliveries_by_arrival(reports_df, "report_id")

    assert_same_table(feed_df.drop("delivery"), reports_df)
    delivery_sizes = dict(feed_df.groupBy("delivery").count().collect())
    assert (
        sorted(delivery_sizes) == [0, 1, 2]
        and min(delivery_sizes.values()) > reports_df.count() / 5
    )


@pytest.mark.parametrize(
    "query", [streams.stream_class_profile, streams.stream_read_transactions]
)
def test_replay_to_same_output_is_idempotent(spark, odd_dir, tiny_dir, output, query):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    first_result = query(spark, odd_dir, output).toArrow()
    commits = sorted(Path(output).glob("checkpoint/commits/[0-9]*"))

    assert_same_table(query(spark, odd_dir, output), first_result)

    assert sorted(Path(output).glob("checkpoint/commits/[0-9]*")) == commits != []
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    with pytest.raises(ValueError, match="other rows"):
        query(spark, tiny_dir, output)


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, odd_dir, output, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    job = statistics.ClassProfileStream(spark, output)
    backlog_df = (
        PAYMENTS.read(spark, odd_dir).repartition(3).selectExpr("*", "0 AS delivery")
    )

    replay(job.start, output, backlog_df)

    assert len(list(Path(output).glob("checkpoint/commits/[0-9]*"))) == 3
    assert (
        len(list(Path(output).glob("checkpoint/state/0/[0-9]*")))
        == statistics.STATE_PARTITIONS
    )
    assert_same_table(job.read(), run_sql(duckdb_sql("stream_class_profile"), odd_dir))


def test_outcome_join_handles_min_and_max_timestamps(spark, tmp_path):
    times = [datetime.min, samples.START, datetime.max]
    requests = [
        samples.make_request(i, samples.make_request_body(), received_at=t)
        for i, t in enumerate(times)
    ]
    reports = [
        samples.make_report(9 - i, i, 0, 1) | {"reported_at": t}
        for i, t in enumerate(times)
    ]
    tables = {
        REQUESTS: requests,
        REPORTS: reports,
        BUNDLES: samples.edge_case_bundles(),
    }

    joined_df = streams.stream_outcome_join(
        spark, samples.write_folder(tmp_path, tables)
    )

    assert collect_sorted_rows(joined_df, "request_id", "report_id") == [
        (0, 9),
        (1, 8),
        (2, 7),
    ]


def test_json_line_ids_are_stable_across_restarts(
    spark, odd_dir, tmp_path, output, replay_with_failures
):
    input_dir = tmp_path / "inbox"
    job = JsonLinesStream(spark, output)
    input_dir.mkdir()
    live_bundle = inputs.live(spark, odd_dir)
    valid_body = " " + samples.make_request_body()

    for prefix in "ba":
        (input_dir / f"{prefix}1.jsonl").write_text(
            f"{valid_body}\n  \n\n{valid_body}\n"
        )
        (input_dir / f"{prefix}2.jsonl").write_text(
            f"{{\n{samples.make_request_body(Amount='-1')}"
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.watch(str(input_dir), live_bundle).awaitTermination()
        before_restart = collect_sorted_rows(job.read())
        job.watch(str(input_dir), live_bundle).awaitTermination()
        assert collect_sorted_rows(job.read()) == before_restart

    lines = job.read().toPandas()
    assert lines["line_id"].is_unique and (lines["line_text"] == valid_body).sum() == 4
    expected_counts = {"": 4, "Amount:negative": 2, "body:malformed": 2}
    assert lines["reasons"].value_counts().to_dict() == expected_counts
    files = Path(output).glob("answers/*/*.json")
    responses = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    expected_fields = [
        "line_id",
        "is_fraud",
        "fraud_probability",
        "threshold_used",
        "risk_level",
    ]
    assert [list(response) for response in responses] == [expected_fields] * 4


def test_merge_reports_is_idempotent_and_order_independent(spark, odd_dir, output):
    first_df, second_df = shuffled_deliveries(spark, REPORTS)

    for batch_df in (second_df, first_df, second_df):
        merge_reports(batch_df, output)

    assert_same_table(
        read_outcomes(spark, output), run_sql(duckdb_sql("merge_outcomes"), odd_dir)
    )


def test_merge_failure_during_partition_overwrite_loses_no_data(spark, odd_dir, output):
    first_df, second_df = shuffled_deliveries(spark, REPORTS)
    merge_reports(first_df, output)
    original_replace_partitions = sinks.replace_partitions

    def partially_write_then_fail(df, *args):
        original_replace_partitions(df.where("request_id = 1"), *args)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks, "replace_partitions", partially_write_then_fail)
        merge_reports(second_df, output)

    assert_same_table(
        read_outcomes(spark, output), run_sql(duckdb_sql("merge_outcomes"), odd_dir)
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    reports_in_two_shards = [
        samples.make_report(1, 1, 0, 0),
        samples.make_report(2, 2**25, 0, 0),
    ]
    merge_reports(
        samples.as_frame(spark, REPORTS, reports_in_two_shards), str(tmp_path)
    )
    files_before = set(tmp_path.glob("outcomes/rows/*/*.parquet"))

    merge_reports(
        samples.as_frame(spark, REPORTS, [samples.make_report(3, 1, 5, 1)]),
        str(tmp_path),
    )

    unchanged_files = files_before & set(tmp_path.glob("outcomes/rows/*/*.parquet"))
    assert [path.parent.name for path in unchanged_files] == ["shard=2"]
