"""Tests for request validation and scoring. Bodies are synthetic, many deliberately malformed."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paysift.functions.decisions import response_columns
from paysift.models.bundle import load_latest_bundles
from paysift.operators.monitoring import shadow_comparison, with_responses
from paysift.plans import score
from paysift.queries.serving import rescore_and_merge
from paysift.runtime import create_small_dataframe
from paysift.sources.requests import parse_requests, read_request_files, valid_requests
from paysift.sources.tables import BUNDLES, REQUESTS
from tests import samples
from tests.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture
def bundles(spark, odd_dir):
    """Load the random forest, boosted trees and linear model bundles."""
    return load_latest_bundles(BUNDLES.read(spark, odd_dir), 3)


def test_edge_case_bodies_are_scored_or_quarantined_with_reasons(
    spark, bundles, output
):
    records = [
        samples.make_request(i, body)
        for i, (body, _) in enumerate(samples.EDGE_CASE_BODIES)
    ]
    requests_df = samples.as_frame(spark, REQUESTS, records * 2)

    for _ in range(2):
        table = score.score_requests(requests_df, bundles[0], output)

    cases = [
        (i, body, reasons) for i, (body, reasons) in enumerate(samples.EDGE_CASE_BODIES)
    ]
    assert collect_sorted_rows(table.rejected()) == [case for case in cases if case[2]]
    assert collect_sorted_rows(table.accepted(), "request_id") == [
        case[:1] for case in cases if not case[2]
    ]


def test_parses_quoted_numbers_and_keeps_last_duplicate_key(spark):
    body = (
        samples.make_request_body(Amount='" +1.5E+02 "', V1='".5"', V2="1", V3="true")[
            :-1
        ]
        + ',"V2":-7}'
    )

    row = parse_requests(
        samples.as_frame(spark, REQUESTS, [samples.make_request(1, body)])
    ).first()

    assert (row.well_formed, row.amount, row.v1, row.v2, row.v3) == (
        True,
        150.0,
        0.5,
        -7.0,
        None,
    )


def test_valid_json_is_well_formed_regardless_of_size_or_depth(spark):
    cases = [
        (samples.make_request_body(V1="0." + "1" * 1_200), []),
        (samples.make_request_body(V1="9" * 1_200), ["V1:not_number"]),
        (samples.make_request_body(extra="9" * 1_200), []),
        (samples.make_request_body(extra="[" * 5_000 + "]" * 5_000, V1='"2"'), []),
        (
            samples.make_request_body(extra="[" * 5_000 + "]" * 4_999),
            ["body:malformed"],
        ),
        (samples.make_request_body(V1="[" * 999 + "]" * 999), ["V1:not_number"]),
        (samples.make_request_body(V1="[" * 1_001 + "]" * 1_001), ["V1:not_number"]),
        (
            samples.make_request_body(
                V2='{"V1":' * 5_000 + r'"}\"]"' + "}" * 5_000, V3='"4"'
            ),
            ["V2:not_number"],
        ),
        (
            samples.make_request_body(V1="[" * 5_000 + "1," + "]" * 5_000),
            ["body:malformed"],
        ),
        (
            samples.make_request_body(V1="[" * 5_000 + "]" * 4_999 + "}"),
            ["body:malformed"],
        ),
        (samples.make_request_body(memo='"' + "[{" * 50_000 + '"', V1='"2"'), []),
        (samples.make_request_body(**{"k" * 60_000: "1"}), []),
        (
            samples.make_request_body(
                **{"V1" + " " * 60_000: '"x"'}, memo='"' + r"\":" * 30_000 + '"'
            ),
            [],
        ),
        (samples.make_request_body(**{"k" * 60_000 + "\t": "1"}), ["body:malformed"]),
    ]
    records = [samples.make_request(i, body) for i, (body, _) in enumerate(cases)]

    parsed_df = parse_requests(samples.as_frame(spark, REQUESTS, records))

    assert collect_sorted_rows(parsed_df, "request_id", "errors") == [
        (i, errors) for i, (_, errors) in enumerate(cases)
    ]


def test_fraud_flag_and_risk_level_use_unrounded_probability(spark):
    cases = [
        (0.00005, 0.5, False, 0.0, "LOW"),
        (0.00015, 0.5, False, 0.0002, "LOW"),
        (0.2, 0.1, True, 0.2, "LOW"),
        (0.39996, 0.4, False, 0.4, "LOW"),
        (0.4, 0.4, True, 0.4, "MEDIUM"),
        (0.69996, 0.5, True, 0.7, "MEDIUM"),
        (0.7, 0.85, False, 0.7, "HIGH"),
    ]
    input_df = create_small_dataframe(
        spark, [case[:2] for case in cases], "probability double, at double"
    )

    responses_df = input_df.select("probability", *response_columns(F.col("at")))

    columns = (
        "probability",
        "threshold_used",
        "is_fraud",
        "fraud_probability",
        "risk_level",
    )
    assert collect_sorted_rows(responses_df, *columns) == cases


def test_linear_scoring_runs_in_one_jvm_stage_and_parses_each_body_once(
    spark, odd_dir, bundles
):
    responses_df = with_responses(
        valid_requests(REQUESTS.read(spark, odd_dir)), bundles[-1]
    )

    plan = get_physical_plan(responses_df.select("request_id", *score.RESPONSE_FIELDS))

    assert "Exchange" not in plan and "Python" not in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "ReadSchema: struct<request_id:bigint,body:string>" in plan


def test_rescore_is_idempotent(spark, odd_dir, bundles, output):
    requests_df = REQUESTS.read(spark, odd_dir)
    latest_day = score.get_latest_arrival_day(requests_df)
    table = score.decisions_table(spark, output)
    score.store_decisions(requests_df.filter("request_id % 2 = 0"), bundles[1], table)

    score.rescore(requests_df, bundles[0], table, latest_day)
    first_result = collect_sorted_rows(table.read())
    score.rescore(requests_df, bundles[0], table, latest_day)

    assert collect_sorted_rows(table.read()) == first_result
    assert set(collect_sorted_rows(table.read(), "last_action", "flag_changed")) == {
        ("kept", False),
        ("inserted", False),
        ("updated", False),
        ("updated", True),
    }


@pytest.mark.parametrize(
    ("times", "actions"),
    [
        (
            [samples.START, datetime(9999, 12, 30), datetime.max],
            ["kept", "updated", "inserted"],
        ),
        ([datetime.min, datetime(1, 1, 2)], ["updated", "inserted"]),
    ],
)
def test_rescore_handles_min_and_max_timestamps(spark, tmp_path, times, actions):
    requests = [
        samples.make_request(i, samples.make_request_body(), received_at=t)
        for i, t in enumerate(times)
    ]
    data_dir = samples.write_folder(
        tmp_path, {REQUESTS: requests, BUNDLES: samples.edge_case_bundles()}
    )

    merged_df = rescore_and_merge(spark, data_dir)

    assert collect_sorted_rows(merged_df, "request_id", "last_action") == list(
        enumerate(actions)
    )


def test_shadow_comparison_is_empty_without_shadow_bundles(spark, odd_dir, bundles):
    valid_df = valid_requests(REQUESTS.read(spark, odd_dir))

    assert shadow_comparison(valid_df, bundles[0], []).count() == 0


def test_read_request_files_assigns_unique_request_ids(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text(f"{samples.make_request_body()}\n\n{{\n")
    (tmp_path / "b.jsonl").write_text(samples.make_request_body())

    parsed_df = parse_requests(read_request_files(spark, str(tmp_path)))

    assert collect_sorted_rows(parsed_df, "request_id", "is_valid") == [
        (0, True),
        (2, False),
        (3, True),
    ]
