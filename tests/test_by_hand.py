"""Check reports against hand-computed results for six synthetic payments and five requests."""

import math

import pytest

from paysift.operators.features import filter_usable_payments
from paysift.operators.profiling import feature_separation
from paysift.queries.catalog import QUERIES
from paysift.schema import COMPONENTS, FEATURES, external_name
from paysift.sources.tables import BUNDLES, COSTS, PAYMENTS, REPORTS, REQUESTS, SCORES
from tests import brute_force, samples
from tests.compare import collect_sorted_rows

# Class label, merchant ID, day, amount, v1, and the scores of two models.
CASES = [
    (1, 7, 0, 100.0, 3.0, 0.95, 0.2),
    (0, 7, 0, 10.0, 0.0, 0.25, 0.2),
    (1, 7, 0, 2.0, 1.0, 0.35, 0.2),
    (0, 8, 1, 20.0, 1.0, 0.65, 0.2),
    (1, 8, 1, 50.0, 2.0, 0.75, 0.2),
    (0, 8, 1, 30.0, -1.0, 0.05, 0.2),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a query runner for the sample data. The live model predicts ``sigmoid(V1)``."""
    payments, scores = [], []
    for txn_id, (
        label,
        merchant_id,
        day,
        amount,
        v1,
        sharp_score,
        flat_score,
    ) in enumerate(CASES):
        values = {
            "merchant_id": merchant_id,
            "time_s": day * 86_400.0,
            "amount": amount,
            "v1": v1,
        }
        payments.append(
            samples.make_payment(
                txn_id, label, **values, v2=-float(label), v3=float(label)
            )
        )
        scores += [
            {
                "txn_id": txn_id,
                "model_name": name,
                "probability": score,
                "class_label": label,
            }
            for name, score in (("sharp", sharp_score), ("flat", flat_score))
        ]
    zeros = dict.fromkeys(map(external_name, COMPONENTS), "0")
    bodies = [
        samples.make_request_body(**zeros | {"V1": v1})
        for v1 in ("2", "1", "-1", "-2", "true")
    ]
    requests = [
        samples.make_request(i, body, merchant_id=7) for i, body in enumerate(bodies)
    ]
    outcomes = [(0, 5, 1), (1, 6, 1), (1, 30, 0), (2, 50, 1)]
    model = {
        "kind": "logistic_regression",
        "intercept": 0.0,
        "weights": [1.0] + [0.0] * 29,
    }
    tables = {
        PAYMENTS: payments,
        SCORES: scores,
        REQUESTS: requests * 2,
        REPORTS: [
            samples.make_report(i, *outcome) for i, outcome in enumerate(outcomes)
        ],
        BUNDLES: [samples.bundle("live", 1, model, None)],
        COSTS: [{"merchant_id": 7, "review_cost": 1.0, "chargeback_fee": 20.0}],
    }
    data_dir = samples.write_folder(tmp_path_factory.mktemp("by_hand"), tables)

    def run_query(name: str, condition: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[name](spark, data_dir).filter(condition), *columns
        )

    return run_query


SHARP_MODEL_FILTER = "model_name = 'sharp'"


@pytest.mark.parametrize(
    ("name", "where", "columns", "expected"),
    [
        ("best_model", "true", "model_name f1", [("sharp", 0.6667)]),
        (
            "roc_auc_interval",
            SHARP_MODEL_FILTER,
            "roc_auc std_error auc_high",
            [(8 / 9, math.sqrt(2) / 9, 1)],
        ),
        (
            "average_precision",
            SHARP_MODEL_FILTER,
            "average_precision max_f1",
            [(11 / 12, 6 / 7)],
        ),
        (
            "operating_points",
            f"{SHARP_MODEL_FILTER} AND budget_per_mille = 50",
            "cutoff tp fp",
            [(0.75, 2, 0)],
        ),
        (
            "reliability_table",
            "model_name = 'flat'",
            "band_start n_rows fraud_rate brier_score",
            [(0.2, 6, 0.5, 0.34)],
        ),
        (
            "cheapest_threshold",
            SHARP_MODEL_FILTER,
            "threshold n_alerts total_cost saving",
            [(0.26, 4, 12, 180)],
        ),
        (
            "threshold_backtest",
            SHARP_MODEL_FILTER,
            "day threshold tp fp",
            [(0, 0.5, 1, 0), (1, 0.26, 1, 1)],
        ),
        (
            "metrics_by_merchant",
            SHARP_MODEL_FILTER,
            "merchant_id precision recall",
            [(7, 1, 0.5), (8, 0.5, 1)],
        ),
        (
            "model_agreement",
            "true",
            "both_right only_a_right only_b_right both_wrong mcnemar",
            [(2, 1, 2, 1, 1 / 3)],
        ),
        (
            "feature_separation",
            "feature IN ('v1', 'hour')",
            "auc ks",
            [(0.5, 0), (17 / 18, 2 / 3)],
        ),
        (
            "top_features",
            "feature IN ('v2', 'v3')",
            "feature top_negative top_positive",
            [("v2", True, False), ("v3", False, True)],
        ),
        (
            "live_performance",
            "true",
            "n_scored n_pending tp fp fn tn",
            [(4, 1, 1, 1, 1, 0)],
        ),
        (
            "top_risk_queue",
            "true",
            "position request_id",
            [(1, 0), (2, 1), (3, 2), (4, 3)],
        ),
        (
            "reject_report",
            "true",
            "field reason n_requests merchant_requests",
            [("V1", "not_number", 1, 5)],
        ),
        (
            "outcome_delays",
            "true",
            "class_label delay_days share_known",
            [(0, 1, 1), (1, 0, 0.5), (1, 2, 1)],
        ),
    ],
)
def test_report_matches_hand_computed_values(report, name, where, columns, expected):
    assert report(name, where, *columns.split()) == [
        pytest.approx(row) for row in expected
    ]


def test_features_are_assembled_in_training_order(report):
    ((features,),) = report("assemble_features", "txn_id = 0", "features")

    assert features[:3] + features[-2:] == [3.0, -1.0, 1.0, 100.0, 0.0]


def test_feature_drift_computes_psi_over_smoothed_decile_bins(report):
    # The bin edges are -1, 0, 1, 2 and 3; smoothing adds 0.5 to each bin count.
    baseline = [(count + 0.5) / 9 for count in (1, 1, 2, 1, 1, 0)]
    current = [(count + 0.5) / 7 for count in (2, 0, 1, 1, 0, 0)]
    psi = sum(
        (new - old) * math.log(new / old)
        for old, new in zip(baseline, current, strict=True)
    )

    assert report("feature_drift", "feature = 'v1'", "psi") == [pytest.approx((psi,))]


def test_feature_separation_matches_brute_force_auc_and_ks(spark, odd_dir):
    payments = brute_force.usable(samples.edge_case_payments())
    fraud, legitimate = (payments[payments["class_label"] == label] for label in (1, 0))

    actual = collect_sorted_rows(
        feature_separation(filter_usable_payments(PAYMENTS.read(spark, odd_dir)))
    )

    assert [name for name, _, _ in actual] == sorted(FEATURES)
    for name, auc, ks in actual:
        cdf_diffs = [
            (fraud[name] <= x).mean() - (legitimate[name] <= x).mean()
            for x in set(payments[name])
        ]
        expected = brute_force.auc(payments["class_label"], payments[name]), max(
            map(abs, cdf_diffs)
        )
        assert (auc, ks) == pytest.approx(expected)
