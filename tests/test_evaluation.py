"""Tests for evaluation metrics: hand-computed cases and metrics with no SQL equivalent."""

import numpy as np
import pandas as pd
import pytest

from paysift.operators import curves, metrics, thresholds
from paysift.queries import evaluation
from paysift.runtime import create_small_dataframe
from tests.compare import get_physical_plan, collect_sorted_rows

SCORES_SCHEMA = "model_name string, probability double, class_label int"


@pytest.fixture
def ten_scores(spark):
    probabilities = [0.95, 0.8, 0.7, 0.5, 0.5, 0.4, 0.29, 0.2, 0.1, 0.05]
    labels = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
    return create_small_dataframe(
        spark, zip("m" * 10, probabilities, labels, strict=True), SCORES_SCHEMA
    )


def test_scorecard_matches_hand_computed_values(ten_scores):
    scorecard_df = metrics.scorecard(ten_scores)

    assert collect_sorted_rows(scorecard_df) == [
        ("m", 2, 1, 2, 5, 0.6667, 0.5, 0.5714, 0.8125)
    ]


def test_class_report_matches_hand_computed_values(ten_scores):
    assert collect_sorted_rows(
        metrics.class_report(metrics.confusion(ten_scores)).drop("model_name")
    ) == [
        ("Fraud", 0.6667, 0.5, 0.5714, 4),
        ("Legitimate", 0.7143, 0.8333, 0.7692, 6),
        ("accuracy", None, None, 0.7, 10),
        ("macro avg", 0.6905, 0.6667, 0.6703, 10),
        ("weighted avg", 0.6952, 0.7, 0.6901, 10),
    ]


def test_thresholds_are_inclusive_and_ties_resolve_to_lowest(ten_scores):
    curve_df = thresholds.sweep_thresholds(thresholds.score_histogram(ten_scores))

    tp_by_threshold = dict(collect_sorted_rows(curve_df, "threshold", "tp"))
    assert (len(tp_by_threshold), tp_by_threshold[0.29], tp_by_threshold[0.3]) == (
        80,
        4,
        3,
    )
    best_df = thresholds.best_thresholds(ten_scores)
    assert collect_sorted_rows(best_df) == [("m", 0.21, 0.5714, 1.0, 0.7273, 0.5714)]


def test_threshold_bin_handles_grid_values_and_adjacent_doubles(spark):
    cases = [
        (np.nextafter(percent / 100, toward), percent - (toward == 0))
        for percent in range(10, 90)
        for toward in (0, percent / 100, 1)
    ]
    cases_df = create_small_dataframe(spark, cases, "probability double, expected int")

    assert (
        cases_df.select("*", thresholds.threshold_bin())
        .where("bin <> expected")
        .count()
        == 0
    )


def test_rank_models_breaks_ties_by_preference_then_name(spark):
    expected_order = [
        "top",
        "random_forest",
        "boosted_trees",
        "Z",
        "a",
        "logistic_regression",
    ]
    f1 = [0.9, 0.8, 0.8, 0.8, 0.8, 0.0]
    scorecards_df = create_small_dataframe(
        spark,
        sorted(zip(expected_order, f1, strict=True)),
        "model_name string, f1 double",
    )

    ranked = collect_sorted_rows(
        metrics.rank_models(scorecards_df), "position", "model_name", "is_best"
    )

    assert ranked == [
        (rank, name, rank == 1) for rank, name in enumerate(expected_order, start=1)
    ]
    assert collect_sorted_rows(
        metrics.rank_models(scorecards_df.where("f1 = 0")), "is_best"
    ) == [(False,)]


def test_threshold_sweep_scans_once_with_column_pruning_and_filter_pushdown(
    spark, tiny_dir
):
    plan = get_physical_plan(evaluation.best_threshold(spark, tiny_dir))

    assert plan.count("FileScan") == 1 and "Join" not in plan and "txn_id" not in plan
    assert "PushedFilters: [IsNotNull(probability), In(class_label" in plan


def assert_bounds_hold(bounded_df, exact_df):
    exact_by_model = {row.model_name: row for row in exact_df.collect()}
    rows = bounded_df.collect()
    assert len(rows) == len(exact_by_model)
    for row in rows:
        expected = exact_by_model[row.model_name]
        assert (row.n_fraud, row.n_legitimate) == (
            expected.n_fraud,
            expected.n_legitimate,
        )
        if expected.roc_auc is None:
            assert row.roc_auc is row.auc_low is row.auc_high is None
        else:
            assert (
                0
                <= row.auc_low
                <= row.roc_auc
                <= row.auc_high
                <= min(1, row.auc_low + 0.002)
            )
            assert row.auc_low <= expected.roc_auc <= row.auc_high


def test_auc_bounds_hold_for_skewed_and_tied_scores(spark):
    scores_df = (
        spark.range(60_000)
        .selectExpr(
            "int(id % 3 = 0) AS class_label",
            "pmod(hash(id), 1000003) / 1000003 AS draw",
        )
        .selectExpr("class_label", "pow(draw, 2 - class_label) AS p")
        .selectExpr(
            "class_label",
            "stack(5, 'plain', p, 'near 0', pow(p, 20), 'narrow', 0.5d + p * 1e-9d,"
            " 'half tied', greatest(p, 0.5d), 'constant', 0.1d) AS (model_name, probability)",
        )
    )

    assert_bounds_hold(curves.bounded_auc(scores_df), metrics.evaluate(scores_df))


def test_standard_errors_match_row_level_bootstrap(spark):
    confusion_cells = np.repeat([0, 1, 2, 3], [40, 25, 15, 920])
    records = [
        ("m", 0.9 if cell < 2 else 0.1, int(cell % 2 == 0)) for cell in confusion_cells
    ]
    scores_df = create_small_dataframe(
        spark, [*records, ("silent", 0.1, 1)], SCORES_SCHEMA
    )
    resamples = np.random.default_rng(3).choice(
        confusion_cells, (4_000, len(confusion_cells))
    )
    tp, fp, fn = ((resamples == cell).sum(axis=1) for cell in range(3))
    expected = pd.DataFrame(
        [2 * tp / (2 * tp + fp + fn), tp / (tp + fp), tp / (tp + fn)]
    )

    result = collect_sorted_rows(metrics.standard_errors(metrics.confusion(scores_df)))

    estimates = [("f1", 0.6667), ("precision", 0.6154), ("recall", 0.7273)]
    assert [row[1:3] for row in result[:3]] == estimates
    assert [row[3] for row in result[:3]] == pytest.approx(
        expected.std(axis=1).tolist(), rel=0.1
    )
    assert [row[2:] for row in result[3:]] == [(0.0, 0.0)] * 3
    assert result == collect_sorted_rows(
        metrics.standard_errors(metrics.confusion(scores_df.repartition(3)))
    )
