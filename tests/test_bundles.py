"""Tests for model bundle persistence, scoring and explanations."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from paysift.models.bundle import (
    IncompleteBundleError,
    load_latest_bundles,
    load_live_bundle,
    load_bundle,
    save_bundle,
)
from paysift.operators import explanation
from paysift.operators.explanation import explain_alerts, permutation_importance
from paysift.operators.features import filter_usable_payments
from paysift.operators.monitoring import with_responses
from paysift.plans.tune import tune_threshold
from paysift.queries.bundles import model_bundle, predict
from paysift.schema import FEATURES, LABEL
from paysift.sources import files
from paysift.sources.requests import valid_requests
from paysift.sources.tables import BUNDLES, PAYMENTS, REQUESTS
from tests import brute_force, samples
from tests.compare import assert_same_table, collect_sorted_rows

COMPLETE_BUNDLES = samples.edge_case_bundles()[:3]


@pytest.fixture(
    params=COMPLETE_BUNDLES, ids=lambda record: record["classifier"]["kind"]
)
def record(request):
    return request.param


@pytest.fixture
def bundle(spark, record):
    return load_live_bundle(samples.as_frame(spark, BUNDLES, [record]))


@pytest.fixture
def usable(spark, odd_dir):
    return filter_usable_payments(PAYMENTS.read(spark, odd_dir))


def test_reloaded_bundle_returns_identical_probabilities(spark, bundle, usable, output):
    save_bundle(spark, bundle, output)

    reloaded = load_bundle(spark, output, bundle.name)

    assert reloaded == bundle
    assert usable.where(reloaded.probability() != bundle.probability()).count() == 0


def test_load_error_lists_missing_artifacts(spark, odd_dir, output):
    with pytest.raises(
        IncompleteBundleError, match="no classifier and no scaler and no meta"
    ):
        load_bundle(spark, output)
    complete_bundle = load_live_bundle(BUNDLES.read(spark, odd_dir))
    save_bundle(spark, complete_bundle, output)
    save_bundle(spark, replace(complete_bundle, scaler=None), output)
    with pytest.raises(IncompleteBundleError, match="has no scaler$"):
        load_bundle(spark, output)


def test_interrupted_save_does_not_mix_bundle_versions(
    spark, odd_dir, output, monkeypatch
):
    new, old, _ = load_latest_bundles(BUNDLES.read(spark, odd_dir), 3)
    save_bundle(spark, old, output)
    write_json = files.write_json

    def fail_on_scaler_write(session, path, document):
        if path.endswith("scaler.json"):
            raise OSError("disk full")
        write_json(session, path, document)

    monkeypatch.setattr(files, "write_json", fail_on_scaler_write)
    with pytest.raises(OSError):
        save_bundle(spark, new, output)

    with pytest.raises(IncompleteBundleError):
        load_bundle(spark, output)


def test_scoring_requires_complete_bundle(spark):
    with pytest.raises(LookupError, match="no complete bundle"):
        load_live_bundle(
            samples.as_frame(spark, BUNDLES, samples.edge_case_bundles()[3:])
        )


def test_bundle_names_cannot_cause_path_traversal(spark, odd_dir, tmp_path, output):
    model_bundle(spark, odd_dir, output)

    assert [str(path) for path in tmp_path.iterdir()] == [output]
    assert len(list(Path(output).glob("*/meta.json"))) == len(
        samples.edge_case_bundles()
    )


def test_long_bundle_names_are_saved_without_collisions(spark, tmp_path, output):
    names = ["模型" * 150, "模型" * 150 + "2", "A", "a", ""]
    bundles = [
        samples.bundle(name, 1, samples.make_linear_classifier(), None)
        for name in names
    ]
    contents = {BUNDLES: bundles, PAYMENTS: samples.make_clean_payments(3, 1)}

    result = model_bundle(
        spark, samples.write_folder(tmp_path / "data", contents), output
    )

    assert collect_sorted_rows(result, "bundle_name", "n_scored") == [
        (name, 4) for name in sorted(names)
    ]


def test_predict_handles_many_bundles(spark, tmp_path):
    intercepts = {f"model {i}": i / 100 for i in range(257)}
    bundles = [
        samples.bundle(name, 1, samples.make_linear_classifier(intercept), None)
        for name, intercept in intercepts.items()
    ]
    data_dir = samples.write_folder(
        tmp_path, {BUNDLES: bundles, PAYMENTS: [samples.make_payment(1)]}
    )

    scores = dict(
        collect_sorted_rows(predict(spark, data_dir), "bundle_name", "probability")
    )

    log_odds = {name: np.log(score / (1 - score)) for name, score in scores.items()}
    shifts = {name: value - log_odds["model 0"] for name, value in log_odds.items()}
    assert shifts == pytest.approx(intercepts)


def test_tuning_preserves_other_metadata_and_is_idempotent(
    spark, odd_dir, usable, output
):
    live = load_live_bundle(BUNDLES.read(spark, odd_dir))
    save_bundle(spark, replace(live, meta={**live.meta, "owner": "risk team"}), output)

    first = tune_threshold(usable, output)
    second = tune_threshold(usable, output)

    assert first == second
    assert first.bundle.meta["owner"] == "risk team"
    assert first.bundle.meta["metrics"] == live.meta["metrics"]
    curve = spark.read.csv(
        f"{output}/threshold_curve", header=True, inferSchema=True
    ).toPandas()
    assert curve["threshold"].tolist() == [percent / 100 for percent in range(10, 90)]
    assert curve["threshold"][curve["f1"].idxmax()] == first.bundle.threshold


def test_swapped_probabilities_match_rescoring_modified_payment(record, bundle):
    features, replacements = (
        np.random.default_rng(5).normal(size=(2, len(FEATURES), 40)).round(1)
    )

    swapped = bundle.classifier.swapped_probabilities(features, replacements)

    for feature_idx, payment_idx in np.ndindex(features.shape):
        modified = features[:, payment_idx].copy()
        modified[feature_idx] = replacements[feature_idx, payment_idx]
        expected = brute_force.stored_probability(record["classifier"], modified)
        assert swapped[feature_idx, payment_idx] == pytest.approx(expected, rel=1e-12)


def test_alert_explanations_match_single_feature_ablation(
    spark, odd_dir, record, bundle
):
    valid = valid_requests(REQUESTS.read(spark, odd_dir))
    flagged = set(
        collect_sorted_rows(
            with_responses(valid, bundle).where("is_fraud"), "request_id"
        )
    )

    result = explain_alerts(valid, bundle).toPandas()

    assert len(result) == len(flagged) * len(FEATURES) > 0
    for key, rows in result.groupby(["request_id"]):
        rows = rows.set_index("feature").loc[list(FEATURES)]
        x = rows["feature_value"].to_numpy()
        baseline, *ablated = (
            brute_force.stored_probability(
                record["classifier"], x * (np.arange(len(x)) != i)
            )
            for i in range(-1, len(x))
        )
        assert key in flagged
        np.testing.assert_allclose(rows["probability"], baseline)
        np.testing.assert_allclose(rows["probability_without"], ablated)
        assert rows["decisive"].tolist() == [
            value < bundle.threshold for value in ablated
        ]


def test_importance_matches_full_table_permutations(spark, bundle, monkeypatch):
    monkeypatch.setattr("paysift.operators.explanation.ROWS_PER_BLOCK", 400)
    payments = samples.make_clean_payments(1_500, 400)
    rows = brute_force.usable(payments)
    features = bundle.scaler.apply_to_matrix(rows[list(FEATURES)].to_numpy().T)
    rng = np.random.default_rng(7)

    def permuted_auc(feature_idx):
        permuted = features.copy()
        rng.shuffle(permuted[feature_idx])
        return brute_force.auc(rows[LABEL], bundle.classifier.probabilities(permuted))

    usable = filter_usable_payments(samples.as_frame(spark, PAYMENTS, payments))
    result = {
        row.feature: row for row in permutation_importance(usable, bundle).collect()
    }

    assert len(result) == len(FEATURES)
    assert result["v20"].importance == 0
    assert result["v20"].base_auc == pytest.approx(permuted_auc(FEATURES.index("v20")))
    for feature in ("v1", "v2", "v3", "amount", "hour"):
        expected = np.mean([permuted_auc(FEATURES.index(feature)) for _ in range(60)])
        assert result[feature].shuffled_auc == pytest.approx(expected, abs=0.02)


def test_each_permutation_covers_all_rows_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(explanation, "ROWS_PER_BLOCK", 10)
    payments = [samples.make_payment(i, int(i < 20), v1=float(i)) for i in range(200)]
    usable = filter_usable_payments(samples.as_frame(spark, PAYMENTS, payments))

    blocks = explanation._blocks_with_donors(
        usable, {0: 180, 1: 20}, permutations=5, seed=42
    )

    first, second = (grouped.agg({"v1": "count"}) for grouped in blocks.values())
    assert set(collect_sorted_rows(first.union(second))) == {
        (block, 60) for block in range(20)
    }
    schema = "turn int, receiver bigint, v1 double"
    first, second = (
        grouped.applyInArrow(
            lambda block: block.select(["turn", "receiver", "v1"]), schema
        )
        for grouped in blocks.values()
    )
    original, *permuted = np.array(collect_sorted_rows(first.union(second)))[
        :, 2
    ].reshape(6, 200)
    assert set(original[:20]) == set(range(20))
    for values in permuted:
        assert sorted(values) == list(range(200))
        source_indices = np.argsort(original)[values.astype(int)]
        assert (source_indices // 10 != np.arange(200) // 10).mean() > 0.7


@pytest.mark.parametrize("label", [LABEL, f"1 - {LABEL}"])
def test_importance_is_unchanged_when_minority_class_exceeds_broadcast_limit(
    spark, odd_dir, usable, label, monkeypatch
):
    monkeypatch.setattr("paysift.operators.explanation.ROWS_PER_BLOCK", 15)
    live = load_live_bundle(BUNDLES.read(spark, odd_dir))
    df = usable.selectExpr(f"* EXCEPT ({LABEL})", f"{label} AS {LABEL}")
    broadcast_result = permutation_importance(df, live).toArrow()

    monkeypatch.setattr("paysift.runtime.MAX_BROADCAST_BYTES", 0)

    assert_same_table(permutation_importance(df.repartition(3), live), broadcast_result)


def test_importance_is_undefined_without_both_classes(spark, odd_dir, usable):
    live = load_live_bundle(BUNDLES.read(spark, odd_dir))

    result = permutation_importance(usable.where(f"{LABEL} = 0"), live)

    assert collect_sorted_rows(result) == [
        (feature, None, None, None) for feature in sorted(FEATURES)
    ]


@pytest.mark.parametrize(
    ("label", "passes"), [(LABEL, 16), (f"1 - {LABEL}", 16), (LABEL, 1)]
)
def test_importance_is_unchanged_when_rows_are_shuffled_in_packed_batches(
    spark, odd_dir, label, passes, monkeypatch
):
    live = load_live_bundle(BUNDLES.read(spark, odd_dir))
    usable = filter_usable_payments(
        samples.as_frame(spark, PAYMENTS, samples.make_clean_payments(200, 60))
    )
    df = usable.selectExpr(f"* EXCEPT ({LABEL})", f"{label} AS {LABEL}")
    unpacked_result = permutation_importance(df, live).toArrow()

    monkeypatch.setattr(explanation, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(explanation, "ROWS_PER_RECEIVER", 45)
    monkeypatch.setattr(explanation, "MAX_RARE_PASSES", passes)
    monkeypatch.delattr(explanation, "_blocks_with_donors")

    assert_same_table(permutation_importance(df.repartition(3), live), unpacked_result)
