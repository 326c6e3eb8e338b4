"""Tests for SMOTE oversampling and the job that prepares the train and test splits."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from paysift.models.bundle import load_scaler
from paysift.queries import preparation
from paysift.schema import FEATURES, LABEL
from paysift.sources.tables import PAYMENTS
from tests import brute_force, samples

USABLE_PAYMENTS = brute_force.usable(samples.edge_case_payments())


def assert_interpolated(
    synthetic: pd.DataFrame, minority: pd.DataFrame, min_match_rate: float = 1.0
):
    """Assert that each synthetic row is interpolated between two minority rows by its ``gap``.

    At least ``min_match_rate`` of the rows must use one of the base row's five nearest neighbours.
    """
    base, neighbor = (
        minority.loc[synthetic[id_col]].to_numpy()
        for id_col in ("base_id", "neighbor_id")
    )
    gap = synthetic[["gap"]].to_numpy()
    assert ((gap >= 0) & (gap < 1)).all()
    np.testing.assert_allclose(
        synthetic[list(FEATURES)], base + gap * (neighbor - base), atol=1e-9
    )
    exact_pairs = {
        (base_id, neighbor_id)
        for base_id, nearest in brute_force.neighbors(minority).items()
        for _, neighbor_id in nearest
    }
    sampled_pairs = zip(synthetic["base_id"], synthetic["neighbor_id"], strict=True)
    assert np.mean([pair in exact_pairs for pair in sampled_pairs]) >= min_match_rate


def test_oversampling_preserves_real_rows_and_balances_classes(spark, odd_dir):
    scaled = brute_force.scale_features(USABLE_PAYMENTS, USABLE_PAYMENTS)

    result = preparation.smote_oversample(spark, odd_dir).toPandas()

    real = result[~result["is_synthetic"]]
    synthetic = result[result["is_synthetic"]]
    np.testing.assert_allclose(
        real.sort_values("txn_id")[list(FEATURES)], scaled, atol=1e-12
    )
    assert real[["base_id", "neighbor_id", "gap"]].isna().all(axis=None)
    assert synthetic["txn_id"].isna().all()
    assert result[LABEL].mean() == 0.5
    assert_interpolated(synthetic, scaled[USABLE_PAYMENTS[LABEL] == 1])


def test_prepare_features_does_not_leak_test_data(spark, odd_dir, output):
    result = preparation.prepare_features(spark, odd_dir, output).toPandas()

    real = result[~result["is_synthetic"]].sort_values("txn_id")
    train = USABLE_PAYMENTS[(real["split"] == "train").to_numpy()]
    scaled = brute_force.scale_features(USABLE_PAYMENTS, fitted_on=train)
    np.testing.assert_allclose(real[list(FEATURES)], scaled, atol=1e-12)
    synthetic = result[result["is_synthetic"]]
    assert_interpolated(synthetic, scaled.loc[train.index[train[LABEL] == 1]])
    assert result[result["split"] == "train"][LABEL].mean() == 0.5
    assert load_scaler(spark, output).amount_center == pytest.approx(
        train["amount"].median()
    )
    assert json.loads(Path(output, "report.json").read_text()) == {
        "unusable_rows": len(samples.edge_case_payments()) - len(USABLE_PAYMENTS),
        "real_train_rows": len(train),
        "synthetic_train_rows": len(synthetic),
        "test_rows": math.ceil(len(USABLE_PAYMENTS) / 5),
    }
