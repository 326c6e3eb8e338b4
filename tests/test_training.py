"""Test models and experiments against an independent solver and on holdout data."""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from paysift.plans import experiments, train, tune
from paysift.queries import inputs
from paysift.schema import LABEL
from paysift.sources.tables import PAYMENTS
from tests import brute_force, samples
from tests.compare import get_physical_plan

USABLE_PAYMENTS = brute_force.usable(samples.edge_case_payments())
HOLDOUT_MASK = USABLE_PAYMENTS.index.isin(
    [row["txn_id"] for row in samples.edge_case_scores()]
)


def fit_reference_model(
    train_rows: pd.DataFrame, test_rows: pd.DataFrame, **fit_params
):
    """Fit an exact logistic regression and return its coefficients and test probabilities."""
    train_features, test_features = (
        brute_force.scale_features(rows, train_rows) for rows in (train_rows, test_rows)
    )
    coefficients = brute_force.fit_logistic(
        train_features, train_rows[LABEL], **fit_params
    )
    return coefficients, brute_force.logistic_probabilities(coefficients, test_features)


def assert_metrics_match_reference(
    metrics, train_rows: pd.DataFrame, test_rows: pd.DataFrame
):
    labels, (_, scores) = test_rows[LABEL], fit_reference_model(train_rows, test_rows)
    assert (metrics.train_rows, metrics.test_rows) == (len(train_rows), len(test_rows))
    assert metrics.test_frauds == labels.sum()
    assert metrics.log_loss == pytest.approx(
        brute_force.log_loss(labels, scores), rel=0.005
    )
    expected_auc = brute_force.auc(labels, scores) if labels.nunique() == 2 else None
    assert metrics.roc_auc == pytest.approx(expected_auc, abs=0.002)


def test_load_holdout_prunes_partitions_and_columns(spark, odd_dir):
    plan = get_physical_plan(inputs.load_holdout(spark, odd_dir).train.select("amount"))

    assert "ReadSchema: struct<amount:double>" in plan
    assert re.search(r"PartitionFilters: \[[^\]]*NOT is_test", plan)
