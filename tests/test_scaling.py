"""Tests for the hour feature, exact and approximate quantiles, and the robust scaler."""

import math

import numpy as np
import pandas as pd
import pytest

from paysift.operators.features import with_hour
from paysift.operators.ranking import RANGE_COLUMN, assign_range_buckets
from paysift.operators.scaling import scaling_quartiles
from paysift.queries.exploration import feature_quantiles_approx
from paysift.queries.preparation import robust_scale_fit_approx
from paysift.runtime import create_small_dataframe
from paysift.sources.tables import PAYMENTS
from tests import brute_force
from tests.samples import INF, NAN


def assert_near_rank(estimate, values, quantile):
    sorted_values = np.sort(values)
    n_values = len(values)
    min_rank = max(math.floor((quantile - 0.001) * n_values), 1)
    max_rank = min(math.ceil((quantile + 0.001) * n_values) + 1, n_values)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_hour_is_truncated_before_modulo_24(spark):
    cases = [
        (0, 0),
        (3599.9, 0),
        (3600, 1),
        (86_399, 23),
        (86_400, 0),
        (-1, 0),
        (-3600, 23),
    ]
    cases += [
        (-7201, 22),
        (3600 * 2.0**100, 16),
        (None, None),
        (NAN, None),
        (-INF, None),
    ]

    rows = with_hour(
        create_small_dataframe(spark, cases, "time_s double, expected int")
    ).collect()

    assert [row.hour for row in rows] == [row.expected for row in rows]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([1, 2, 3, 100, NAN, INF, None], (4, 2.5, 25.5)),
        ([7, 7, 7, 7], (4, 7.0, 1.0)),
        ([-0.0, 0.0, 8], (3, 0.0, 4.0)),
        ([None], (0, None, None)),
    ],
)
def test_center_and_scale(spark, amounts, expected):
    df = create_small_dataframe(
        spark, [(amount, 1) for amount in amounts], "amount double, hour int"
    )

    fitted = scaling_quartiles(df).where("feature = 'amount'").first()

    assert (fitted.n_values, fitted.center, fitted.scale) == expected


def test_range_buckets_stay_balanced_on_skewed_values(spark, monkeypatch):
    monkeypatch.setattr("paysift.operators.ranking.ROWS_PER_RANGE", 500)
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 50 = 0, id, 0.5d + id * 1e-15d) AS value"
    )

    bucketed = assign_range_buckets(skewed_df, "value").orderBy("value").toPandas()

    assert bucketed[RANGE_COLUMN].is_monotonic_increasing
    assert bucketed[RANGE_COLUMN].value_counts().max() < 3 * 500


def test_approximate_quartiles_stay_within_rank_error_bound(spark, small_dir):
    payments = with_hour(PAYMENTS.read(spark, small_dir)).toPandas()

    for row in robust_scale_fit_approx(spark, small_dir).collect():
        values = payments[row.feature][np.isfinite(payments[row.feature])]
        assert (row.n_values, row.scale) == (len(values), row.q3 - row.q1)
        for estimate, quantile in ((row.q1, 0.25), (row.center, 0.5), (row.q3, 0.75)):
            assert_near_rank(estimate, values, quantile)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approximate_feature_quantiles_stay_within_rank_error_bound(
    spark, folder, request
):
    data_dir = request.getfixturevalue(folder)
    usable = brute_force.usable(pd.read_parquet(PAYMENTS.path(data_dir)))

    rows = feature_quantiles_approx(spark, data_dir).collect()

    assert len(rows) == 30 * 2 * 7
    for row in rows:
        values = usable[row.feature][usable["class_label"] == row.class_label]
        assert row.n_values == len(values)
        assert_near_rank(row.estimate, values, row.percent / 100)
