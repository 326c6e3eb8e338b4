"""Check the nearest-neighbour join against an exact all-pairs search."""

import numpy as np
import pandas as pd
import pytest
from paysift.queries import preparation

RNG = np.random.default_rng(0)

POINT_CLOUDS = {
    "clusters": RNG.normal(size=(150, 8)) + 20 * RNG.integers(3, size=(150, 1)),
    "a grid full of ties": RNG.integers(4, size=(150, 3)).astype(float),
    "a third are copies": np.vstack([RNG.normal(size=(100, 5)), np.full((50, 5), 0.3)]),
    "all are copies": np.ones((60, 4)),
    "far from the origin": 1e9 + RNG.normal(size=(80, 4)),
    "wild outliers": np.vstack([RNG.normal(size=(70, 4)), [[1e150] * 4, [-1e12] * 4]]),
    "fewer than six": RNG.normal(size=(4, 3)),
    "alone": np.zeros((1, 3)),
}


def test_approximate_neighbors_stay_within_error_bounds_on_small_class(
    spark, small_dir
):
    exact = preparation.minority_neighbors(spark, small_dir).toPandas()

    approx = preparation.minority_neighbors_approx(spark, small_dir).toPandas()

    kth_distance = exact.groupby("txn_id")["distance"].max()
    assert len(approx) == len(exact)
    assert 0.95 <= (approx["distance"] <= approx["txn_id"].map(kth_distance)).mean() < 1
    assert approx["distance"].sum() <= 1.02 * exact["distance"].sum()
