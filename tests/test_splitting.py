"""Tests for stratified train/test splits and cross-validation folds."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysift.operators.splitting import (
    stratified_folds,
    stratified_split,
    allocate_train_sizes,
)
from paysift.queries import preparation
from tests import brute_force, samples
from tests.compare import get_physical_plan, collect_sorted_rows


def make_labelled_rows(spark, n_legitimate, n_fraud):
    return spark.range(n_legitimate + n_fraud).selectExpr(
        "id * 4096 - 99999 AS txn_id", f"int(id < {n_fraud}) AS class_label"
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((8, 3), (6, 2)),
        ((284_315, 492), (227_451, 394)),
        ((2, 2), (2, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_train_sizes_match_known_values(sizes, expected):
    assert allocate_train_sizes(dict(enumerate(sizes))) == dict(enumerate(expected))


@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_train_sizes_sum_to_target_and_preserve_class_ratio(n_legitimate, n_fraud):
    n_total = n_legitimate + n_fraud
    n_train = n_total - (n_total + 4) // 5

    train_sizes = allocate_train_sizes({0: n_legitimate, 1: n_fraud})

    assert sum(train_sizes.values()) == n_train
    assert 2 * abs(train_sizes[1] * n_total - n_fraud * n_train) <= n_total


@pytest.mark.parametrize("sizes", [(8, 3), (2, 2), (284_315, 492)])
def test_train_and_test_counts_match_allocated_sizes(spark, sizes):
    df = make_labelled_rows(spark, *sizes)

    split = stratified_split(df)

    assert split.train_sizes == allocate_train_sizes(dict(enumerate(sizes)))
    for condition, expected in (
        (~split.is_test, split.train_sizes),
        (split.is_test, split.test_sizes),
    ):
        counts = dict(df.where(condition).groupBy("class_label").count().collect())
        assert {0: 0, 1: 0} | counts == expected


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_rows(spark, 500, 40)

    def collect_splits(input_df, seed):
        return collect_sorted_rows(
            input_df.select("txn_id", stratified_split(input_df, seed=seed).side)
        )

    assert (
        collect_splits(df, 42)
        == collect_splits(df.repartition(7), 42)
        != collect_splits(df, 43)
    )


def test_subdividing_oversized_buckets_preserves_fold_assignments(spark, monkeypatch):
    df = make_labelled_rows(spark, 3_000, 40)
    expected = collect_sorted_rows(df.withColumn("fold", stratified_folds(df, 5)))
    monkeypatch.setattr("paysift.operators.splitting.SLOT_BITS", 3)
    monkeypatch.setattr("paysift.operators.splitting.MAX_SORTED_TICKETS", 20)

    assert (
        collect_sorted_rows(df.withColumn("fold", stratified_folds(df, 5))) == expected
    )


def test_holdout_rate_is_uniform_across_id_ranges(spark):
    df = make_labelled_rows(spark, 100_000, 100)
    split_df = df.withColumn("is_test", stratified_split(df).is_test)

    is_test = split_df.orderBy("txn_id").toPandas()["is_test"].to_numpy()

    assert "Exchange" not in get_physical_plan(split_df)
    for holdout_rates in (
        is_test.reshape(10, -1).mean(axis=1),
        is_test.reshape(-1, 10).mean(axis=0),
    ):
        assert holdout_rates == pytest.approx(0.2, abs=0.015)


def test_split_rejects_class_with_single_row(spark):
    with pytest.raises(ValueError, match="two rows"):
        stratified_split(make_labelled_rows(spark, 10, 1))


def test_split_query_covers_exactly_the_usable_payments(spark, odd_dir):
    usable = brute_force.usable(samples.edge_case_payments())

    result = preparation.stratified_split(spark, odd_dir).toPandas()

    assert sorted(result["txn_id"]) == list(usable.index)
    assert (result["split"] == "test").sum() == math.ceil(len(usable) / 5)


@pytest.mark.parametrize("sizes", [(40_003, 17), (9, 3)])
def test_fold_sizes_differ_by_at_most_one_row_per_class(spark, sizes):
    df = make_labelled_rows(spark, *sizes)

    folds_df = df.withColumn("fold", stratified_folds(df, 5))

    counts_df = (
        folds_df.groupBy("class_label").pivot("fold", [1, 2, 3, 4, 5]).count().fillna(0)
    )
    for label, *fold_sizes in counts_df.collect():
        assert sum(fold_sizes) == sizes[label]
        assert max(fold_sizes) - min(fold_sizes) <= 1
