"""Modelling experiments that fit and compare several logistic regressions.

The fits within an experiment are independent and are submitted concurrently.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.decisions import exact_metrics, log_loss
from paysift.functions.payments import WEEK_SECONDS, elapsed_periods
from paysift.models.bundle import Bundle, save_bundle
from paysift.models.packed import packed_by, packed_segments, with_scaling
from paysift.models.sample import Sample
from paysift.models.training import (
    EXAMPLE_BYTES,
    FRAUD_WEIGHT,
    Examples,
    LargeExamples,
    Logistic,
    examples_of,
    is_large,
)
from paysift.operators.metrics import CONFUSION_CELLS, evaluate
from paysift.operators.oversampling import minority_label, synthetic_rows
from paysift.operators.prediction import predictions, routed_predictions
from paysift.operators.scaling import SCALED_FEATURES, FeatureValueCounts
from paysift.operators.splitting import stratified_folds
from paysift.plans.prepare import Holdout
from paysift.plans.score import get_latest_arrival_day, received_before
from paysift.plans.train import fit_bundle, model_folder
from paysift.runtime import (
    cached,
    run_in_parallel,
    materialize,
    create_small_dataframe,
    materialize_as_parquet,
)
from paysift.schema import CLASSES, FEATURES, FRAUD, LABEL, SEED, ClassSizes
from paysift.sources.requests import valid_requests

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
FOLDS = 5
TEST_DAYS = 7

PACKED_GAP_BYTES = 20
"""Approximate memory per packed synthetic row: its interpolation gap and its share of a segment."""


def compare_imbalance_strategies(
    holdout: Holdout, fraud_weight: float = FRAUD_WEIGHT, recall: float = 1.0
) -> DataFrame:
    """Compare test metrics with class weighting, oversampling, both and neither."""
    train_df = holdout.scaled_train
    sizes = holdout.train_sizes
    synthetic = synthetic_rows(train_df, sizes, recall=recall)
    unweighted = Logistic()
    weighted = Logistic(fraud_weight=fraud_weight)
    with examples_of(train_df, sizes) as real, _balanced_examples(
        train_df, synthetic, sizes
    ) as balanced:
        strategies = {
            "none": (unweighted, real),
            "weighted": (weighted, real),
            "oversampled": (unweighted, balanced),
            "both": (weighted, balanced),
        }
        bundles = run_in_parallel(
            train_df.sparkSession,
            lambda name: fit_bundle(*strategies[name], holdout.scaler).named(name),
            strategies,
        )
    train_counts = {
        name: sum(examples.sizes.values()) for name, (_, examples) in strategies.items()
    }
    return _evaluate_bundles(holdout, bundles, train_counts).select(
        F.col("bundle_name").alias("strategy"),
        "train_rows",
        "test_rows",
        "test_frauds",
        *CONFUSION_CELLS,
        exact_metrics()["f1"].alias("f1"),
        "roc_auc",
    )


def penalty_search(
    holdout: Holdout, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return the minimised ``objective``, L2 weight norm and test log loss for each ``c``."""
    spark = holdout.train.sparkSession
    with examples_of(holdout.scaled_train, holdout.train_sizes) as examples:
        bundles = run_in_parallel(
            spark,
            lambda c: fit_bundle(Logistic(c), examples, holdout.scaler),
            penalties,
        )

    def aggregate_by_model(df: DataFrame, metric: Column) -> dict[int, float]:
        exploded_df = df.selectExpr(
            "*", f"explode(sequence(0, {len(bundles) - 1})) AS model"
        )
        scored_df = routed_predictions(exploded_df, "model", dict(enumerate(bundles)))
        return dict(scored_df.groupBy("model").agg(metric).collect())

    # The unclipped loss that training minimises, in a form that is stable for extreme log odds.
    loss_sql = (
        f"greatest((1 - 2 * {LABEL}) * log_odds, 0d) + log1p(exp(-abs(log_odds)))"
    )
    train_losses = aggregate_by_model(holdout.train, F.expr(f"sum({loss_sql})"))
    test_losses = aggregate_by_model(
        holdout.test, F.avg(log_loss(LABEL, f"1 - {LABEL}"))
    )
    split_sizes = sum(holdout.train_sizes.values()), sum(holdout.test_sizes.values())
    norms = [math.hypot(*bundle.classifier.weights) for bundle in bundles]
    return create_small_dataframe(
        spark,
        [
            (
                c,
                *split_sizes,
                c * train_losses[i] + norms[i] ** 2 / 2,
                norms[i],
                test_losses.get(i),
            )
            for i, c in enumerate(penalties)
        ],
        "c double, train_rows bigint, test_rows bigint, objective double, weight_norm double,"
        " test_log_loss double",
    )


def out_of_fold_scores(
    usable_df: DataFrame, n_folds: int = FOLDS, recall: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Return each payment's ``fold`` and its probability from the model fitted on the other folds.

    The scaler and synthetic rows are derived from the training folds only, to avoid data leakage.
    Large training sets share one packed copy of the payments, each applying its own scaler.
    """
    with cached(usable_df.select("txn_id", LABEL, *SCALED_FEATURES)) as projected_df:
        fold_col = stratified_folds(projected_df, n_folds, seed)
        feature_counts = FeatureValueCounts(projected_df, fold_col)
    train_folds = {
        fold: set(feature_counts.parts) - {fold} for fold in feature_counts.parts
    }
    use_packed = all(
        is_large(_balanced(feature_counts.sizes(folds)))
        for folds in train_folds.values()
    )
    df = usable_df.select("txn_id", *FEATURES, LABEL, fold_col.alias("fold"))
    df = df if use_packed else materialize_as_parquet(df, "fold")
    matrices = packed_by(df, "fold")
    minority_labels = {
        minority_label(feature_counts.sizes(folds)) for folds in train_folds.values()
    }
    minority_df = materialize(df.filter(F.col(LABEL).isin(*minority_labels)))

    def fit_excluding_fold(fold: int) -> Bundle:
        scaler = feature_counts.scaler(train_folds[fold])
        sizes = feature_counts.sizes(train_folds[fold])
        train_df, bases = (
            scaler.apply(source.filter(F.col("fold") != fold))
            for source in (df, minority_df)
        )
        synthetic = synthetic_rows(bases, sizes, recall=recall, seed=seed)
        if use_packed:
            real_matrices = with_scaling(matrices.filter(F.col("fold") != fold), scaler)
            balanced = _balanced_matrices(
                train_df, real_matrices, synthetic, bases, sizes
            )
        else:
            balanced = _balanced_examples(train_df, synthetic, sizes)
        with balanced as examples:
            return fit_bundle(Logistic(), examples, scaler)

    cached_bytes = max(feature_counts.sizes().values()) * (
        PACKED_GAP_BYTES if use_packed else 2 * EXAMPLE_BYTES
    )
    with cached(matrices):
        fitted = run_in_parallel(
            usable_df.sparkSession, fit_excluding_fold, train_folds, cached_bytes
        )
    bundles = dict(zip(train_folds, fitted, strict=True))
    return routed_predictions(df, "fold", bundles).select(
        "txn_id", LABEL, "fold", "probability"
    )


def walk_forward(usable_df: DataFrame) -> DataFrame:
    """Run walk-forward validation, evaluating each week with a model fitted on all earlier weeks.

    Weeks whose history is missing a class are skipped. The data is written once, partitioned by
    week, so each fit reads only its training weeks.
    """
    week_col = elapsed_periods(WEEK_SECONDS).alias("week")
    df = materialize_as_parquet(usable_df.select(*FEATURES, LABEL, week_col), "week")
    feature_counts = FeatureValueCounts(df, F.col("week"))
    train_weeks = {
        week: feature_counts.parts[:i] for i, week in enumerate(feature_counts.parts)
    }
    test_weeks = [
        week
        for week in train_weeks
        if all(feature_counts.sizes(train_weeks[week]).values())
    ]

    def fit_before_week(week: int) -> Bundle:
        scaler = feature_counts.scaler(train_weeks[week])
        sizes = feature_counts.sizes(train_weeks[week])
        with examples_of(
            scaler.apply(df.filter(F.col("week") < week)), sizes
        ) as examples:
            return fit_bundle(Logistic(), examples, scaler)

    cached_bytes = sum(feature_counts.sizes().values()) * EXAMPLE_BYTES
    fitted = run_in_parallel(
        usable_df.sparkSession, fit_before_week, test_weeks, cached_bytes
    )
    bundles = dict(zip(test_weeks, fitted, strict=True))
    train_counts = create_small_dataframe(
        usable_df.sparkSession,
        [
            (week, sum(feature_counts.sizes(train_weeks[week]).values()))
            for week in test_weeks
        ],
        "week bigint, train_rows bigint",
    )
    metrics = evaluate(routed_predictions(df, "week", bundles), ["week"])
    return train_counts.join(metrics, "week").selectExpr(
        "week",
        "train_rows",
        "n_fraud + n_legitimate AS test_rows",
        "n_fraud AS test_frauds",
        "log_loss",
        "roc_auc",
    )


def retrain_with_outcomes(
    usable_df: DataFrame,
    requests: DataFrame,
    outcomes: DataFrame,
    live_bundle: Bundle,
    output_dir: str,
) -> DataFrame:
    """Retrain on the history plus requests with a known outcome, and compare with the live bundle.

    Requests from the last seven days form the test set. The new bundle is saved without threshold
    tuning.
    """
    is_test = ~received_before(get_latest_arrival_day(requests) + 1 - TEST_DAYS)
    labelled_df = (
        valid_requests(requests)
        .select("request_id", *FEATURES, is_test.alias("is_test"))
        .dropDuplicates(["request_id"])
        .join(outcomes.select("request_id", LABEL), "request_id")
    )
    history_df = usable_df.selectExpr(*FEATURES, LABEL, "false AS is_test")
    holdout = Holdout.of_marked(history_df.unionByName(labelled_df.drop("request_id")))
    with examples_of(holdout.scaled_train, holdout.train_sizes) as examples:
        retrained_bundle = fit_bundle(Logistic(), examples, holdout.scaler)
    save_bundle(usable_df.sparkSession, retrained_bundle, model_folder(output_dir))

    bundles = [retrained_bundle.named("retrained"), live_bundle.named("live")]
    train_counts = {"retrained": sum(holdout.train_sizes.values()), "live": 0}
    return _evaluate_bundles(holdout, bundles, train_counts).selectExpr(
        "bundle_name AS model",
        "train_rows",
        "test_rows",
        "test_frauds",
        "log_loss",
        "roc_auc",
    )


def _balanced_examples(
    real: DataFrame, synthetic: DataFrame, real_sizes: ClassSizes
) -> AbstractContextManager[Examples]:
    """Combine real and synthetic rows into a class-balanced set of examples."""
    return examples_of(_union_examples(real, synthetic), _balanced(real_sizes))


@contextmanager
def _balanced_matrices(
    real: DataFrame,
    real_matrices: DataFrame,
    synthetic: DataFrame,
    bases: DataFrame,
    real_sizes: ClassSizes,
) -> Iterator[LargeExamples]:
    """Yield balanced examples from pre-packed real rows, adding only synthetic gaps and segments."""
    label = minority_label(real_sizes)
    sizes = _balanced(real_sizes)
    endpoints = bases.filter(F.col(LABEL) == label)
    with cached(packed_segments(synthetic, endpoints, real_sizes[label])) as segments:
        matrices = real_matrices.unionByName(segments, allowMissingColumns=True)
        yield LargeExamples(
            _union_examples(real, synthetic),
            matrices,
            sizes,
            Sample.of(matrices, sizes),
        )


def _union_examples(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    return real.selectExpr(*FEATURES, LABEL).union(
        synthetic.selectExpr(*FEATURES, LABEL)
    )


def _balanced(sizes: ClassSizes) -> ClassSizes:
    return dict.fromkeys(CLASSES, max(sizes.values()))


def _evaluate_bundles(
    holdout: Holdout, bundles: Sequence[Bundle], train_counts: Mapping[str, int]
) -> DataFrame:
    """Return one row per bundle with split sizes and metrics, even if the test set is empty."""
    test_sizes = sum(holdout.test_sizes.values()), holdout.test_sizes[FRAUD]
    split_sizes = create_small_dataframe(
        holdout.test.sparkSession,
        [(bundle.name, train_counts[bundle.name], *test_sizes) for bundle in bundles],
        "bundle_name string, train_rows bigint, test_rows bigint, test_frauds bigint",
    )
    metrics = evaluate(predictions(holdout.test, bundles, [LABEL]), ["bundle_name"])
    return split_sizes.join(metrics, "bundle_name", "left").fillna(
        0, list(CONFUSION_CELLS)
    )
