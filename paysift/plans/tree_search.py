"""Grid-search random forest and boosted tree hyperparameters for the best validation F1."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.decisions import METRICS, rounded_metrics
from paysift.models.bundle import Bundle, save_bundle
from paysift.models.training import FRAUD_WEIGHT, Boosting, Forest, examples_of, fit_all
from paysift.operators.prediction import ensemble_size_curve
from paysift.operators.splitting import stratified_split
from paysift.plans.prepare import Holdout
from paysift.plans.train import write_comparison
from paysift.runtime import cached, materialize, create_small_dataframe
from paysift.schema import FEATURES, LABEL, SEED

TREE_COUNTS = (10, 25, 50, 100)

PARAM_GRID = (
    *[
        Boosting(
            max_depth=max_depth, learning_rate=learning_rate, fraud_weight=fraud_weight
        )
        for max_depth in (6, 3)
        for learning_rate in (0.1, 0.4)
        for fraud_weight in (1.0, FRAUD_WEIGHT)
    ],
    *[
        Forest(max_depth=max_depth, fraud_weight=fraud_weight)
        for max_depth in (10, 6)
        for fraud_weight in (1.0, FRAUD_WEIGHT)
    ],
)
"""The default candidates and nearby configurations, each with the full number of trees."""


def search_tree_settings(
    payments: DataFrame,
    output: str,
    grid: Sequence[Forest | Boosting] = PARAM_GRID,
    tree_counts: Sequence[int] = TREE_COUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Return validation metrics for each configuration; ``is_best`` marks one per model type.

    The validation set is split from the standard training set, so the test set stays unseen.
    Smaller tree counts are evaluated on the first trees of each ensemble, without refitting. Ties
    in F1 go to the lower log loss. The best model of each type is saved as a bundle under ``best``.
    """
    spark = payments.sparkSession
    with cached(payments.select("txn_id", LABEL)) as ids:
        is_train = ~stratified_split(ids, seed=seed).is_test
        is_validation = stratified_split(ids.filter(is_train), seed=seed + 1).is_test
    train = payments.filter(is_train).select("txn_id", *FEATURES, LABEL)
    holdout = Holdout.of_marked(train.withColumn("is_test", is_validation))
    with examples_of(
        holdout.scaled_train, holdout.train_sizes, fixed_layout=True
    ) as examples:
        models = fit_all(grid, examples)

    bundles = [
        Bundle.untuned(str(i), model, holdout.scaler) for i, model in enumerate(models)
    ]
    params_df = create_small_dataframe(
        spark,
        [
            (
                str(i),
                learner.name,
                learner.max_depth,
                count,
                _learning_rate(learner),
                learner.fraud_weight,
            )
            for i, learner in enumerate(grid)
            for count in {min(count, learner.n_trees) for count in tree_counts}
        ],
        "bundle_name string, model_name string, max_depth int, n_trees int, learning_rate double,"
        " fraud_weight double",
    )
    sort_keys = [F.desc("f1"), "log_loss", "n_trees", "bundle_name"]
    rank = F.row_number().over(Window.partitionBy("model_name").orderBy(*sort_keys))
    results = materialize(
        params_df.join(
            ensemble_size_curve(holdout.test, bundles), ["bundle_name", "n_trees"]
        )
        .withColumns(rounded_metrics())
        .withColumn("is_best", rank == 1)
    )

    for best in results.filter("is_best").collect():
        i = int(best.bundle_name)
        bundle = Bundle.untuned(
            best.model_name,
            models[i].first_trees(best.n_trees),
            holdout.scaler,
            metrics={metric: best[metric] for metric in METRICS},
            params=asdict(replace(grid[i], n_trees=best.n_trees)),
        )
        save_bundle(spark, bundle, f"{output}/best/{best.model_name}")
    comparison = results.orderBy(*sort_keys).select(
        *params_df.columns[1:], "tp", "fp", "fn", *METRICS, "log_loss", "is_best"
    )
    write_comparison(comparison, output)
    return comparison


def _learning_rate(learner: Forest | Boosting) -> float | None:
    return learner.learning_rate if isinstance(learner, Boosting) else None
