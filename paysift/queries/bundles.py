"""Queries that apply stored models to labelled payments and inspect the models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysift.functions.decisions import default_flag
from paysift.models.bundle import filter_complete_bundles, map_bundle_groups
from paysift.models.classifiers import BOOSTED_TREES, RANDOM_FOREST
from paysift.operators import explanation, prediction
from paysift.operators.features import filter_scorable_payments
from paysift.plans import registry
from paysift.queries import inputs
from paysift.runtime import repartition_if_needed
from paysift.sources.tables import BUNDLES, PAYMENTS


def model_bundle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each bundle to a folder, reload it, and report missing parts or scoring results."""
    bundles_df = BUNDLES.read(spark, data_dir)
    payments = inputs.read_repartitioned_payments(spark, data_dir)
    return registry.export_bundles(bundles_df, payments, inputs.folder(spark, output))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scorable payment's fraud probability and default label per complete bundle."""
    payments = filter_scorable_payments(
        repartition_if_needed(PAYMENTS.read(spark, data_dir))
    )
    score = partial(prediction.predictions, payments, keep=["txn_id"])
    return map_bundle_groups(
        filter_complete_bundles(BUNDLES.read(spark, data_dir)), score
    ).select(
        "bundle_name",
        "txn_id",
        "probability",
        default_flag().cast("int").alias("predicted"),
    )


def evaluate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each complete bundle on the usable payments, at 0.5 and at its stored threshold."""
    evaluate = partial(
        prediction.evaluate_bundles, inputs.read_repartitioned_payments(spark, data_dir)
    )
    return map_bundle_groups(
        filter_complete_bundles(BUNDLES.read(spark, data_dir)), evaluate
    )


def ensemble_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and errors by number of trees for each stored tree ensemble."""
    bundles_df = filter_complete_bundles(BUNDLES.read(spark, data_dir))
    ensembles = bundles_df.filter(
        bundles_df["classifier.kind"].isin(RANDOM_FOREST, BOOSTED_TREES)
    )
    compute_curve = partial(
        prediction.ensemble_size_curve,
        inputs.read_repartitioned_payments(spark, data_dir),
    )
    return map_bundle_groups(ensembles, compute_curve)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance as the drop in the live model's AUC when it is permuted."""
    payments = inputs.read_repartitioned_payments(spark, data_dir)
    return explanation.permutation_importance(payments, inputs.live(spark, data_dir))
