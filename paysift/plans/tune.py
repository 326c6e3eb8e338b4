"""Find a stored model's best decision threshold and record it in the model's metadata."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.decisions import METRICS
from paysift.models.bundle import Bundle, load_bundle, save_meta
from paysift.operators.thresholds import (
    MIN_THRESHOLD_PERCENT,
    select_best_f1,
    score_histogram,
    sweep_thresholds,
)
from paysift.runtime import materialize, create_small_dataframe
from paysift.schema import FEATURES, LABEL

logger = logging.getLogger(__name__)


class TuningResult(NamedTuple):
    """The bundle reloaded after tuning, and the number of rows used to tune it."""

    bundle: Bundle
    n_rows: int


def tune_threshold(
    labelled_df: DataFrame, bundle_folder: str, already_scaled: bool = False
) -> TuningResult:
    """Select the threshold that maximizes F1 on held-out data.

    The 80-row curve is written to ``threshold_curve`` in the bundle's folder. Any existing
    threshold is ignored, so a rerun produces the same metadata.
    """
    spark = labelled_df.sparkSession
    bundle = load_bundle(spark, bundle_folder)
    features = FEATURES if already_scaled else bundle.scaler.features_sql()
    probability = bundle.classifier.probability_column(features).alias("probability")
    # Add a zero-count bin so the curve covers every threshold even when the input is empty.
    empty_bin = create_small_dataframe(
        spark,
        [(MIN_THRESHOLD_PERCENT, 0, 0)],
        "bin int, n_fraud bigint, n_legitimate bigint",
    )
    histogram = score_histogram(
        labelled_df.select(LABEL, probability), keys=[]
    ).unionByName(empty_bin)
    curve = materialize(
        sweep_thresholds(histogram.withColumn("model_name", F.lit(bundle.name)))
    )

    sorted_curve = (
        curve.drop("model_name").coalesce(1).sortWithinPartitions("threshold")
    )
    sorted_curve.write.csv(
        f"{bundle_folder}/threshold_curve", mode="overwrite", header=True
    )
    best = select_best_f1(curve).first()
    tuned = bundle.tuned(
        best.best_threshold, {metric: best[metric] for metric in METRICS}
    )
    save_meta(spark, tuned, bundle_folder)
    logger.info(
        "tuned %s to %s: %s",
        bundle_folder,
        tuned.threshold,
        tuned.meta["tuned_metrics"],
    )
    return TuningResult(
        load_bundle(spark, bundle_folder), best.tp + best.fp + best.fn + best.tn
    )
