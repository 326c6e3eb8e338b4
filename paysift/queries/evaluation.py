"""Queries that evaluate models from their scores on held-out payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.decisions import rounded_metrics
from paysift.functions.numeric import round_half_even
from paysift.operators import calibration, curves, metrics, thresholds
from paysift.plans import train
from paysift.queries import inputs
from paysift.sources.tables import COSTS, PAYMENTS


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by actual and predicted class for each model."""
    return metrics.confusion_cells(metrics.confusion(inputs.scores(spark, data_dir)))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for fraud, flagging probabilities above 0.5."""
    return metrics.confusion(inputs.scores(spark, data_dir)).withColumns(
        rounded_metrics()
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class metrics, accuracy, and macro and weighted averages."""
    return metrics.class_report(metrics.confusion(inputs.scores(spark, data_dir)))


def metric_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate standard errors for precision, recall and F1, as held-out fraud cases are few."""
    return metrics.standard_errors(metrics.confusion(inputs.scores(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return metrics.evaluate(inputs.scores(spark, data_dir)).select(
        "model_name",
        "n_fraud",
        "n_legitimate",
        F.col("roc_auc").alias("roc_auc_exact"),
        round_half_even("roc_auc").alias("roc_auc"),
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC with bounds at most 0.002 apart, without ranking the scores."""
    return curves.bounded_auc(inputs.scores(spark, data_dir))


def roc_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC with a 95% confidence interval to quantify sampling noise."""
    return curves.auc_intervals(inputs.scores(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the models by F1, mark the best and write the comparison as CSV."""
    return train.publish_leaderboard(
        inputs.scores(spark, data_dir), inputs.folder(spark, output)
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model by F1 in a single scan; return no rows if none has a true positive."""
    ranked = metrics.rank_models(binary_metrics(spark, data_dir))
    return ranked.filter("is_best").select("model_name", "f1", "precision", "recall")


def metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and merchant, grouping unmatched scores under a null merchant."""
    merchants = PAYMENTS.read(spark, data_dir).select("txn_id", "merchant_id")
    scores = inputs.scores(spark, data_dir).join(merchants, "txn_id", "left")
    return metrics.scorecard(scores, ["model_name", "merchant_id"])


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model pair's errors on the same payments differ significantly."""
    return metrics.pairwise_agreement(inputs.scores(spark, data_dir))


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return curves.score_curves(inputs.scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's area under the precision-recall curve and best F1 at any threshold."""
    return curves.average_precision(inputs.scores(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's threshold and recall under four false positive budgets."""
    return curves.operating_points(inputs.scores(spark, data_dir))


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed fraud rate in ten score bins."""
    return calibration.reliability_table(inputs.scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from each model's scores to observed fraud rates."""
    return calibration.isotonic_calibration(inputs.scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's counts and metrics at the 80 thresholds from 0.10 to 0.89."""
    return thresholds.sweep_thresholds(
        thresholds.score_histogram(inputs.scores(spark, data_dir))
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's F1-maximizing threshold, along with its F1 at the default threshold."""
    return thresholds.best_thresholds(inputs.scores(spark, data_dir))


def apply_threshold_and_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score a fraud flag at its model's best threshold, and a risk level."""
    return thresholds.apply_best_thresholds(inputs.scores(spark, data_dir))


def amount_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum detected fraud, missed fraud and blocked spending at each threshold, in euros."""
    payments = PAYMENTS.read(spark, data_dir)
    return thresholds.sum_amounts_by_threshold(inputs.scores(spark, data_dir), payments)


def cheapest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold per model that minimizes review, missed fraud and chargeback costs."""
    payments = PAYMENTS.read(spark, data_dir)
    costs = COSTS.read(spark, data_dir)
    return thresholds.find_min_cost_thresholds(
        inputs.scores(spark, data_dir), payments, costs
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model with its threshold retuned daily on data from earlier days."""
    return thresholds.backtest(
        inputs.scores(spark, data_dir), PAYMENTS.read(spark, data_dir)
    )
