"""Queries that profile labelled payments and compare fraudulent with legitimate ones."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import profiling
from paysift.plans import ingest
from paysift.queries import inputs
from paysift.sources.tables import PAYMENTS


def dataset_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a one-row summary of class balance, mean amounts and top features."""
    return ingest.write_summary(
        PAYMENTS.read(spark, data_dir), inputs.folder(spark, output)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column's missing and non-finite values, range, mean and spread."""
    return profiling.column_profile(PAYMENTS.read(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and legitimate payments overall, by hour, by day and by merchant."""
    return profiling.class_balance(inputs.read_usable_payments(spark, data_dir))


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact quartiles, minimum and maximum of payment amounts per class."""
    return profiling.amount_by_class(inputs.read_usable_payments(spark, data_dir))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by correlation with the fraud label, marking the top and bottom five."""
    return profiling.label_correlation(inputs.read_usable_payments(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features most negatively and five most positively correlated with fraud."""
    return label_correlation(spark, data_dir).filter("top_negative OR top_positive")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return profiling.feature_correlations(inputs.read_usable_payments(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's univariate class separation by exact AUC and KS distance."""
    return profiling.feature_separation(
        inputs.read_repartitioned_payments(spark, data_dir)
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate seven quantiles per feature and class, with at most 0.1% rank error."""
    return profiling.feature_quantiles(
        inputs.read_repartitioned_payments(spark, data_dir)
    )


def component_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of the anonymized components, with a bin width of 0.5."""
    return profiling.component_histograms(inputs.read_usable_payments(spark, data_dir))
