"""Input readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from paysift.functions.decisions import is_scored
from paysift.models.bundle import Bundle, load_live_bundle
from paysift.operators.features import filter_usable_payments
from paysift.operators.scaling import FeatureValueCounts
from paysift.plans.prepare import Holdout
from paysift.runtime import scratch_folder, repartition_if_needed
from paysift.schema import ClassSizes
from paysift.sources.tables import BUNDLES, EXPORT_LINES, PAYMENTS, REQUESTS, SCORES


def read_usable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled payments whose inputs are all finite, adding the hour column."""
    return filter_usable_payments(PAYMENTS.read(spark, data_dir))


def read_repartitioned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable payments, repartitioning if needed to parallelize expensive per-row work."""
    return filter_usable_payments(repartition_if_needed(PAYMENTS.read(spark, data_dir)))


def read_scaled_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ClassSizes]:
    """Fit a scaler on all usable payments and return the scaled rows and their class sizes."""
    payments = read_usable_payments(spark, data_dir)
    value_counts = FeatureValueCounts(payments)
    return value_counts.scaler().apply(payments), value_counts.sizes()


def load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Split the usable payments, reusing the test set that earlier models were evaluated on."""
    return Holdout.of_ids(PAYMENTS.read(spark, data_dir), SCORES.read(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the held-out scores that have a label and a probability in [0, 1]."""
    return SCORES.read(spark, data_dir).filter(is_scored())


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw requests, repartitioning if needed to parallelize parsing."""
    return repartition_if_needed(REQUESTS.read(spark, data_dir))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines, repartitioning if needed to parallelize parsing."""
    return repartition_if_needed(EXPORT_LINES.read(spark, data_dir))


def live(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the latest complete bundle, raising LookupError if there is none."""
    return load_live_bundle(BUNDLES.read(spark, data_dir))


def folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new temporary folder."""
    return output or scratch_folder(spark, "output")
