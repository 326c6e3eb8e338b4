"""Prepare unscaled features from raw payments for both training and scoring."""

from pyspark.sql import DataFrame

from paysift.functions.numeric import all_finite
from paysift.functions.payments import hour_of_cycle, is_usable
from paysift.schema import INPUTS


def with_hour(payments: DataFrame) -> DataFrame:
    """Add an ``hour`` column with the payment's hour in the daily cycle (0-23)."""
    return payments.withColumn("hour", hour_of_cycle())


def filter_usable_payments(payments: DataFrame) -> DataFrame:
    """Keep labelled payments whose inputs are all finite and add ``hour``. Does not deduplicate."""
    return with_hour(payments.filter(is_usable()))


def filter_scorable_payments(payments: DataFrame) -> DataFrame:
    """Keep payments whose inputs are all finite, labelled or not, and add ``hour``."""
    return with_hour(payments.filter(all_finite(*INPUTS)))
