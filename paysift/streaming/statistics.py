"""Stateful streaming aggregations whose state stays small regardless of the input row count."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysift.functions.decisions import METRICS, is_scored
from paysift.operators.features import filter_usable_payments
from paysift.operators.profiling import class_profile
from paysift.operators.thresholds import (
    select_best_f1,
    score_histogram,
    sweep_thresholds,
)
from paysift.sources.sinks import read_or_empty
from paysift.streaming.runner import start_stream

STATE_PARTITIONS = 2


@dataclass(frozen=True)
class ClassProfileStream:
    """Maintains running statistics per feature and class. The state is 60 rows of moments."""

    spark: SparkSession
    output: str
    interval: str | None = None

    def start(self, payments: DataFrame) -> StreamingQuery:
        """Start or resume the query, overwriting the stored profile after every batch."""

        def write_batch(profile: DataFrame, _: int) -> None:
            profile.coalesce(1).write.parquet(
                f"{self.output}/profile", mode="overwrite"
            )

        profile = class_profile(
            filter_usable_payments(_with_state_partitions(payments))
        )
        return start_stream(
            profile, write_batch, self.output, self.interval, "complete"
        )

    def read(self) -> DataFrame:
        """Return the stored profile."""
        schema = (
            "class_label int, feature string, n_rows bigint, min_value double, max_value double,"
            " mean_value double, std_dev double"
        )
        return read_or_empty(self.spark, f"{self.output}/profile", schema)


@dataclass(frozen=True)
class BestThresholdStream:
    """Tracks each model's best threshold by F1. The state is at most 81 score bins per model."""

    spark: SparkSession
    output: str
    interval: str | None = None

    def start(self, scores: DataFrame) -> StreamingQuery:
        """Start or resume the query; each batch updates existing models and adds new ones."""

        def write_batch(histogram: DataFrame, _: int) -> None:
            best_thresholds = select_best_f1(sweep_thresholds(histogram)).selectExpr(
                "model_name",
                "tp + fp + fn + tn AS n_rows",
                "tp + fn AS n_fraud",
                "best_threshold",
                *METRICS,
            )
            best_thresholds.coalesce(1).write.parquet(
                f"{self.output}/thresholds", mode="overwrite"
            )

        histogram = score_histogram(_with_state_partitions(scores).filter(is_scored()))
        return start_stream(
            histogram, write_batch, self.output, self.interval, "complete"
        )

    def read(self) -> DataFrame:
        """Return the stored threshold and metrics for each model."""
        schema = (
            "model_name string, n_rows bigint, n_fraud bigint, best_threshold double,"
            " precision double, recall double, f1 double"
        )
        return read_or_empty(self.spark, f"{self.output}/thresholds", schema)


def _with_state_partitions(stream: DataFrame) -> DataFrame:
    """Rebind the stream to a new session with the caller's config but few shuffle partitions.

    A query's state partition count is fixed when it first starts, and every batch commits each
    partition. Map-side aggregation leaves few rows to shuffle, so a few partitions are enough.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    stream.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
