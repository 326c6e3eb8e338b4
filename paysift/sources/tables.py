"""Definitions of the seven tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysift.schema import INPUTS, double_columns_ddl


@dataclass(frozen=True)
class Table:
    """A table's name and explicit schema, which avoids schema inference on every read."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


PAYMENTS = Table(
    "card_transactions",
    f"txn_id bigint, merchant_id bigint, {double_columns_ddl(INPUTS)}, class_label int",
)
"""Labelled payments. ``txn_id`` is unique; any other value may be null, NaN or infinite."""

EXPORT_LINES = Table("csv_lines", "file_name string, line_no bigint, line_text string")
"""Raw lines from CSV exports of labelled payments; line 1 of each file is its header."""

REQUESTS = Table(
    "score_requests",
    "request_id bigint, merchant_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz,"
    " body string",
)
"""Scoring requests with raw JSON bodies. Rows that share a ``request_id`` are exact duplicates."""

REPORTS = Table(
    "outcome_reports",
    "report_id bigint, request_id bigint, reported_at timestamp_ntz, class_label int",
)
"""Delayed outcome labels for requests. Rows that share a ``report_id`` are exact duplicates."""

SCORES = Table(
    "holdout_scores",
    "txn_id bigint, model_name string, probability double, class_label int",
)
"""Predictions from earlier models on holdout payments, one row per payment and model."""

BUNDLES = Table(
    "model_bundles",
    """bundle_name string,
    saved_at timestamp_ntz,
    scaler struct<amount_center double, amount_scale double, hour_center double, hour_scale double>,
    classifier struct<kind string, intercept double, weights array<double>,
        nodes array<struct<tree_no int, node_no int, feature_no int, cut double,
            left_no int, right_no int, leaf double>>>,
    meta struct<model_name string,
        metrics struct<f1 double, precision double, recall double, roc_auc double>,
        best_threshold double,
        tuned_metrics struct<f1 double, precision double, recall double>>""",
)
"""A small table of saved model bundles. Missing artifacts are null."""

COSTS = Table(
    "merchant_costs", "merchant_id bigint, review_cost double, chargeback_fee double"
)
"""Each merchant's cost in euros per alert and per missed fraud; ``merchant_id`` is unique."""
