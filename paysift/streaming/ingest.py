"""Append incoming CSV exports to the payments table with exactly-once semantics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.functions.payments import is_usable
from paysift.plans.ingest import payments_table
from paysift.schema import FRAUD, LABEL
from paysift.sources.exports import parse_exports
from paysift.sources.sinks import QuarantinedTable
from paysift.streaming.runner import IDS_PER_BATCH, start_on_text_files, start_stream


@dataclass(frozen=True)
class ExportStream:
    """Ingests whole files, each using its own header. A retried batch overwrites its old rows."""

    spark: SparkSession
    output: str
    interval: str | None = None

    @property
    def payments(self) -> QuarantinedTable:
        """The output table of accepted payments and quarantined lines."""
        return payments_table(self.spark, self.output)

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume ingesting export lines. Each file must arrive in a single micro-batch."""
        return start_stream(lines, self._load, self.output, self.interval)

    def watch(self, folder: str) -> StreamingQuery:
        """Start or resume ingesting CSV files as they arrive in a directory."""
        return start_on_text_files(
            self.spark, folder, self._load, self.output, self.interval
        )

    def read(self) -> DataFrame:
        """Return per-file counts of accepted lines, rejected lines, usable payments and frauds."""
        usable_label = F.when(is_usable(), F.col(LABEL)).alias(LABEL)
        accepted = self.payments.accepted().select(
            "file_name", F.expr("true AS ok"), usable_label
        )
        rejected = self.payments.rejected().selectExpr("file_name", "false AS ok")
        return (
            accepted.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.expr("count_if(ok) AS n_accepted"),
                F.expr("count_if(NOT ok) AS n_rejected"),
                F.expr(f"count({LABEL}) AS n_usable"),
                F.expr(f"count_if({LABEL} = {FRAUD}) AS n_fraud"),
            )
        )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        parsed = parse_exports(lines, first_id=batch_id * IDS_PER_BATCH)
        self.payments.replace_batch(parsed, "reason IS NULL", batch_id)
