"""Score JSON Lines request files as they arrive and write the responses as JSON."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.models.bundle import Bundle
from paysift.operators.monitoring import with_responses
from paysift.plans.score import RESPONSE_FIELDS, RESPONSE_SCHEMA
from paysift.runtime import cached, run_in_parallel
from paysift.sources.requests import parse_requests, format_rejection_reasons
from paysift.sources.sinks import read_or_empty, replace_partitions
from paysift.streaming.runner import IDS_PER_BATCH, start_on_text_files

# File format and schema of each sink.
_SINKS = {
    "requests": ("parquet", "line_id bigint, line_text string"),
    "answers": ("json", RESPONSE_SCHEMA.replace("request_id", "line_id")),
    "rejects": ("parquet", "line_id bigint, line_text string, reasons string"),
}


@dataclass(frozen=True)
class JsonLinesStream:
    """Processes each non-blank line as a separate request, without deduplication.

    Valid lines are written to ``requests`` and their responses to ``answers``; invalid lines go to
    ``rejects`` with their rejection reasons. Line IDs are derived from the batch, file and line
    position, so a retried batch overwrites its output with identical rows.
    """

    spark: SparkSession
    output: str
    interval: str | None = None

    def watch(self, folder: str, bundle: Bundle) -> StreamingQuery:
        """Start or resume scoring the files that arrive in a folder."""

        def score_batch(lines: DataFrame, batch_id: int) -> None:
            requests = lines.filter("trim(line_text) <> ''").select(
                (F.col("line_id") + batch_id * IDS_PER_BATCH).alias("line_id"),
                F.col("line_text").alias("body"),
            )
            responses = with_responses(parse_requests(requests), bundle).select(
                "line_id",
                F.col("body").alias("line_text"),
                "is_valid",
                *RESPONSE_FIELDS,
                format_rejection_reasons(),
            )
            with cached(responses):
                sink_dfs = {
                    "requests": responses.filter("is_valid").select(
                        "line_id", "line_text"
                    ),
                    "answers": responses.filter("is_valid").select(
                        "line_id", *RESPONSE_FIELDS
                    ),
                    "rejects": responses.filter("NOT is_valid").drop(
                        "is_valid", *RESPONSE_FIELDS
                    ),
                }
                run_in_parallel(
                    self.spark,
                    lambda item: self._write(*item, batch_id),
                    sink_dfs.items(),
                )

        return start_on_text_files(
            self.spark, folder, score_batch, self.output, self.interval
        )

    def read(self) -> DataFrame:
        """Return each processed line with its ``status`` and its response or rejection reasons."""
        requests, responses, rejects = (
            read_or_empty(self.spark, f"{self.output}/{sink}", schema, file_format)
            for sink, (file_format, schema) in _SINKS.items()
        )
        scored = requests.join(responses, "line_id").selectExpr(
            "line_id",
            "line_text",
            "'scored' AS status",
            "'' AS reasons",
            *RESPONSE_FIELDS,
        )
        rejected = rejects.withColumn("status", F.lit("rejected"))
        return scored.unionByName(rejected, allowMissingColumns=True)

    def _write(self, sink: str, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch_id", F.lit(batch_id))
        replace_partitions(
            batch_df, f"{self.output}/{sink}", "batch_id", file_format=_SINKS[sink][0]
        )
