"""Read text files with line numbers, without forcing any file into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.ranking import block_offsets, sum_before
from paysift.runtime import broadcast_if_small, materialize


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each line with its ``file_name``, 1-based ``line_no`` and unique 0-based ``line_id``.

    Lines are numbered within each file split, then offset by the line counts of the preceding
    splits. Both scans read the same splits in the same order, so their numbering is consistent.
    """
    lines = spark.read.text(paths).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS piece",
        "_metadata.file_modification_time AS modified_at",
        "monotonically_increasing_id() AS running_no",
        "value AS line_text",
    )
    splits = materialize(
        lines.groupBy("file_name", "piece").agg(
            F.min("running_no").alias("first_no"), F.count("*").alias("n_lines")
        )
    )
    n_splits = splits.count()
    line_counts = splits.groupBy("file_name").agg(F.sum("n_lines").alias("length"))
    line_offset = sum_before("n_lines", ["file_name"], "piece") - F.col("first_no")
    offsets = splits.withColumn("shift", line_offset).join(
        block_offsets(line_counts, "file_name", "length", at_most=n_splits), "file_name"
    )
    return lines.join(
        broadcast_if_small(offsets, n_splits), ["file_name", "piece"]
    ).selectExpr(
        "file_name",
        "running_no + shift + 1 AS line_no",
        "line_text",
        "length_before + running_no + shift AS line_id",
        "modified_at",
    )
