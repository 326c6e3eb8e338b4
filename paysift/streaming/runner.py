"""Start streaming queries that write micro-batches with an idempotent ``foreachBatch`` function."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysift.runtime import cached
from paysift.sources.files import escape_glob
from paysift.sources.lines import read_lines

BATCH_BYTES_PER_CORE = 32 << 20
"""Parquet bytes per core to read in one micro-batch. Batches are cached, so must fit in memory."""

FILES_PER_BATCH = 10_000

IDS_PER_BATCH = 1 << 40
"""Size of the row ID range reserved for each batch, so IDs never collide across batches."""


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, bounded: bool = True
) -> DataFrame:
    """Return a stream of the Parquet files that arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bounded:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    return reader.parquet(folder)


def start_on_text_files(
    spark: SparkSession,
    folder: str,
    write_lines: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Run :func:`start_stream` on the numbered lines of complete text files arriving in a folder.

    Only the paths of new files are streamed, so a large file is still read in parallel.
    """

    def process_files(batch_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        if paths:
            write_lines(read_lines(spark, paths), batch_id)

    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(folder)
    )
    return start_stream(file_stream.select("path"), process_files, output, interval)


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream, or resume it from ``<output>/checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes the available data and terminates. Spark replays an unfinished batch after a failure.
    """

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_cached)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
