"""Replay stored tables through a streaming job to backfill its output or test a change."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.runtime import fingerprint
from paysift.sources import files
from paysift.sources.sinks import replace_table
from paysift.streaming.runner import parquet_stream

DEFAULT_DELIVERY_COUNT = 3
MAX_ROWS_PER_DELIVERY = 500_000_000


def assign_deliveries_by_arrival(
    df: DataFrame, arrival_col: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Add a zero-based ``delivery`` column by bucketing rows on approximate quantiles.

    ``arrival_col`` must not contain nulls. Rows with the same value share a delivery.
    """
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = (
        df.select(F.percentile_approx(arrival_col, quantiles, 100)).first()[0] or []
    )
    exceeds_boundary = [
        (F.col(arrival_col) > boundary).cast("int") for boundary in boundaries
    ]
    return df.withColumn("delivery", sum(exceeds_boundary, F.lit(0)))


def assign_deliveries_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a ``delivery`` column by hashing ``key_col``; larger tables get more deliveries."""
    num_deliveries = max(
        DEFAULT_DELIVERY_COUNT, math.ceil(df.count() / MAX_ROWS_PER_DELIVERY)
    )
    return df.withColumn("delivery", F.pmod(F.xxhash64(key_col), F.lit(num_deliveries)))


def replay(
    start_query: Callable[..., StreamingQuery],
    output: str,
    *sources: DataFrame,
    whole: bool = False,
) -> None:
    """Replay the sources one ``delivery`` at a time, running the job to completion after each.

    ``start_query`` receives one stream per source. It is called again for every delivery, so the
    job resumes from its checkpoint each time, as it would after an outage. A large delivery is
    split into several micro-batches unless ``whole`` is set.

    Each source is staged once in ``<output>/waiting``, and each delivery is then moved to
    ``<output>/inbox``. A rerun therefore resumes without reprocessing any data. It raises
    ``ValueError`` if the source rows have changed, to avoid mixing them with the earlier ones.
    """
    spark = sources[0].sparkSession
    folders = [
        (f"{output}/waiting/{i}", f"{output}/inbox/{i}") for i in range(len(sources))
    ]
    streams = []
    for source, (staging_dir, inbox_dir) in zip(sources, folders, strict=True):
        df = source.drop("delivery")
        if not files.exists(spark, inbox_dir):
            replace_table(source, staging_dir, "delivery")
            files.make_folder(spark, inbox_dir)
        else:
            reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
            if fingerprint(reader.parquet(staging_dir, inbox_dir)) != fingerprint(df):
                raise ValueError(
                    f"{output} holds the replay of other rows; choose a new folder"
                )
        streams.append(parquet_stream(spark, inbox_dir, df.schema, bounded=not whole))

    names = {
        name
        for staging_dir, _ in folders
        for name in files.list_names(spark, staging_dir)
    }
    pending_partitions = [name for name in names if name.startswith("delivery=")]
    for name in sorted(
        pending_partitions, key=lambda name: int(name.removeprefix("delivery="))
    ):
        for staging_dir, inbox_dir in folders:
            if files.exists(spark, f"{staging_dir}/{name}"):
                files.move(spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        start_query(*streams).awaitTermination()
    if not pending_partitions:
        start_query(*streams).awaitTermination()
