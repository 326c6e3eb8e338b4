"""Runtime helpers for shared storage, checkpointing, caching, broadcasts and concurrency."""

import atexit
import math
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.sources import files

MAX_BROADCAST_BYTES = 64 << 20
"""Maximum size of a join input that is given a broadcast hint."""

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000

MAX_CONCURRENT_JOBS = 8
CACHE_BYTES_PER_CORE = 256 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a folder that lasts until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paysift-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory in shared storage that is deleted when the application ends."""
    return files.make_temporary_folder(spark, shared_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column and partition pruning."""
    path = f"{scratch_folder(rows.sparkSession, 'staged')}/rows"
    rows.write.parquet(path, partitionBy=partition_col)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fingerprint(rows: DataFrame) -> str:
    """Return a content checksum that is independent of row order and storage layout."""
    row_hash = F.xxhash64(*rows.columns).cast("decimal(28, 0)")
    return "{}:{}".format(*rows.agg(F.count("*"), F.sum(row_hash)).first())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if at least half the cores would be idle.

    This only applies to inputs with few files and row groups; a large table is never shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if len(rows.inputFiles()) >= cores:
        return rows
    n_nonempty_partitions = len(
        rows.select(F.spark_partition_id()).distinct().collect()
    )
    return rows if 2 * n_nonempty_partitions > cores else rows.repartition(cores)


def task_count(rows: int, cores: int) -> int:
    """Return a task count that uses the available cores without tiny or oversized tasks."""
    parallelism = min(math.ceil(rows / MIN_ROWS_PER_TASK), cores)
    return max(parallelism, math.ceil(rows / MAX_ROWS_PER_TASK), 1)


def fixed_task_count(rows: int) -> int:
    """Return a task count based only on the row count: 8 for 160,000 rows, 80 for 16 million."""
    return task_count(rows, cores=math.ceil(math.sqrt(8 * rows / MIN_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(n_rows: int, row_bytes: int) -> bool:
    """Return whether the estimated data size is within the broadcast limit."""
    return n_rows * row_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, n_rows: int | None = None, row_bytes: int = 600
) -> DataFrame:
    """Add a broadcast hint to a join input if its estimated size is within the broadcast limit.

    If ``n_rows`` is omitted, the DataFrame is materialized and counted. Larger inputs get a
    sort-merge join hint instead, and adaptive query execution splits any skewed partitions.
    """
    if n_rows is None:
        rows = materialize(rows)
        n_rows = rows.count()
    return rows.hint("broadcast" if fits_broadcast(n_rows, row_bytes) else "merge")


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as fitted coefficients."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    cached_bytes: int = 0,
) -> list[Result]:
    """Run independent Spark jobs concurrently to avoid idle cores.

    If each job caches ``cached_bytes`` on the executors, the cache budget limits concurrency.
    """
    slots = (
        CACHE_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(cached_bytes, 1)
    )
    with ThreadPoolExecutor(min(max(slots, 1), MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
