"""Execution helpers shared by the corpus operators: text UDFs, sampling and grouping."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paysift.runtime import broadcast_if_small

TEXTS_PER_BATCH = 256


def map_texts(
    setup: Callable[[], Callable[[bytes], Any]], text: Column, return_type: str
) -> Column:
    """Apply a function to each text's UTF-8 bytes in Arrow batches, treating null as empty.

    ``setup`` runs once per task and returns the function to apply.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = setup()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_BATCH):
                texts = batch.slice(start, TEXTS_PER_BATCH)
                yield pa.array(
                    [func(value.as_py() or b"") for value in texts], arrow_type
                )

    return map_batches(text.cast("binary"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def uniform_draw(*keys: str | Column) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``total_rows`` by hashing ``key``, regardless of partitioning."""
    draw = uniform_draw(key)
    return (
        df.where(draw * total_rows < 1.2 * max_rows + 100)
        .orderBy(draw, key)
        .limit(max_rows)
    )


def with_part_counts(
    df: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Add ``parts``, the number of chunks of about ``rows_per_part`` rows each group needs."""
    parts = F.ceil(F.count("*") / rows_per_part).alias("parts")
    large_groups = df.groupBy(*keys).agg(parts).where("parts > 1")
    joined = df.join(broadcast_if_small(large_groups, row_bytes=64), list(keys), "left")
    return joined.withColumn("parts", F.coalesce("parts", F.lit(1)))


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches where their integer keys change, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)], strict=True):
            yield tuple(key_values[start]), batch.slice(start, end - start)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and integer values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )
