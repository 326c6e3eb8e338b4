"""Idempotent writers for plain Parquet tables, safe to retry after a failure."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysift.runtime import create_small_dataframe
from paysift.sources import files


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the schema's columns from a table, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, path):
        return spark.read.load(path, file_format, schema).selectExpr(
            *_column_names(schema)
        )
    return create_small_dataframe(spark, [], schema)


def replace_partitions(
    rows: DataFrame, path: str, *partitions: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.save(path, file_format, mode="overwrite", partitionBy=list(partitions))


def replace_table(rows: DataFrame, path: str, *partitions: str) -> None:
    """Overwrite the entire table, regardless of the session's partition overwrite mode."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partitions))


def _column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


@dataclass(frozen=True)
class QuarantinedTable:
    """A table with valid rows under ``status=accepted`` and invalid rows under ``status=rejected``.

    One write fills both partitions, so the input is parsed once and each row goes to exactly one.
    """

    spark: SparkSession
    path: str
    accepted_schema: str
    rejected_schema: str

    def replace(
        self, rows: DataFrame, is_accepted: str, drop_copies: bool = False
    ) -> None:
        """Overwrite the table. ``is_accepted`` is the SQL predicate that selects valid rows."""
        routed = self._routed(rows, is_accepted)
        replace_table(routed.distinct() if drop_copies else routed, self.path, "status")

    def replace_batch(self, rows: DataFrame, is_accepted: str, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt. Do not mix with :meth:`replace`."""
        routed = self._routed(rows, is_accepted).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(routed, self.path, "status", "batch_id")

    def accepted(self) -> DataFrame:
        """Read the accepted rows."""
        return read_or_empty(
            self.spark, f"{self.path}/status=accepted", self.accepted_schema
        )

    def rejected(self) -> DataFrame:
        """Read the quarantined rows."""
        return read_or_empty(
            self.spark, f"{self.path}/status=rejected", self.rejected_schema
        )

    def _routed(self, rows: DataFrame, is_accepted: str) -> DataFrame:
        """Add ``status`` and null out the columns that are not in the schema for that status."""
        accepted_cols = _column_names(self.accepted_schema)
        rejected_cols = _column_names(self.rejected_schema)
        return rows.selectExpr(
            f"if({is_accepted}, 'accepted', 'rejected') AS status",
            *[name for name in accepted_cols if name in rejected_cols],
            *[
                f"if({is_accepted}, {name}, NULL) AS {name}"
                for name in accepted_cols
                if name not in rejected_cols
            ],
            *[
                f"if({is_accepted}, NULL, {name}) AS {name}"
                for name in rejected_cols
                if name not in accepted_cols
            ],
        )


class BatchBounds(NamedTuple):
    """A batch's dates as Unix epoch days, and its min and max keys (None for an empty batch)."""

    days: list[int]
    lowest: int | None
    highest: int | None

    def spans(self, key: str) -> Column:
        """Return a predicate that lets scans skip files outside the batch's key range."""
        return F.col(key).between(self.lowest, self.highest)


@dataclass(frozen=True)
class InsertOnlyTable:
    """A day-partitioned table that deduplicates on ``key``, however late a duplicate arrives.

    Duplicates have the same ``clock`` timestamp and therefore the same partition. An insert only
    checks keys in the affected partitions, so a stream writing here needs no watermark or state.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    clock: str

    def insert(self, rows: DataFrame) -> BatchBounds:
        """Append the rows with new keys and return the bounds of the entire input batch."""
        incoming = rows.selectExpr(
            *_column_names(self.schema), f"date({self.clock}) AS day"
        )
        stats = incoming.agg(
            F.collect_set(F.unix_date("day")), F.min(self.key), F.max(self.key)
        )
        bounds = BatchBounds(*stats.first())
        if bounds.days:
            existing_keys = (
                self.read(bounds.days).select(self.key).filter(bounds.spans(self.key))
            )
            new_rows = incoming.distinct().join(existing_keys, self.key, "left_anti")
            new_rows.hint("rebalance", "day").write.parquet(
                self.path, mode="append", partitionBy="day"
            )
        return bounds

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given days without listing files in other partitions."""
        if days is None:
            return read_or_empty(self.spark, self.path, self.schema)
        paths_by_day = {
            np.datetime64(name.removeprefix("day=")).astype(int): f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name.startswith("day=")
        }
        paths = [paths_by_day[day] for day in sorted(days) if day in paths_by_day]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class MergedTable:
    """A table under ``<folder>/rows`` that is updated by rewriting only the affected partitions.

    Merged partitions are first written to ``<folder>/staged``. If the job stops while swapping them
    in, the next use of the table completes the swap. Concurrent writers are not supported, and
    ``partition`` must be a low-cardinality column, such as a date.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        """Complete any pending swap and read the current rows."""
        self._finish_swap()
        return read_or_empty(self.spark, f"{self.folder}/rows", self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table, discarding any pending swap."""
        self._note_swap(pending=False)
        replace_table(self._balanced(rows), f"{self.folder}/rows", self.partition)

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing, updates)``."""
        partition_col = F.col(self.partition).cast("string")
        affected_partitions = [
            row[0] for row in updates.select(partition_col).distinct().collect()
        ]
        if not affected_partitions:
            return
        existing = self.read().filter(partition_col.isin(affected_partitions))
        merged = self._balanced(merge_fn(existing, updates))
        replace_table(merged, f"{self.folder}/staged", self.partition)
        self._note_swap(pending=True)
        self._finish_swap()

    def _finish_swap(self) -> None:
        marker = f"{self.folder}/swap.json"
        if (
            files.exists(self.spark, marker)
            and files.read_json(self.spark, marker)["pending"]
        ):
            staged = read_or_empty(self.spark, f"{self.folder}/staged", self.schema)
            replace_partitions(staged, f"{self.folder}/rows", self.partition)
            self._note_swap(pending=False)

    def _note_swap(self, pending: bool) -> None:
        files.write_json(self.spark, f"{self.folder}/swap.json", {"pending": pending})

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance the rows to avoid small files and split large partitions across tasks."""
        return rows.select(*_column_names(self.schema)).hint(
            "rebalance", self.partition
        )
