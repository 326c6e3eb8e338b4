"""Skew-resistant joins that use broadcasting or salting to handle hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.runtime import fits_broadcast, materialize, shuffle_partitions

HOT_KEY_FRACTION = 0.002
"""Keys that account for this fraction of a table's rows are salted across multiple tasks."""


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching every hot key, and at most ``1 / HOT_KEY_FRACTION`` keys total."""
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS tag")
        .stat.freqItems(["tag"], HOT_KEY_FRACTION)
        .first()[0]
    )
    in_list = ", ".join(f"{value}L" for value in hot_hashes)
    return F.expr(f"{key_hash} IN ({in_list})") if hot_hashes else F.lit(False)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left", row_bytes: int = 600
) -> DataFrame:
    """Join a lookup table with unique keys, broadcasting it if it fits and salting otherwise."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup.count(), row_bytes):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, [key], how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table with unique keys, salting hot keys over a third of shuffle partitions.

    Hot keys are detected with a single-pass, bounded-memory sketch of ``df``. Pass ``like`` to
    scan a cheaper DataFrame with the same hot keys instead.
    """
    max_salts = math.ceil(shuffle_partitions(df.sparkSession) / 3)
    n_salts = F.when(
        has_hot_key(df if like is None else like, keys), max_salts
    ).otherwise(1)
    salted = df.withColumn("salt", F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
