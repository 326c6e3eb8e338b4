"""Near-duplicate embedding detection: join on spherical-cap filters, then verify cosine similarity.

Identical vectors are deduplicated first. The join on filters shuffles only ids, and drops the many
filters that match a single vector. Filters with the same smallest member are merged into one
candidate bucket, so a vector is shuffled a few times rather than once per filter. Oversized buckets
are split into tiles. A pair is counted only in its first shared bucket, and tasks return per-vector
totals, never the pairs themselves.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.components import union_sets, with_component_minimum
from paysift.llm.execution import iter_key_runs, with_part_counts
from paysift.llm.product_codes import CapFilters
from paysift.llm.vectors import l2_normalize, is_valid_embedding, to_matrix
from paysift.operators.joins import has_hot_key, salted_join
from paysift.runtime import materialize, shuffle_partitions

VECTORS_PER_PART = 512


def near_duplicates(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find near duplicates, returning ``vec_id, n_links, component_id, kept`` for each input row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold`` and the
    ``within`` column, if given, is equal and non-null. There are no false positives. A pair exactly
    at the threshold is missed with probability ``miss_rate``, and a closer pair far less often.
    ``component_id`` is the smallest id in the connected component; ``kept`` marks rows with that id.

    Null or zero vectors and those with a null or non-finite element are never linked. Others link
    only to vectors of the same dimension. Duplicate rows are separate vectors linked to each other.
    A null id can be linked but is not used as a component id. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and miss between 0 and 1"
        )
    scope = F.lit(0) if within is None else F.col(within)
    vectors = vectors.select("vec_id", "embedding", scope.alias("scope"))
    digest = F.expr("array(xxhash64(scope, embedding), xxhash64(1, embedding, scope))")
    is_valid = is_valid_embedding() & F.col("scope").isNotNull()
    vectors = vectors.withColumn("digest", F.when(is_valid, digest))
    points = materialize(
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "scope", "embedding")
        .agg(F.min("vec_id").alias("component_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    filters = _filters_by_dimension(points, threshold, miss_rate)
    edges = materialize(
        _verify_candidates(points, _candidate_buckets(points, filters), threshold)
    )

    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = points.drop("scope", "embedding").join(link_counts, "node", "left")
    nodes = with_component_minimum(nodes, edges, "component_id")
    return (
        salted_join(materialize(vectors.select("vec_id", "digest")), nodes, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _filters_by_dimension(
    points: DataFrame, threshold: float, miss_rate: float
) -> list[CapFilters]:
    """Build filters for each dimension that has vectors to compare, sized for its largest scope."""
    scope_sizes = points.groupBy(
        F.size("embedding").alias("dimension"), "scope"
    ).count()
    max_sizes = (
        scope_sizes.filter("count > 1").groupBy("dimension").max("count").collect()
    )
    return [
        CapFilters.design(dim, count, threshold, miss_rate)
        for dim, count in sorted(max_sizes)
    ]


def _candidate_buckets(points: DataFrame, filters: list[CapFilters]) -> DataFrame:
    """Return ``(node, host)`` rows; nodes that match the same filter share a bucket id, ``host``.

    Filter members are shuffled once. Members of the few hot filters skip that shuffle and get
    their bucket id from a broadcast join.
    """

    @F.arrow_udf("array<long>")
    def match_caps(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        matches = [np.empty((2, 0), np.int64)]
        for family_index, family in enumerate(filters):
            if len(indices := np.flatnonzero(dims == family.dimension)):
                rows, caps = family.passed(
                    l2_normalize(to_matrix(embeddings.take(indices)))
                )
                matches.append([indices[rows], caps * len(filters) + family_index])
        rows, caps = np.hstack(matches)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(embeddings) + 1))
        return pa.ListArray.from_arrays(offsets, caps[order])

    node_caps = materialize(
        points.select("node", "scope", match_caps("embedding").alias("caps"))
    )
    members = node_caps.select("node", "scope", F.explode("caps").alias("cap"))
    keys = ["scope", "cap"]
    is_hot = has_hot_key(members, keys)
    window = Window.partitionBy(keys)
    hot_buckets = members.filter(is_hot).groupBy(keys).agg(F.min("node"), F.max("node"))
    hot_df = members.filter(is_hot).join(
        F.broadcast(hot_buckets.toDF(*keys, "host", "last")), keys
    )
    regular_df = members.filter(~is_hot).withColumns(
        {"host": F.min("node").over(window), "last": F.max("node").over(window)}
    )
    candidates = regular_df.unionByName(hot_df).filter("host < last")
    return materialize(candidates.select("node", "host").distinct())


def _verify_candidates(
    points: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(node, other, n_links)``: each node's component root and link count, per tile."""
    node_buckets = (
        with_part_counts(buckets, ["host"], VECTORS_PER_PART)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("host", "parts"))).alias("agenda"))
    )
    tiles = (
        points.join(node_buckets, "node")
        .selectExpr("*", "posexplode(agenda) AS (turn, meeting)")
        .withColumn("part", F.expr("pmod(hash(node), meeting.parts)"))
        .withColumn("facing", F.expr("explode(sequence(0L, meeting.parts - 1))"))
        .selectExpr(
            "meeting.host",
            "least(part, facing) AS low",
            "greatest(part, facing) AS high",
            "part",
            "node",
            "copies",
            "embedding",
            "slice(agenda.host, 1, turn) AS earlier",
        )
        .repartition(shuffle_partitions(points.sparkSession), "host", "low", "high")
        .sortWithinPartitions("host", "low", "high", "node")
    )
    compare = partial(_compare_tiles, threshold=threshold)
    return tiles.mapInArrow(compare, "node long, other long, n_links long")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    slices = iter_key_runs(batches, ["host", "low", "high"])
    for (_, low, high), group in itertools.groupby(slices, key=lambda run: run[0]):
        tile = pa.concat_batches([batch for _, batch in group])
        unit_vectors = l2_normalize(to_matrix(tile["embedding"]))
        parts = tile["part"].to_numpy()
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        if low != high:
            adjacency &= parts[:, None] != parts
        if adjacency.any():
            _mask_seen_pairs(adjacency, tile["earlier"])
            counts = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
            nodes = tile["node"].to_numpy()
            linked = counts > 0
            roots = union_sets(np.arange(len(tile)), *np.nonzero(adjacency))
            yield pa.record_batch(
                {
                    "node": nodes[linked],
                    "other": nodes[roots[linked]],
                    "n_links": counts[linked],
                }
            )


def _mask_seen_pairs(adjacency: np.ndarray, earlier_buckets: pa.ListArray) -> None:
    """Mask pairs that share an earlier bucket, in place, to avoid counting them twice."""
    bucket_ids = earlier_buckets.flatten().to_numpy()
    order = np.argsort(bucket_ids)
    row_indices = earlier_buckets.value_parent_indices().to_numpy()[order]
    for members in np.split(
        row_indices, np.flatnonzero(np.diff(bucket_ids[order])) + 1
    ):
        if len(members) > 1:
            adjacency[np.ix_(members, members)] = False
