"""Near-duplicate text detection using SimHash fingerprints and BK-trees.

Identical fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct
fingerprints are sharded by bit blocks so that any two within the radius share at least one shard.
Each shard holds BK-trees, whose children are keyed by their Hamming distance to the parent, and
searches prune edges using the triangle inequality. The search has no false negatives.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysift.llm.components import union_sets, with_component_minimum
from paysift.llm.execution import (
    expand_ranges,
    map_texts,
    unique_column_name,
    with_part_counts,
)
from paysift.operators.joins import salted_join
from paysift.runtime import fits_broadcast, materialize

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 32_768
NODES_PER_TREE = 256
NODES_PER_SHARD = 4_096
QUERIES_PER_BATCH = 128
KEY_BYTES = 128
MAX_BROADCAST_BYTES = 8 << 20
"""Maximum total tree size for a broadcast join with the queries; above it both are shuffled."""


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Each bit is a majority vote over the XXH64 hashes of all word shingles, with ties set to 0.
    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and
    are linked normally. Duplicate rows are preserved. Rows with null ids are linked too, but
    ``component_id`` is null only if every id in the component is. Empty input returns no rows.
    """
    fingerprints, representatives = _fingerprints_and_representatives(
        docs, shingle_words, radius
    )
    joined = salted_join(fingerprints, representatives, ["node"], "inner")
    return joined.selectExpr(
        "row.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicates`` component.

    The row with the smallest ``doc_id`` is kept, nulls last, with a hash as the tie-breaker.
    If the keys of the rows to drop are small enough to broadcast, only rows with duplicate keys
    are shuffled. Otherwise all rows are shuffled once.
    """
    key = unique_column_name(docs, "row")
    fingerprints, representatives = _fingerprints_and_representatives(
        docs, shingle_words, radius
    )
    keep_keys = representatives.select(
        F.col("leader").alias(key), F.lit(True).alias("leads")
    ).distinct()
    key_counts = fingerprints.groupBy(F.col("row").alias(key)).count()
    duplicate_keys = materialize(
        key_counts.join(keep_keys, key, "left").filter("count > 1 OR leads IS NULL")
    )
    keyed_docs = docs.withColumn(key, _row_key())
    if not fits_broadcast(duplicate_keys.count(), KEY_BYTES):
        return (
            _deduplicate_by_key(keyed_docs, key)
            .join(keep_keys.hint("merge"), key, "left_semi")
            .drop(key)
        )
    unique_docs = keyed_docs.join(F.broadcast(duplicate_keys), key, "left_anti")
    duplicate_docs = keyed_docs.join(
        F.broadcast(duplicate_keys.filter("leads")), key, "left_semi"
    )
    return unique_docs.union(_deduplicate_by_key(duplicate_docs, key)).drop(key)


def _deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key. Each task shuffles only one row per key, so hot keys cause no skew."""
    rank_col = unique_column_name(rows, "place")
    window = Window.partitionBy(key).orderBy(F.xxhash64(F.struct("*").cast("string")))
    return (
        rows.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _row_key() -> Column:
    """Build a row key that distinguishes texts sharing an id and sorts null ids last."""
    return F.expr(
        "struct(doc_id IS NULL AS nameless, doc_id, xxhash64(text) AS digest)"
    )


def _fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints (``node``) and the minimum row key in each one's component."""
    if shingle_words < 1 or not 0 <= radius < BITS // 2:
        raise ValueError("shingle_words must be positive, and radius from 0 to 31")
    simhash = map_texts(
        lambda: partial(fingerprint, shingle_words=shingle_words), docs["text"], "long"
    )
    fingerprints = materialize(
        docs.select(_row_key().alias("row"), simhash.alias("node"))
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("row").alias("leader")))
    return fingerprints, with_component_minimum(
        nodes, hamming_links(nodes, radius), "leader"
    )


def hamming_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(node, other)`` with the same connectivity as all pairs within ``radius``.

    ``node`` must contain distinct longs. Each task reduces its matching pairs to one edge per
    fingerprint. Oversized shards are split into parts, and each part is queried against its own
    trees and those of the preceding parts.
    """
    num_nodes = nodes.count()
    masks = block_masks(num_nodes, radius)
    num_shards = math.ceil((num_nodes + 1) / NODES_PER_SHARD)
    entries = nodes.select(
        "node", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    entries = entries.withColumn(
        "shard", F.expr(f"pmod(xxhash64(node & mask), {num_shards})")
    )
    shard_parts = (
        with_part_counts(entries, ["mask", "shard"], 2 * NODES_PER_SHARD)
        .groupBy("mask", "shard", F.expr("pmod(hash(node), parts)").alias("part"))
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    schema = "mask long, shard long, part long, nodes array<long>, edges array<long>"
    trees = materialize(shard_parts.mapInArrow(_build_shard_forests, schema))
    queries = trees.selectExpr(
        "mask", "shard", "explode(sequence(0L, part)) AS part", "nodes AS queries"
    )
    can_broadcast = 16 * num_nodes * len(masks) <= MAX_BROADCAST_BYTES
    joined = queries.join(
        trees.hint("broadcast" if can_broadcast else "merge"), ["mask", "shard", "part"]
    )
    return joined.mapInArrow(
        partial(_search_shards, radius=radius), "node long, other long"
    )


def block_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that two fingerprints within the radius match under at least one.

    The differing bits affect at most ``radius`` blocks, and there is a mask for every combination
    of the remaining blocks. Larger inputs use more blocks, and so wider masks, to keep trees small.
    """
    num_blocks = radius + 1
    while (
        count > NODES_PER_TREE * 2 ** (BITS * (num_blocks - radius) / num_blocks)
        and num_blocks < 2 * radius
    ):
        num_blocks += 1
    boundaries = [1 << (BITS * i // num_blocks) for i in range(num_blocks + 1)]
    blocks = [high - low for low, high in itertools.pairwise(boundaries)]
    masks = [
        sum(subset) for subset in itertools.combinations(blocks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


@dataclass(frozen=True)
class Forest:
    """One BK-tree per value of ``fingerprint & mask``, stored in level order.

    ``nodes`` begins with the roots. ``edges`` stores ``parent * 65 + distance`` for each non-root
    node in ascending order, so the children within a distance range are contiguous.
    """

    mask: int
    nodes: np.ndarray
    edges: np.ndarray

    @staticmethod
    def plant(mask: int, values: np.ndarray) -> "Forest":
        """Build a forest from distinct fingerprints, one level at a time across all trees."""
        _, inserted, parents = np.unique(
            values & mask, return_index=True, return_inverse=True
        )
        nodes = values[inserted]
        edges = np.empty(0, np.int64)
        while len(inserted) < len(values):
            values = np.delete(values, inserted)
            parents = np.delete(parents, inserted)
            edge_keys = parents * (BITS + 1) + _hamming_distance(values, nodes[parents])
            level_edges, inserted, offsets = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = len(nodes) + offsets
            nodes = np.r_[nodes, values[inserted]]
            edges = np.r_[edges, level_edges]
        return Forest(mask, nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree and yield batches of (query, node) pairs within the radius."""
        roots = self.nodes[: len(self.nodes) - len(self.edges)] & self.mask
        queries = queries[np.isin(queries & self.mask, roots)]
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            active_queries = queries[start : start + QUERIES_PER_BATCH]
            node_idx = np.searchsorted(roots, active_queries & self.mask)
            while len(node_idx):
                distance = _hamming_distance(active_queries, self.nodes[node_idx])
                yield active_queries[distance <= radius], self.nodes[
                    node_idx[distance <= radius]
                ]
                min_key = node_idx * (BITS + 1) + np.maximum(distance - radius, 0)
                max_key = node_idx * (BITS + 1) + np.minimum(distance + radius, BITS)
                query_idx, edge_idx = expand_ranges(
                    *np.searchsorted(self.edges, [min_key, max_key + 1])
                )
                active_queries = active_queries[query_idx]
                node_idx = len(roots) + edge_idx


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _build_shard_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = zip(batch["mask"].to_pylist(), batch["nodes"], strict=True)
        forests = [
            Forest.plant(mask, nodes.values.to_numpy()) for mask, nodes in shards
        ]
        nodes = pa.array([forest.nodes for forest in forests], pa.list_(pa.int64()))
        edges = pa.array([forest.edges for forest in forests], pa.list_(pa.int64()))
        keys = batch.drop_columns("nodes")
        yield keys.append_column("nodes", nodes).append_column("edges", edges)


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, mask in enumerate(batch["mask"].to_pylist()):
            queries, nodes, edges = (
                batch[name][row_idx].values.to_numpy()
                for name in ("queries", "nodes", "edges")
            )
            values = np.union1d(queries, nodes)
            roots = np.arange(len(values))
            for pairs in Forest(mask, nodes, edges).search(queries, radius):
                roots = union_sets(roots, *np.searchsorted(values, pairs))
            non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"node": values[non_root], "other": values[roots[non_root]]}
            )
