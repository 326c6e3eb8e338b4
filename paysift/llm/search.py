"""Approximate nearest neighbour search by inner product, using learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is
trained to predict them. It assigns each row to one partition and routes each query to its most
likely partitions, where rows are ranked exactly. The number of probes is calibrated against
brute-force search, so poorly clustered data increases runtime rather than reducing recall.

The partition count grows with the square root of the row count. If one sample is too small to train
that many, its partitions become regions, each subdivided by a task using its own sample. Large
partitions are split into tiles. A task keeps one tile in memory while streaming its queries.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.execution import (
    bounded_sample,
    expand_ranges,
    iter_key_runs,
    uniform_draw,
)
from paysift.llm.router import Router, RouterTree, graph_neighbors, fit_router
from paysift.llm.vectors import (
    common_dimension,
    l2_normalize,
    is_valid_embedding,
    to_matrix,
)
from paysift.operators.joins import has_hot_key
from paysift.runtime import MAX_BROADCAST_BYTES, materialize, shuffle_partitions

SAMPLE_ROWS_PER_PARTITION = 32
VALUES_PER_TILE = 4_000_000
SCORES_PER_BLOCK = 1_000_000

_ROW_COLUMNS = ("ticket", "vec_id", "embedding")
_MATCH_SCHEMA = "query_no long, query_id long, vec_id long, score double, partition int"


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

    Both tables are ``(vec_id, embedding)``. Candidates have the same dimension as the query and a
    different id; if there are fewer than ``k``, all are returned. ``score`` is the inner product
    in double precision, with ties broken by smaller id. Each router is trained on at most
    ``sample_rows`` rows, but every row is indexed.

    Rows are excluded if their id or vector is null, or the vector is zero or has a null or
    non-finite component. Duplicate rows count as separate candidates and separate queries. Empty
    inputs produce an empty result.
    """
    results = []
    for dimension in sorted(
        _distinct_dimensions(vectors) & _distinct_dimensions(queries)
    ) or [1]:
        index = build_index(
            vectors.filter(F.size("embedding") == dimension), sample_rows
        )
        recalls = index.recall_by_probes(queries, k)
        results.append(
            index.search(queries, k, probes=int(np.searchsorted(recalls, recall)) + 1)
        )
    return reduce(DataFrame.union, results)


@dataclass(frozen=True, eq=False)
class PartitionIndex:
    """The routers, indexed rows ``(vec_id, embedding, partition, ticket)`` and partition sizes."""

    router: RouterTree
    rows: DataFrame
    sizes: np.ndarray

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Search each query's top ``probes`` partitions, or more if those have too few rows."""
        router = self.router
        rows = _prune_duplicate_vectors(self.rows, k)
        sizes = _partition_sizes(rows, len(self.sizes))
        n_tiles = np.ceil(sizes * router.dimension / VALUES_PER_TILE).astype(np.int64)
        tile_offsets = np.cumsum(n_tiles) - n_tiles

        @F.arrow_udf("long")
        def assign_tile(partitions: pa.Array, salts: pa.Array) -> pa.Array:
            partition_ids = partitions.to_numpy()
            return pa.array(
                tile_offsets[partition_ids] + salts.to_numpy() % n_tiles[partition_ids]
            )

        @F.arrow_udf("array<long>")
        def select_probe_tiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            block_size = math.ceil(SCORES_PER_BLOCK / max(len(sizes), n_tiles.sum()))
            for batch in batches:
                for start in range(0, len(batch), block_size):
                    ranking = router.ranking(to_matrix(batch.slice(start, block_size)))
                    rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
                    counts = n_tiles[ranking] * (
                        (np.arange(len(sizes)) < probes) | (rows_before <= 2 * k)
                    )
                    offsets = tile_offsets[ranking].ravel()
                    _, tile_ids = expand_ranges(offsets, offsets + counts.ravel())
                    yield pa.ListArray.from_arrays(
                        np.r_[0, counts.sum(axis=1).cumsum()], tile_ids
                    )

        tile = assign_tile("partition", F.xxhash64("ticket")).alias("tile")
        candidates_df = rows.select(
            tile, F.lit(0).alias("asks"), "partition", *_ROW_COLUMNS
        )
        probes_df = (
            materialize(_filter_valid_vectors(queries, router.dimension))
            .withColumn("tile", F.explode_outer(select_probe_tiles("embedding")))
            .filter("tile IS NOT NULL")
            .selectExpr("tile", "1 AS asks", "NULL AS partition", *_ROW_COLUMNS)
        )
        colocated_df = (
            candidates_df.union(probes_df)
            .repartition(shuffle_partitions(queries.sparkSession), "tile")
            .sortWithinPartitions("tile", "asks")
        )
        matches = _top_k_matches(
            colocated_df.mapInArrow(partial(_search_tiles, k=k), _MATCH_SCHEMA), k
        )
        return matches.select("query_id", "rank", "vec_id", "score")

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 400
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes by brute force on up to ``max_queries`` queries."""
        valid_df = _filter_valid_vectors(queries, self.router.dimension)
        sample = bounded_sample(
            valid_df, "vec_id", max_queries, valid_df.count()
        ).toArrow()
        sample = sample.drop_columns("ticket").append_column(
            "ticket", [np.arange(len(sample))]
        )

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches if len(sample) else ():
                yield from _Tile(pa.Table.from_batches([batch])).matches(sample, k)

        ground_truth = _top_k_matches(
            _prune_duplicate_vectors(self.rows, k).mapInArrow(
                search_exact, _MATCH_SCHEMA
            ),
            k,
        ).toArrow()
        if not len(ground_truth):
            return np.ones(len(self.sizes))
        probe_ranks = np.argsort(
            self.router.ranking(to_matrix(sample["embedding"])), axis=1
        )
        hit_ranks = probe_ranks[
            ground_truth["query_no"].to_numpy(), ground_truth["partition"].to_numpy()
        ]
        return np.cumsum(np.bincount(hit_ranks, minlength=len(self.sizes))) / len(
            hit_ranks
        )


def build_index(vectors: DataFrame, sample_rows: int = 16_384) -> PartitionIndex:
    """Index all valid vectors of the most common dimension.

    Each router is trained on at most ``sample_rows`` rows. Routers are serialised with the tasks,
    so the broadcast size limit caps the partition count. Beyond that, partitions get more tiles.
    """
    dimension, n_rows = common_dimension(vectors)
    valid_df = _filter_valid_vectors(vectors, dimension)
    target_parts = math.ceil(
        min(math.sqrt(n_rows) / 4, MAX_BROADCAST_BYTES / 8 / (dimension + 1))
    )
    sample = bounded_sample(valid_df, "vec_id", sample_rows, n_rows).toArrow()[
        "embedding"
    ]
    root = Router.undivided(dimension)
    if len(sample):
        unit_vectors = _distinct_unit_vectors(sample)
        neighbors = _neighbor_graph(
            vectors.sparkSession, unit_vectors.astype(np.float32)
        )
        root = fit_router(
            unit_vectors, neighbors, _cap_partition_count(unit_vectors, target_parts)
        )
    parts_per_region = math.ceil(target_parts / len(root.biases))
    router = RouterTree(
        root, _fit_region_routers(valid_df, n_rows, root, parts_per_region, sample_rows)
    )

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.homes(to_matrix(embeddings)), pa.int32())

    rows = materialize(valid_df.withColumn("partition", assign_partition("embedding")))
    return PartitionIndex(router, rows, _partition_sizes(rows, router.starts[-1]))


def _distinct_dimensions(vectors: DataFrame) -> set[int]:
    dimensions_df = (
        vectors.filter(is_valid_embedding()).select(F.size("embedding")).distinct()
    )
    return {dimension for (dimension,) in dimensions_df.collect()}


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.filter(
        is_valid_embedding(dimension) & F.col("vec_id").isNotNull()
    ).select(
        F.monotonically_increasing_id().alias("ticket"),
        F.col("vec_id").cast("long"),
        "embedding",
    )


def _partition_sizes(rows: DataFrame, n_parts: int) -> np.ndarray:
    sizes = np.zeros(n_parts, np.int64)
    for partition, size in rows.groupBy("partition").count().collect():
        sizes[partition] = size
    return sizes


def _prune_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Drop duplicates of frequent vectors that cannot appear in any query's top ``k``.

    Duplicates tie, and ties are broken by smaller id. One id may be the query's own, so keeping
    ``k + 1`` ids with ``k`` rows each is enough. Both limits also apply before the shuffle.
    """
    is_hot = has_hot_key(rows, ["embedding"])
    row_number = F.row_number().over(
        Window.partitionBy("embedding", "vec_id").orderBy("ticket")
    )
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    capped_df = (
        rows.filter(is_hot)
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") <= k)
    )
    pruned_df = capped_df.withColumn("turn", id_rank).filter(F.col("turn") <= k + 1)
    return rows.filter(~is_hot).union(pruned_df.drop("repeat", "turn"))


def _distinct_unit_vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    return np.unique(l2_normalize(to_matrix(embeddings)), axis=0)


def _cap_partition_count(unit_vectors: np.ndarray, n_parts: int) -> int:
    return min(n_parts, math.ceil(len(unit_vectors) / SAMPLE_ROWS_PER_PARTITION))


def _fit_region_routers(
    valid_df: DataFrame, n_rows: int, root: Router, max_parts: int, sample_rows: int
) -> list[Router]:
    """Fit a router on each region's sample in a Spark task, with up to ``max_parts`` partitions."""
    routers = [Router.undivided(len(root.weights))] * len(root.biases)
    if max_parts <= 1:
        return routers

    @F.arrow_udf("long")
    def assign_region(embeddings: pa.Array) -> pa.Array:
        return pa.array(root.logits(l2_normalize(to_matrix(embeddings))).argmax(axis=1))

    def fit_region(sample: pa.Table) -> pa.Table:
        unit_vectors = _distinct_unit_vectors(sample["embedding"])
        blocks = np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) ** 2 / SCORES_PER_BLOCK)
        )
        neighbors = np.vstack(
            [graph_neighbors(block, unit_vectors) for block in blocks]
        )
        router = fit_router(
            unit_vectors, neighbors, _cap_partition_count(unit_vectors, max_parts)
        )
        params = {"weights": [router.weights.ravel()], "biases": [router.biases]}
        return pa.table({"region": sample["region"][:1], **params})

    sample_key = uniform_draw("embedding")
    region_params = (
        valid_df.filter(sample_key * n_rows < len(routers) * sample_rows)
        .select("embedding")
        .distinct()
        .withColumn("region", assign_region("embedding"))
        .withColumn(
            "turn",
            F.row_number().over(Window.partitionBy("region").orderBy(sample_key)),
        )
        .filter(F.col("turn") <= sample_rows)
        .groupBy("region")
        .applyInArrow(
            fit_region, "region long, weights array<double>, biases array<double>"
        )
        .toArrow()
    )
    for region_id, weights, biases in zip(*region_params.columns, strict=True):
        weight_matrix = weights.values.to_numpy().reshape(len(root.weights), -1)
        routers[region_id.as_py()] = Router(weight_matrix, biases.values.to_numpy())
    return routers


def _neighbor_graph(spark: SparkSession, unit_vectors: np.ndarray) -> np.ndarray:
    """Build the k-NN graph of the bounded sample, counting each point as its own neighbour."""
    block_size = math.ceil(SCORES_PER_BLOCK / len(unit_vectors))

    def find_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            neighbors = graph_neighbors(
                unit_vectors[start : start + block_size], unit_vectors
            )
            yield pa.record_batch({"start": [start], "nearby": [neighbors.ravel()]})

    blocks = spark.range(0, len(unit_vectors), block_size).mapInArrow(
        find_neighbors, "start long, nearby array<long>"
    )
    neighbors = blocks.toArrow().sort_by("start")["nearby"].combine_chunks()
    return neighbors.flatten().to_numpy().reshape(len(unit_vectors), -1)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    runs = iter_key_runs(batches, ["tile", "asks"])
    loaded_tile_id, tile = None, None
    for (tile_id, is_query), group in itertools.groupby(runs, key=lambda run: run[0]):
        if not is_query:
            loaded_tile_id = tile_id
            tile = _Tile(pa.Table.from_batches([rows for _, rows in group]))
        elif tile_id == loaded_tile_id:
            for _, queries in group:
                yield from tile.matches(queries, k)


class _Tile:
    """An in-memory set of candidate vectors for exact top-k search."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        self.partitions = rows["partition"].to_numpy()
        self.columns = np.ascontiguousarray(to_matrix(rows["embedding"]).T)
        self.largest = np.abs(self.columns).max(axis=0)

    def matches(
        self, queries: pa.RecordBatch | pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` matches for each query, in batches of bounded size."""
        block_size = math.ceil(SCORES_PER_BLOCK / len(self.ids))
        for start in range(0, len(queries), block_size):
            block = queries.slice(start, block_size)
            query_ids = block["vec_id"].to_numpy()
            query_idx, row_idx, scores = self._best(
                to_matrix(block["embedding"]), query_ids, k
            )
            yield pa.record_batch(
                {
                    "query_no": block["ticket"].to_numpy()[query_idx],
                    "query_id": query_ids[query_idx],
                    "vec_id": self.ids[row_idx],
                    "score": scores,
                    "partition": self.partitions[row_idx],
                }
            )

    def _best(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Shortlist candidates with a matrix product, then rescore them in a fixed summation order.

        The product's rounding error depends on row position, which would break ties arbitrarily.
        """
        is_candidate = query_ids[:, None] != self.ids
        approx_scores = np.where(is_candidate, queries @ self.columns, -np.inf)
        tolerance = 1e-12 * np.outer(np.abs(queries).sum(axis=1), self.largest)
        kth = max(len(self.ids) - k, 0)
        cutoff = np.partition(approx_scores - tolerance, kth, axis=1)[:, [kth]]
        query_idx, row_idx = np.nonzero(
            is_candidate & ~(approx_scores + tolerance < cutoff)
        )
        scores = np.zeros(len(query_idx))
        for query_values, row_values in zip(queries.T, self.columns, strict=True):
            scores += query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        order = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return query_idx[order], row_idx[order], scores[order]
