"""Bin-pack chunks into sequences with an island-model grouping genetic algorithm.

Chunks are hash-partitioned into pools of a few thousand, and the search uses only their lengths.
Each pool is packed by several islands, each a separate Spark group with its own population. After
every epoch, a shuffle migrates each island's best packing to the next island in its pool. The
search starts from best-fit decreasing and retains its best packing, so it never does worse than
that baseline. Each pool leaves one underfilled bin; those bins' chunks are repacked together.

A packing is an array of bin indices, one per chunk, with chunks sorted by descending length.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.execution import unique_column_name
from paysift.runtime import materialize, shuffle_partitions
from paysift.schema import SEED

UNPLACED = -1
MAX_BINS_MOVED = 8
IDS_PER_POOL = 1 << 32
_INDIVIDUAL_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An island stops early at the lower bound on the bin count."""

    pieces_per_pool: int = 8_192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 80


def pack_sequences(
    chunks: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, overwriting those columns if present.

    The total ``length`` of a sequence is at most ``capacity``, and its chunks are contiguous. Null
    and negative lengths count as 0; a length above ``capacity`` raises ``ValueError``. Duplicate
    rows are packed as separate chunks. Empty input produces an empty result.
    """
    packed, n_pools = _pack_pools(chunks, capacity, config)
    if n_pools == 1:
        return packed
    packed = materialize(packed)
    is_remainder = F.col("sequence_id") % IDS_PER_POOL == 0
    remainders = packed.filter(is_remainder)
    repacked = materialize(_pack_pools(remainders, capacity, config)[0])
    if _sequence_count(repacked) >= _sequence_count(remainders):
        return packed
    new_id = F.col("sequence_id") + n_pools * IDS_PER_POOL
    return packed.filter(~is_remainder).unionByName(
        repacked.withColumn("sequence_id", new_id)
    )


def _sequence_count(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def _pack_pools(
    chunks: DataFrame, capacity: int, config: EvolutionConfig
) -> tuple[DataFrame, int]:
    """Return the packed chunks and pool count. A pool's least-full sequence gets its lowest id."""
    row_id, pool, rank, best = (
        unique_column_name(chunks, n) for n in ("ticket", "pool", "rank", "best")
    )
    length = F.greatest(F.col("length"), F.lit(0))
    chunks = materialize(chunks.withColumn(row_id, F.monotonically_increasing_id()))
    n_chunks, max_length = chunks.agg(F.count("*"), F.max(length)).first()
    if n_chunks and max_length > capacity:
        raise ValueError(
            f"a piece of length {max_length} does not fit a capacity of {capacity}"
        )
    n_pools = max(1, math.ceil(n_chunks / config.pieces_per_pool))
    pooled = chunks.withColumn(pool, F.pmod(F.xxhash64(row_id), F.lit(n_pools)))

    lengths = F.sort_array(F.collect_list(length.cast("int")), asc=False).alias(
        "lengths"
    )
    pool_lengths = pooled.groupBy(F.col(pool).alias("pool")).agg(lengths)
    solutions = _search_packings(pool_lengths, n_pools, capacity, config)
    solutions = solutions.select(
        F.col("pool").alias(pool), F.struct("bins", "offsets").alias(best)
    )
    window = Window.partitionBy(pool).orderBy(length.desc(), row_id)
    ranked = pooled.withColumn(rank, F.row_number().over(window) - 1)
    packed = (
        ranked.join(solutions.hint("merge"), pool)
        .withColumn(
            "sequence_id", F.expr(f"{pool} * {IDS_PER_POOL} + {best}.bins[{rank}]")
        )
        .withColumn("offset", F.expr(f"bigint({best}.offsets[{rank}])"))
        .drop(row_id, pool, rank, best)
    )
    return packed, n_pools


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _search_packings(
    pool_lengths: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best packing's ``bins`` and ``offsets`` for each ``(pool, lengths)`` row."""
    n_partitions = min(
        n_pools * config.islands, shuffle_partitions(pool_lengths.sparkSession)
    )
    individuals = pool_lengths.selectExpr(
        "pool",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "lengths",
        "CAST(NULL AS array<int>) AS bins",
    )
    for epoch in range(config.epochs):
        islands = individuals.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _INDIVIDUAL_SCHEMA
        )

    def select_best_packing(group: pa.Table) -> pa.Table:
        packer, packings = _read_population(group, capacity, SEED)
        bins = packer.emptiest_first(min(packings, key=packer.cost))
        return pa.table(
            {
                "pool": group["pool"][:1],
                "bins": [bins],
                "offsets": [packer.offsets(bins)],
            }
        )

    solution_schema = "pool long, bins array<int>, offsets array<int>"
    return individuals.groupBy("pool").applyInArrow(
        select_best_packing, solution_schema
    )


def _make_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig):
    def evolve_island(group: pa.Table) -> pa.Table:
        pool = group["pool"][0].as_py()
        island = group["island"][0].as_py()
        packer, population = _read_population(
            group, capacity, (SEED, pool, island, epoch)
        )
        population = packer.evolve(population, config)
        survivors = population if epoch + 1 < config.epochs else []
        target_islands = [(island + 1) % config.islands] + [island] * len(survivors)
        return pa.table(
            {
                "pool": pa.array([pool] * len(target_islands), pa.int64()),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [packer.lengths] + [None] * len(survivors),
                "bins": [population[0], *survivors],
            }
        )

    return evolve_island


def _read_population(
    group: pa.Table, capacity: int, seed
) -> tuple["Packer", list[np.ndarray]]:
    """Return a group's packer and its packings, sorted to keep task retries deterministic."""
    lengths = group["lengths"].drop_null()[0].values.to_numpy()
    packings = [bins.values.to_numpy() for bins in group["bins"].drop_null()]
    packings.sort(key=np.ndarray.tobytes)
    return Packer(lengths, capacity, np.random.default_rng(seed)), packings


@dataclass(frozen=True)
class Packer:
    """Genetic operators for one pool. ``lengths`` must be sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, population: list[np.ndarray], config: EvolutionConfig
    ) -> list[np.ndarray]:
        """Run one epoch, initializing the population if empty, and return it sorted best first."""
        lower_bound = max(
            math.ceil(self.lengths.sum() / self.capacity),
            (self.lengths > self.capacity // 2).sum(),
        )
        by_cost = {
            self.cost(bins): bins for bins in population or [self.founder(jitter=0)]
        }
        for _ in range(config.children_per_epoch):
            costs = sorted(by_cost)
            if costs[0][0] <= lower_bound:
                break
            if len(costs) < config.population:
                child = self.founder(jitter=0.1)
            else:
                parent_rank = self.random.integers(len(costs), size=3).min()
                donor_rank = (parent_rank + self.random.integers(1, len(costs))) % len(
                    costs
                )
                child = self.crossover(
                    by_cost[costs[parent_rank]], by_cost[costs[donor_rank]]
                )
            by_cost[self.cost(child)] = child
            by_cost = {
                cost: by_cost[cost] for cost in sorted(by_cost)[: config.population]
            }
        return [by_cost[cost] for cost in sorted(by_cost)[: config.population]]

    def founder(self, jitter: float) -> np.ndarray:
        """Build a best-fit decreasing packing, with relative noise ``jitter`` on the sort keys."""
        sort_keys = self.lengths * (
            1 + jitter * self.random.standard_normal(len(self.lengths))
        )
        empty_packing = np.full(len(self.lengths), UNPLACED, np.int32)
        return self.best_fit(empty_packing, np.argsort(-sort_keys, kind="stable"))

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting whole, well-filled bins from ``donor`` into ``parent``.

        Parent bins that contain an injected chunk are removed, along with a few underfilled bins
        as a mutation. The displaced chunks are reinserted using best-fit decreasing.
        """
        loads = self.fills(parent)
        donor_loads = self.fills(donor)
        slack = self.capacity - loads
        donor_weights = np.bincount(donor, slack[parent]) * (
            donor_loads >= np.median(donor_loads)
        )
        injected = np.isin(donor, self._draw(donor_weights))
        displaced = (
            np.isin(parent, np.r_[parent[injected], self._draw(slack)]) & ~injected
        )
        child = np.where(
            injected, donor + len(loads), np.where(displaced, UNPLACED, parent)
        )
        return self.best_fit(child, np.flatnonzero(displaced))

    def best_fit(self, bins: np.ndarray, pending: np.ndarray) -> np.ndarray:
        """Assign each pending chunk to the fullest bin it fits in, numbering bins consecutively."""
        bins, placed = bins.astype(np.int32), bins != UNPLACED
        bins[placed] = (np.cumsum(np.bincount(bins[placed]) > 0) - 1)[bins[placed]]
        slack = self.capacity - np.bincount(bins[placed], self.lengths[placed]).astype(
            np.int64
        )
        usable = np.flatnonzero(
            slack >= self.lengths[pending].min(initial=self.capacity)
        )
        open_bins = sorted(zip(slack[usable].tolist(), usable.tolist(), strict=True))
        n_bins, assignments = len(slack), []
        for length in self.lengths[pending].tolist():
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
        bins[pending] = assignments
        return bins

    def cost(self, bins: np.ndarray) -> tuple[int, int, bytes]:
        """Return a sort key: fewest bins, then most uneven loads (closest to emptying a bin)."""
        loads = self.fills(bins)
        return len(loads), -int(loads @ loads), np.sort(loads).tobytes()

    def fills(self, bins: np.ndarray) -> np.ndarray:
        """Return each bin's load: the total length of its chunks."""
        return np.bincount(bins, self.lengths).astype(np.int64)

    def emptiest_first(self, bins: np.ndarray) -> np.ndarray:
        """Renumber the bins of a packing by ascending load."""
        return np.argsort(np.argsort(self.fills(bins), kind="stable")).astype(np.int32)[
            bins
        ]

    def offsets(self, bins: np.ndarray) -> np.ndarray:
        """Return each chunk's start offset within its bin."""
        order = np.argsort(bins, kind="stable")
        loads = self.fills(bins)
        global_offsets = np.empty(len(bins), np.int64)
        global_offsets[order] = np.cumsum(self.lengths[order]) - self.lengths[order]
        return (global_offsets - (np.cumsum(loads) - loads)[bins]).astype(np.int32)

    def _draw(self, weights: np.ndarray) -> np.ndarray:
        """Sample up to ``MAX_BINS_MOVED`` bins with replacement, in proportion to ``weights``."""
        cumulative = np.cumsum(weights)
        draws = (
            self.random.random(self.random.integers(1, MAX_BINS_MOVED + 1))
            * cumulative[-1]
        )
        return np.searchsorted(cumulative, draws)
