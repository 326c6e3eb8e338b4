"""Learned space partitioning: fit a classifier to a balanced partition of a sample's k-NN graph."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from paysift.llm.labelled import softmax
from paysift.llm.vectors import l2_normalize
from paysift.schema import SEED

GRAPH_DEGREE = 10
IMBALANCE = 1.1
SMOOTHING_STEPS = 40
REFINEMENT_STEPS = 20
TRAINING_STEPS = 400
TRAINING_BATCH = 512
LEARNING_RATE = 0.05


def graph_neighbors(queries: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each query's nearest neighbours in the sample, including itself."""
    degree = min(GRAPH_DEGREE + 1, len(unit_vectors))
    return np.argpartition(queries @ unit_vectors.T, -degree, axis=1)[
        :, -degree:
    ].copy()


def balanced_partition(
    neighbors: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions with a small edge cut and sizes at most 10% above the mean.

    Row ``i`` of ``neighbors`` lists the nodes nearest to node ``i``. Recursive spectral bisection
    creates equal partitions; nodes then move to their most connected partition if it has capacity.
    """
    n_nodes = len(neighbors)
    src = np.repeat(np.arange(n_nodes), neighbors.shape[1])
    src, dst = np.r_[src, neighbors.ravel()], np.r_[neighbors.ravel(), src]
    labels = _bisect_graph(n_nodes, src, dst, n_parts, rng)
    capacity = math.ceil(IMBALANCE * n_nodes / n_parts)
    for _ in range(REFINEMENT_STEPS):
        votes = np.bincount(
            src * n_parts + labels[dst], minlength=n_nodes * n_parts
        ).reshape(n_nodes, -1)
        targets = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(n_nodes), labels]
        # Move only a random half per step, or neighbours would swap partitions indefinitely.
        to_move = np.flatnonzero((gain > 0) & (rng.random(n_nodes) < 0.5))
        to_move = to_move[np.lexsort((-gain[to_move], targets[to_move]))]
        rank = np.arange(len(to_move)) - np.searchsorted(
            targets[to_move], targets[to_move]
        )
        to_move = to_move[
            rank < (capacity - np.bincount(labels, minlength=n_parts))[targets[to_move]]
        ]
        labels[to_move] = targets[to_move]
    return labels


def _bisect_graph(
    n_nodes: int,
    src: np.ndarray,
    dst: np.ndarray,
    n_parts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    labels = np.zeros(n_nodes, np.int64)
    if n_parts == 1:
        return labels
    degrees = np.bincount(src, minlength=n_nodes) + 1
    fiedler = rng.standard_normal(n_nodes)
    for _ in range(SMOOTHING_STEPS):
        fiedler = (fiedler + np.bincount(src, fiedler[dst], n_nodes)) / degrees
        fiedler = (fiedler - fiedler.mean()) / (fiedler.std() or 1)
    is_lower = np.argsort(np.argsort(fiedler)) < n_nodes * (n_parts // 2) // n_parts
    for mask, offset, n_subparts in (
        (is_lower, 0, n_parts // 2),
        (~is_lower, n_parts // 2, n_parts - n_parts // 2),
    ):
        is_internal = mask[src] & mask[dst]
        local_ids = np.cumsum(mask) - 1
        edges = local_ids[src[is_internal]], local_ids[dst[is_internal]]
        labels[mask] = offset + _bisect_graph(mask.sum(), *edges, n_subparts, rng)
    return labels


@dataclass(frozen=True, eq=False)
class Router:
    """A softmax classifier that predicts which partitions contain a unit vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @staticmethod
    def undivided(dimension: int) -> "Router":
        """Create a router that assigns every vector to a single partition."""
        return Router(np.zeros((dimension, 1)), np.zeros(1))

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of partition logits per unit vector; higher means more likely."""
        return unit_vectors @ self.weights + self.biases

    def log_chances(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition."""
        logits = self.logits(unit_vectors)
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class RouterTree:
    """A two-level router that selects a region, then a partition. Partition ids are global."""

    top: Router
    below: Sequence[Router]

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.top.weights)

    @property
    def starts(self) -> np.ndarray:
        """The first partition id of each region, followed by the total partition count."""
        return np.cumsum([0, *[len(router.biases) for router in self.below]])

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most likely partition within its most likely region."""
        unit_vectors = l2_normalize(vectors)
        regions = self.top.logits(unit_vectors).argmax(axis=1)
        partition_ids = self.starts[regions]
        for region in np.unique(regions):
            mask = regions == region
            partition_ids[mask] += (
                self.below[region].logits(unit_vectors[mask]).argmax(axis=1)
            )
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        unit_vectors = l2_normalize(vectors)
        regions = zip(self.top.log_chances(unit_vectors).T, self.below, strict=True)
        log_probs = [
            log_prior[:, None] + router.log_chances(unit_vectors)
            for log_prior, router in regions
        ]
        return np.argsort(-np.hstack(log_probs), axis=1, kind="stable")


def fit_router(unit_vectors: np.ndarray, neighbors: np.ndarray, n_parts: int) -> Router:
    """Split a sample's k-NN graph into ``n_parts`` partitions and fit a router to predict them."""
    rng = np.random.default_rng(SEED)
    labels = balanced_partition(neighbors, n_parts, rng)
    return _train_router(unit_vectors, labels[neighbors], n_parts, rng)


def _train_router(
    unit_vectors: np.ndarray,
    neighbor_labels: np.ndarray,
    n_parts: int,
    rng: np.random.Generator,
) -> Router:
    """Train with Adam on soft labels built from the partitions of each point and its neighbours."""
    mean = unit_vectors.mean(axis=0)
    std = max((unit_vectors - mean).std(), 1e-6)
    inputs = np.column_stack([(unit_vectors - mean) / std, np.ones(len(unit_vectors))])
    weights, moment1, moment2 = np.zeros((3, inputs.shape[1], n_parts))
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(unit_vectors), size=TRAINING_BATCH)
        bins = np.arange(TRAINING_BATCH)[:, None] * n_parts + neighbor_labels[batch]
        votes = np.bincount(bins.ravel(), minlength=TRAINING_BATCH * n_parts).reshape(
            -1, n_parts
        )
        errors = softmax(inputs[batch] @ weights) - votes / neighbor_labels.shape[1]
        gradient = inputs[batch].T @ errors / TRAINING_BATCH
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        lr = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
        weights -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    return Router(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)
