"""Spherical-cap filters whose directions form random product codes.

A vector passes a filter if its cosine similarity to the filter's direction is at least ``height``.
Each direction concatenates one codeword per block, so a code has ``words ** blocks`` filters. List
decoding finds every filter a vector passes without enumerating the rest (Becker, Ducas, Gama and
Laarhoven, SODA 2016).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from paysift.llm.execution import expand_ranges
from paysift.llm.vectors import l2_normalize
from paysift.schema import SEED

MAX_CODEWORDS = 1_024
"""Codewords per block before another block is added. Fewer blocks give more independent filters."""

MIN_DIMENSION = 48
"""Shorter vectors are rotated into this dimension, where small caps still capture similar pairs."""

RANDOM_COLLISION_RATE = 1 / 32
"""Expected number of unrelated vectors that a vector collides with in one filter."""

TRIAL_PAIRS = 5_000
SCORES_PER_BATCH = 200_000


@dataclass(frozen=True)
class CapFilters:
    """``codes`` independently rotated product codes, each regenerated on demand from its index."""

    dimension: int
    blocks: int
    words: int
    height: float
    codes: int

    @staticmethod
    def design(
        dimension: int, count: int, threshold: float, miss_rate: float
    ) -> "CapFilters":
        """Size filters for ``count`` vectors, targeting ``miss_rate`` for pairs at the threshold.

        Caps shrink as the vector count grows, and a vector passes about one filter per code.
        Random rotations make the collision probability depend only on cosine similarity, so it
        can be estimated for a single code from synthetic pairs.
        """
        n_filters = (count + 1_000) / RANDOM_COLLISION_RATE
        blocks = math.ceil(math.log(n_filters, MAX_CODEWORDS))
        code_dim = blocks * _block_width(dimension, blocks)
        heights = np.linspace(1, -1, 20_001)
        areas = np.cumsum((1 - heights**2) ** ((code_dim - 3) / 2))
        height = float(heights[np.searchsorted(areas, areas[-1] / n_filters)])
        trial = CapFilters(
            code_dim, blocks, math.ceil(n_filters ** (1 / blocks)), height, codes=1
        )
        codes = math.ceil(
            math.log(miss_rate) / math.log(1 - trial._catch_rate(threshold))
        )
        return replace(trial, dimension=dimension, codes=codes)

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and ids of the filters each unit vector passes, sorted by row."""
        rows, filter_ids = [], []
        vectors = vectors.astype(np.float32)
        batch_size = math.ceil(SCORES_PER_BATCH / self.words)
        for code_idx in range(self.codes):
            rotation, codewords = self.code(code_idx)
            for start in range(0, len(vectors), batch_size):
                row, cap = self._decode(
                    vectors[start : start + batch_size] @ rotation @ codewords
                )
                rows.append(start + row)
                filter_ids.append(code_idx * self.words**self.blocks + cap)
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids)
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]

    def code(self, code_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate each block's slice of a random rotation and its codewords, as matrix columns."""
        rng = np.random.default_rng((SEED, code_idx))
        width = _block_width(self.dimension, self.blocks)
        q, r = np.linalg.qr(rng.normal(size=(self.blocks * width, self.dimension)))
        rotation = (q * np.sign(r.diagonal())).reshape(self.blocks, width, -1)
        codewords = rng.standard_normal((self.blocks, width, self.words), np.float32)
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            self.blocks
        )
        return np.ascontiguousarray(rotation.transpose(0, 2, 1), np.float32), codewords

    def _decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode block by block, pruning prefixes that cannot reach the cap height.

        A codeword's loss is the gap between its score and the best in its block. The total loss
        must fit within the slack: the sum of the best scores minus the cap height.
        """
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        budget = slack[rows]
        caps = np.zeros(len(rows), np.int64)
        for block, best in zip(scores, max_scores, strict=True):
            row, codeword = np.divmod(
                np.flatnonzero(block >= (best - slack)[:, None]), self.words
            )
            losses = best[row] - block[row, codeword]
            # Losses are below 2, so an offset of 4 per row gives one sort key for (row, loss).
            order = np.argsort(keys := 4.0 * row + losses)
            bounds = np.searchsorted(
                keys[order], [4.0 * rows - 1, 4.0 * rows + budget], "right"
            )
            prefix_idx, positions = expand_ranges(*bounds)
            rows = rows[prefix_idx]
            budget = budget[prefix_idx] - losses[order[positions]]
            caps = caps[prefix_idx] * self.words + codeword[order[positions]]
        return rows, caps

    def _catch_rate(self, cosine: float) -> float:
        """Conservatively estimate the fraction of pairs at this cosine that share a filter."""
        left, noise = np.random.default_rng(0).standard_normal(
            (2, TRIAL_PAIRS, self.dimension)
        )
        left = l2_normalize(left)
        orthogonal = l2_normalize(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        keys = [
            filters * TRIAL_PAIRS + rows
            for rows, filters in map(self.passed, (left, right))
        ]
        n_collisions = len(np.unique(np.intersect1d(*keys) % TRIAL_PAIRS))
        return max(n_collisions - math.sqrt(n_collisions), 1) / TRIAL_PAIRS


def _block_width(dimension: int, blocks: int) -> int:
    return math.ceil(max(dimension, MIN_DIMENSION) / blocks)
