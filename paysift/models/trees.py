"""Vectorized, level-by-level traversal of stored decision trees for a batch of payments.

Traversal starts at node 0, goes left when the feature is at or below the split threshold (``cut``)
and ends at a node with a ``leaf`` value. Matrices have shape ``(n_features, n_payments)``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature_no": pa.int32(),
        "cut": pa.float64(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "leaf": pa.float64(),
    }
)


class TreeWalker:
    """Evaluates trees stored as flat arrays. Leaves self-loop, so traversal is branchless.

    Each node occupies two slots that differ only in their child pointer: the even slot points to
    the left child and the odd slot to the right child.
    """

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {
            name: nodes[name].fill_null(0).to_numpy() for name in nodes.column_names
        }
        is_leaf = nodes["leaf"].is_valid().to_numpy()
        tree_idx = np.unique(columns["tree_no"], return_inverse=True)[1]
        children = np.searchsorted(
            (tree_idx << 32) + columns["node_no"],
            (tree_idx[:, None] << 32)
            + np.column_stack([columns["left_no"], columns["right_no"]]),
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        frontier = roots = np.flatnonzero(columns["node_no"] == 0)
        depths = np.zeros(len(roots), int)
        while len(frontier := frontier[~is_leaf[frontier]]):
            depths[tree_idx[frontier]] += 1
            frontier = np.unique(children[frontier])

        self._trees = list(zip(2 * roots, depths, strict=True))
        self._child = 2 * children.ravel()
        self._feature = (
            np.where(is_leaf, 0, columns["feature_no"]).astype(np.intp).repeat(2)
        )
        self._cut = columns["cut"].repeat(2)
        self._leaf = columns["leaf"].repeat(2)

    def leaf_values(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf value for each payment, one array per tree."""
        payment_idx = np.arange(features.shape[1])
        offsets = self._feature * len(payment_idx)
        for tree in self._trees:
            yield self._walk(
                tree,
                offsets,
                payment_idx,
                lambda idx, threshold: _take(features, idx) > threshold,
            )

    def swapped_leaf_values(
        self, features: np.ndarray, replacements: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a matrix of leaf values per tree, with only feature ``j`` replaced in row ``j``.

        A payment is re-evaluated only for features whose replacement changes its decision path.
        """
        payment_idx = np.arange(features.shape[1])
        offsets = self._feature * len(payment_idx)
        path_changed = np.zeros(features.size, bool)

        def split_and_track_changes(
            idx: np.ndarray, threshold: np.ndarray
        ) -> np.ndarray:
            goes_right = _take(features, idx) > threshold
            path_changed[idx[goes_right != (_take(replacements, idx) > threshold)]] = (
                True
            )
            return goes_right

        def split_with_replacement(
            idx: np.ndarray, threshold: np.ndarray
        ) -> np.ndarray:
            return (
                np.where(
                    idx == changed_idx, _take(replacements, idx), _take(features, idx)
                )
                > threshold
            )

        for tree in self._trees:
            path_changed.fill(False)
            values = np.tile(
                self._walk(tree, offsets, payment_idx, split_and_track_changes),
                (len(features), 1),
            )
            changed_idx = np.flatnonzero(path_changed)
            values.put(
                changed_idx,
                self._walk(
                    tree,
                    offsets,
                    changed_idx % len(payment_idx),
                    split_with_replacement,
                ),
            )
            yield values

    def _walk(
        self,
        tree: tuple[int, int],
        offsets: np.ndarray,
        payment_idx: np.ndarray,
        goes_right: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Traverse one tree; ``offsets`` locates each slot's feature in the flattened matrix."""
        root, depth = tree
        slot = np.full(len(payment_idx), root)
        for _ in range(depth):
            slot += goes_right(
                _take(offsets, slot) + payment_idx, _take(self._cut, slot)
            )
            slot = _take(self._child, slot)
        return _take(self._leaf, slot)


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather by index. Indices are always valid; wrap mode is the cheapest way to skip checks."""
    return values.take(indices, mode="wrap")
