"""Fitted classifiers as plain numbers, whichever tool trained them.

Each gives its fraud probability in two forms: as a column, and for a NumPy matrix inside a task.
Such a matrix has one row per feature and one column per payment.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.functions.arrays import stack_columns
from paysift.functions.numeric import double_sql
from paysift.models.trees import NODE_SCHEMA, TreeWalker

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

KINDS = (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_TREES)
"""From the simplest to the most involved, which is the order of preference between equals."""


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """From log odds to probability."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression. Its column is plain arithmetic that stays in generated JVM code."""

    kind: ClassVar[str] = LOGISTIC_REGRESSION
    intercept: float
    weights: tuple[float, ...]

    def probability_column(self, features: Sequence[str]) -> Column:
        """The fraud probability, given SQL for each feature."""
        terms = [
            f"{double_sql(w)} * {x}"
            for w, x in zip(self.weights, features, strict=True)
        ]
        margin = " + ".join([double_sql(self.intercept), *terms])
        return F.expr(f"1d / (1d + exp(-({margin})))")

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The fraud probability of each payment in the matrix."""
        return sigmoid(self._margins(features))

    def swapped_probabilities(
        self, features: np.ndarray, swaps: np.ndarray
    ) -> np.ndarray:
        """Row ``j``: the probabilities if feature ``j`` alone took its values from ``swaps``."""
        shifts = np.array(self.weights)[:, None] * (swaps - features)
        return sigmoid(self._margins(features) + shifts)

    def to_json(self) -> dict[str, Any]:
        """A JSON document for :func:`classifier_from_json`."""
        return {
            "kind": self.kind,
            "intercept": self.intercept,
            "weights": list(self.weights),
        }

    def _margins(self, features: np.ndarray) -> np.ndarray:
        # Term by term, as in the column: a matrix product may round equal payments differently.
        margins = np.full(features.shape[1], self.intercept)
        for weight, values in zip(self.weights, features, strict=True):
            margins += weight * values
        return margins


@dataclass(frozen=True)
class TreeEnsemble:
    """A random forest, which averages its trees, or boosted trees, which add up log odds."""

    kind: str
    intercept: float | None
    nodes: pa.Table

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.nodes["tree_no"].unique())

    def first_trees(self, count: int) -> "TreeEnsemble":
        """The ensemble as it was after its first ``count`` trees."""
        numbers = self.nodes["tree_no"].to_numpy()
        kept = np.isin(numbers, np.unique(numbers)[:count])
        return TreeEnsemble(self.kind, self.intercept, self.nodes.filter(kept))

    def probability_column(self, features: Sequence[str]) -> Column:
        """The fraud probability, given SQL for each feature.

        Tens of thousands of nodes are too many for a CASE expression, so whole Arrow batches walk
        each tree together.
        """

        @F.arrow_udf("double")
        def tree_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(self.probabilities(stack_columns(batch.flatten())))

        fields = ", ".join(f"{feature} AS x{at}" for at, feature in enumerate(features))
        return tree_probability(F.expr(f"struct({fields})"))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The fraud probability of each payment in the matrix."""
        return self._link(sum(self._walker.leaf_values(features)), self.n_trees)

    def staged_probabilities(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """The probabilities after the first tree, the first two, and so on."""
        totals = accumulate(self._walker.leaf_values(features))
        return (self._link(total, count) for count, total in enumerate(totals, start=1))

    def swapped_probabilities(
        self, features: np.ndarray, swaps: np.ndarray
    ) -> np.ndarray:
        """Row ``j``: the probabilities if feature ``j`` alone took its values from ``swaps``."""
        return self._link(
            sum(self._walker.swapped_leaf_values(features, swaps)), self.n_trees
        )

    def to_json(self) -> dict[str, Any]:
        """A JSON document for :func:`classifier_from_json`."""
        return {
            "kind": self.kind,
            "intercept": self.intercept,
            "nodes": self.nodes.to_pydict(),
        }

    @cached_property
    def _walker(self) -> TreeWalker:
        return TreeWalker(self.nodes)

    def _link(self, total: np.ndarray, n_trees: int) -> np.ndarray:
        return (
            total / n_trees
            if self.kind == RANDOM_FOREST
            else sigmoid(self.intercept + total)
        )


Classifier = LinearClassifier | TreeEnsemble


def classifier_from_json(document: Mapping[str, Any]) -> Classifier:
    """Rebuild a classifier; ``nodes`` may be anything that Arrow can make a table of."""
    kind = document["kind"]
    if kind == LOGISTIC_REGRESSION:
        return LinearClassifier(document["intercept"], tuple(document["weights"]))
    if kind in (RANDOM_FOREST, BOOSTED_TREES):
        nodes = pa.table(document["nodes"], schema=NODE_SCHEMA)
        return TreeEnsemble(kind, document["intercept"], nodes)
    raise ValueError(f"unknown kind of classifier: {kind}")
