"""Brute-force, single-machine reference implementations of the library's computations."""

import math

import numpy as np
import pandas as pd

from paysift.schema import FEATURES, INPUTS


def usable(payments: pd.DataFrame | list[dict]) -> pd.DataFrame:
    """Return payments with finite inputs and a valid label, indexed by ID, with ``hour`` added."""
    df = pd.DataFrame(payments).set_index("txn_id").sort_index()
    df = df[np.isfinite(df[list(INPUTS)]).all(axis=1) & df["class_label"].isin([0, 1])]
    return df.assign(hour=np.trunc(df["time_s"] / 3600) % 24).astype(
        {"class_label": int}
    )


def scale_features(df: pd.DataFrame, fitted_on: pd.DataFrame) -> pd.DataFrame:
    """Return the features, scaling amount and hour by the median and IQR of ``fitted_on``."""
    features = df[list(FEATURES)].copy()
    for name in ("amount", "hour"):
        q1, median, q3 = np.quantile(fitted_on[name], [0.25, 0.5, 0.75])
        features[name] = (features[name] - median) / (q3 - q1 or 1.0)
    return features


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def log_loss(labels, probabilities) -> float:
    likelihoods = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return -np.log(np.maximum(likelihoods, 1e-15)).mean()


def neighbors(points: pd.DataFrame, k: int = 5) -> dict[int, list[tuple[float, int]]]:
    """Map each point's ID to the distances and IDs of its k nearest neighbors, excluding itself."""
    ids = points.index.to_numpy()
    matrix = np.ascontiguousarray(points)
    nearest = {}
    for point_id, point in zip(ids, matrix, strict=True):
        distances = np.sqrt(((matrix - point) ** 2).sum(axis=1))
        indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != point_id
        ][:k]
        nearest[point_id] = [(distances[i], ids[i]) for i in indices]
    return nearest


def fit_logistic(
    features, labels, c: float = 1.0, fraud_weight: float = 1.0
) -> np.ndarray:
    """Fit L2 logistic regression by damped Newton steps; return coefficients, intercept last."""
    x = np.column_stack([features, np.ones(len(features))])
    y = np.asarray(labels)
    weights = c * np.where(y == 1, fraud_weight, 1.0)
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])

    def objective(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * y) * (x @ coefs))
            + coefs @ penalty @ coefs / 2
        )

    coefs = np.zeros(x.shape[1])
    for _ in range(60):
        p = logistic_probabilities(coefs, features)
        gradient = x.T @ (weights * (p - y)) + penalty @ coefs
        step = np.linalg.solve((x.T * weights * p * (1 - p)) @ x + penalty, gradient)
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(8)), key=objective
        )
    return coefs


def logistic_probabilities(coefs: np.ndarray, features) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(np.asarray(features) @ coefs[:-1] + coefs[-1])))


def stored_probability(classifier: dict, x: list[float]) -> float:
    """Return a stored classifier's predicted probability for one payment's scaled features."""
    if classifier["kind"] == "logistic_regression":
        values = [
            weight * value
            for weight, value in zip(classifier["weights"], x, strict=True)
        ]
    else:
        nodes = {
            (node["tree_no"], node["node_no"]): node for node in classifier["nodes"]
        }
        values = []
        for tree_no in sorted({tree_no for tree_no, _ in nodes}):
            node = nodes[tree_no, 0]
            while node.get("leaf") is None:
                child_key = (
                    "left_no" if x[node["feature_no"]] <= node["cut"] else "right_no"
                )
                node = nodes[tree_no, node[child_key]]
            values.append(node["leaf"])
    if classifier["kind"] == "random_forest":
        return sum(values) / len(values)
    return math.exp(-np.logaddexp(0, -(classifier["intercept"] + sum(values))))


def isotonic(n_fraud: np.ndarray, n_rows: np.ndarray) -> list[float]:
    """Compute isotonic regression using the min-max formula."""
    n_fraud, n_rows = np.append(0, n_fraud.cumsum()), np.append(0, n_rows.cumsum())
    return [
        ((n_fraud[i:] - n_fraud[:i, None]) / (n_rows[i:] - n_rows[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(n_rows))
    ]
