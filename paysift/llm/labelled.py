"""Bounded sampling of labelled texts, and calibration of raw scores into probabilities."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.execution import bounded_sample
from paysift.runtime import broadcast_if_small, materialize, shuffle_partitions

FOLDS = 4
MAX_SAMPLE_TASKS = 32


@dataclass(frozen=True)
class LabelledSample:
    """Distinct ``(text, label, fold)`` rows, with the total document count for each label."""

    rows: DataFrame
    totals: dict[int, int]
    rows_per_label: int

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights: the number of labelled documents each sampled row represents."""
        return np.array(
            [max(1, self.totals[label] / self.rows_per_label) for label in labels]
        )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> LabelledSample:
    """Draw a stratified sample of at most ``rows_per_label`` full texts per label.

    ``labels`` is ``(doc_id, label)``, with few distinct labels. Ids are sampled first, so only
    sampled texts are shuffled. Null ids and labels are ignored, null texts are treated as empty,
    and duplicates count once. If an id has several texts, the minimum is used.
    """
    doc_labels = labels.select("doc_id", F.col("label").cast("int")).dropna().distinct()
    matched = materialize(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    totals = dict(matched.groupBy("label").count().collect())
    samples = [
        bounded_sample(
            matched.filter(F.col("label") == label), "doc_id", rows_per_label, total
        )
        for label, total in totals.items()
    ]
    sample_ids = reduce(DataFrame.union, samples, matched.limit(0))
    texts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(
            broadcast_if_small(sample_ids, len(samples) * rows_per_label, row_bytes=32),
            "doc_id",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"))
        .repartition(
            min(shuffle_partitions(docs.sparkSession), MAX_SAMPLE_TASKS), "text"
        )
        .distinct()
    )
    return LabelledSample(
        materialize(texts.coalesce(MAX_SAMPLE_TASKS)), totals, rows_per_label
    )


@dataclass(frozen=True)
class Sigmoid:
    """A monotonically increasing mapping from a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(score * self.slope + self.intercept)))


def calibrate(
    sample: LabelledSample, scores: list[Column], priors: tuple[float, float]
) -> Sigmoid:
    """Fit Platt scaling on out-of-fold scores.

    ``scores[f]`` scores ``text`` with a model trained without fold ``f``. ``priors`` holds the
    typical scores for labels 0 and 1. Each is added as one pseudo-observation, so the curve is
    defined even without labels. If the fitted slope is not positive, only the priors are used.
    """
    folds = [
        sample.rows.filter(F.col("fold") == fold).select(
            score.alias("measure"), "label"
        )
        for fold, score in enumerate(scores)
    ]
    scored = reduce(DataFrame.union, folds).toArrow()
    scored = scored.sort_by([("measure", "ascending"), ("label", "ascending")])
    labels = scored["label"].to_numpy()
    fitted = fit_sigmoid(
        np.r_[scored["measure"].to_numpy(), priors],
        np.r_[labels, 0, 1],
        np.r_[sample.weights(labels), 1, 1],
    )
    return (
        fitted
        if fitted.slope > 0
        else fit_sigmoid(np.array(priors), np.arange(2), np.ones(2))
    )


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Sigmoid:
    """Fit weighted logistic regression by damped Newton steps; label smoothing keeps it finite."""
    pos_weight = weights[labels == 1].sum()
    neg_weight = weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design @ params) - targets * (design @ params)
        )

    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (
            design.T * (weights * probs * (1 - probs))
        ) @ design + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (probs - targets)))
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-8:
            break
    return Sigmoid(*coefs.tolist())


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
