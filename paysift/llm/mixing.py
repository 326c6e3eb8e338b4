"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. Each
document is then assigned a sampling rate (its expected number of copies) so that the expected token
count of each domain meets its target. Tokens are words delimited by ASCII whitespace.

Rates are fitted by least squares using accelerated projected gradient descent, with one Spark
aggregation over the posteriors per step. A rate is computed from the document's posterior and the
step history, so rates are never joined or collected, and text is never shuffled.
"""

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numeric import double_sql
from paysift.llm.execution import map_texts, uniform_draw, unique_column_name
from paysift.llm.labelled import LabelledSample, labelled_sample, softmax
from paysift.runtime import materialize
from paysift.schema import SEED

BUCKETS = 1 << 15
SMOOTHING = 0.1
"""Interpolation weight of the pooled word distribution in each domain's distribution."""

STEPS_PER_CHECKPOINT = 10


def word_buckets(text: bytes) -> np.ndarray:
    """Return the hash bucket of each word."""
    words = text.lower().split()
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """Naive Bayes over hashed words, with temperature scaling to avoid overconfident posteriors.

    Posteriors have one entry for each of ``domains``, plus a final entry for all other domains.
    """

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    sharpness: float = 1.0

    def membership(self, text: Column) -> Column:
        """Score the full text as ``struct<n_tokens, posterior>``; null or empty gets the prior."""

        def classify(doc: bytes) -> tuple[int, np.ndarray]:
            buckets = word_buckets(doc)
            return len(buckets), softmax(
                self.log_priors + self.sharpness * self.evidence(buckets)
            )

        return map_texts(
            lambda: classify, text, "struct<n_tokens long, posterior array<double>>"
        )

    def evidence(self, buckets: np.ndarray) -> np.ndarray:
        """Return each domain's log-likelihood, scaled down because words are not independent."""
        return self.log_likelihoods.take(buckets, axis=1).sum(axis=1) / math.sqrt(
            len(buckets) + 1
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    rows_per_domain: int = 2_000,
) -> DomainClassifier:
    """Fit a classifier on at most ``rows_per_domain`` labelled documents per domain.

    ``labels`` has columns ``(doc_id, domain)``. Null ids and domains are ignored, and duplicate
    rows count once. A domain with no labelled rows has posterior 0. If there are no labels at all,
    every document is assigned to the "other" class.
    """
    names = F.lit(list(domains)).cast("array<string>")
    n_classes = len(domains) + 1
    index = F.pmod(
        F.array_position(names, F.col("domain").cast("string")) - 1, F.lit(n_classes)
    )
    sample = labelled_sample(
        docs, labels.select("doc_id", index.alias("label")), rows_per_domain
    )
    buckets = F.explode_outer(
        map_texts(lambda: word_buckets, F.col("text"), "array<long>")
    )
    tokens = sample.rows.select(
        F.expr("int(fold = 0) AS held"), "label", buckets.alias("bucket")
    )
    bucket_counts = tokens.dropna().groupBy("held", "label", "bucket").count().toArrow()
    is_holdout, label, bucket, count = (
        column.to_numpy() for column in bucket_counts.columns
    )
    counts = np.zeros((2, n_classes, BUCKETS))
    counts[is_holdout, label, bucket] = count

    log_priors = np.full(n_classes, -np.inf)
    for class_id, total in (sample.totals or {n_classes - 1: 1}).items():
        log_priors[class_id] = math.log(total)
    model = DomainClassifier(tuple(domains), log_priors, _log_likelihoods(counts[0]))
    refit = _log_likelihoods(counts.sum(axis=0))
    return replace(
        model, log_likelihoods=refit, sharpness=_fit_inverse_temperature(model, sample)
    )


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + BUCKETS)
    domain_probs = (counts + pooled_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log((1 - SMOOTHING) * domain_probs + SMOOTHING * pooled_probs)


def _fit_inverse_temperature(model: DomainClassifier, sample: LabelledSample) -> float:
    """Return the inverse temperature that minimizes the model's log loss on the holdout fold."""
    scores = map_texts(
        lambda: lambda text: model.evidence(word_buckets(text)),
        F.col("text"),
        "array<double>",
    )
    holdout_rows = sorted(
        sample.rows.filter("fold = 0").select("label", scores).collect()
    )
    if not holdout_rows:
        return 1.0
    labels, log_likelihoods = map(np.array, zip(*holdout_rows, strict=True))
    weights = sample.weights(labels)

    def log_loss(inverse_temperature: float) -> float:
        posteriors = softmax(model.log_priors + inverse_temperature * log_likelihoods)
        return -weights @ np.log(posteriors[np.arange(len(labels)), labels] + 1e-9)

    return float(min(np.geomspace(0.01, 4, 40), key=log_loss))


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, stored as gradient steps from a shared initial rate.

    Each step holds its momentum followed by one gradient per domain. ``expected_tokens`` holds the
    achieved counts and ``target_tokens`` the requested ones; they differ if targets are infeasible.
    """

    start: float
    max_rate: float
    target_tokens: tuple[float, ...]
    expected_tokens: tuple[float, ...]
    steps: tuple[tuple[float, ...], ...] = ()

    def rate(self, posterior_col: str) -> Column:
        """Compute each document's sampling rate from the posterior in ``posterior_col``."""
        return self.advanced(_initial_state_sql(posterior_col, self.start))["rate"]

    def advanced(self, state_sql: str, start_step: int = 0) -> Column:
        """Apply the remaining steps to ``state_sql``, the state after ``start_step`` steps."""
        steps = [
            f"array({', '.join(map(double_sql, step))})"
            for step in self.steps[start_step:]
        ]
        class_ids = range(len(self.target_tokens))
        gradient_sql = " + ".join(
            f"at.p[{domain}] * step[{domain + 1}]" for domain in class_ids
        )
        update_sql = f"at.rate + step[0] * (at.rate - at.before) - ({gradient_sql})"
        projected_sql = (
            f"least(greatest({update_sql}, 0D), {double_sql(self.max_rate)})"
        )
        return F.expr(
            f"""aggregate(
            CAST(array({", ".join(steps)}) AS array<array<double>>),
            {state_sql},
            (at, step) -> named_struct('rate', {projected_sql}, 'before', at.rate, 'p', at.p))"""
        )


def _initial_state_sql(posterior_col: str, rate: float) -> str:
    """Build the SQL for a document's initial state: current rate, previous rate and posterior."""
    return f"struct({double_sql(rate)} AS rate, {double_sql(rate)} AS before, {posterior_col} AS p)"


def fit_rates(
    scored: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> SamplingRates:
    """Fit sampling rates in ``[0, max_rate]`` to rows of ``(n_tokens, posterior)``.

    The ``total_tokens`` budget defaults to the input token count and is split by ``weights``. The
    weight of a domain with no tokens is redistributed; if no weight remains, rates are uniform.
    Each squared error is divided by its domain's token count, which makes a step size of 1 safe.
    Iteration stops once all totals are within ``tolerance * budget`` of target, or have converged.
    """
    if min(weights) < 0 or max_rate <= 0:
        raise ValueError("weights must not be negative, and max_rate must be positive")
    scored = materialize(scored.select("n_tokens", "posterior"))

    def sum_domain_tokens(rate: Column) -> np.ndarray:
        weighted = scored.select(
            (F.col("n_tokens") * rate).alias("tokens"), "posterior"
        )
        sum_exprs = [
            f"coalesce(sum(tokens * posterior[{i}]), 0D)" for i in range(len(weights))
        ]
        return np.array(weighted.selectExpr(*sum_exprs).first())

    available = sum_domain_tokens(F.lit(1.0))
    budget = available.sum() if total_tokens is None else total_tokens
    initial_rate = float(
        min(budget / available.sum() if available.any() else 1, max_rate)
    )
    active_weights = np.where(available > 0, weights, 0.0)
    current = previous = initial_rate * available
    target = (
        budget * active_weights / active_weights.sum()
        if active_weights.any()
        else current
    )
    rates = SamplingRates(
        initial_rate, max_rate, tuple(target.tolist()), tuple(current.tolist())
    )
    scale = np.maximum(available, 1.0)
    steps_since_restart = 0
    state_sql = _initial_state_sql("posterior", initial_rate)
    start_step = 0
    while (
        len(rates.steps) < max_steps
        and np.abs(current - target).max() > tolerance * budget
    ):
        if len(rates.steps) - start_step == STEPS_PER_CHECKPOINT:
            scored = materialize(
                scored.withColumn("state", rates.advanced(state_sql, start_step))
            )
            state_sql, start_step = "state", len(rates.steps)
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = (current + momentum * (current - previous) - target) / scale
        rates = replace(
            rates, steps=(*rates.steps, (momentum, *gradient.round(12).tolist()))
        )
        previous = current
        current = sum_domain_tokens(rates.advanced(state_sql, start_step)["rate"])
        if np.abs(current - previous).max() <= tolerance * budget / 100:
            break
        improved = ((current - target) ** 2 - (previous - target) ** 2) @ (
            1 / scale
        ) < 0
        steps_since_restart = steps_since_restart + 1 if improved else 0
    return replace(rates, expected_tokens=tuple(current.tolist()))


@dataclass(frozen=True)
class Mixture:
    """A domain classifier and the sampling rates fitted to its posteriors."""

    classifier: DomainClassifier
    rates: SamplingRates

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, domain, posterior, rate, copies`` for each input row.

        ``domain`` is the most probable domain (the first on ties), or null for the "other" class.
        ``copies`` is the stochastically rounded rate, which is the same for identical rows and
        across runs. Null or empty text has no tokens, and its posterior equals the prior.
        """
        plan_df, plan_col = self._planned(docs.select("doc_id", "text"))
        domain_names = F.lit(list(self.classifier.domains)).cast("array<string>")
        predicted_index = F.expr(
            "int(array_position(posterior, array_max(posterior))) - 1"
        )
        return plan_df.select("doc_id", f"{plan_col}.*").select(
            "doc_id",
            "n_tokens",
            F.get(domain_names, predicted_index).alias("domain"),
            "posterior",
            "rate",
            "copies",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting each row unchanged ``copies`` times according to ``plan``."""
        plan_df, plan_col = self._planned(docs)
        copies = F.explode(F.array_repeat(F.lit(0), F.col(f"{plan_col}.copies")))
        return plan_df.withColumn(plan_col, copies).drop(plan_col)

    def _planned(self, docs: DataFrame) -> tuple[DataFrame, str]:
        name = unique_column_name(docs, "mix")
        draw = uniform_draw("doc_id", "text", F.lit(SEED))
        copies = F.floor(F.col(f"{name}.rate") + draw).cast("int")
        return (
            docs.withColumn(name, self.classifier.membership(F.col("text")))
            .withColumn(
                name,
                F.col(name).withField("rate", self.rates.rate(f"{name}.posterior")),
            )
            .withColumn(name, F.col(name).withField("copies", copies))
        ), name


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    rows_per_domain: int = 2_000,
) -> Mixture:
    """Fit the classifier on a bounded sample of ``labels``, and the rates on all documents.

    Domains missing from ``targets`` have weight 0. Empty input produces an empty mixture.
    """
    classifier = fit_domain_classifier(docs, labels, list(targets), rows_per_domain)
    scored = docs.select(classifier.membership(F.col("text")).alias("member")).select(
        "member.*"
    )
    return Mixture(
        classifier, fit_rates(scored, [*targets.values(), 0], total_tokens, max_rate)
    )
