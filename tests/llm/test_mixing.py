"""Test data mixing to target weights, using synthetic languages and posteriors."""

from collections import Counter

import numpy as np
import pytest

from paysift.llm.mixing import STEPS_PER_CHECKPOINT, fit_mixture, fit_rates
from paysift.runtime import create_small_dataframe
from tests.compare import get_physical_plan
from tests.llm import corpus

DOCUMENT_SCHEMA = "doc_id long, text string, domain string"


def solve(spark, token_counts, posteriors, weights, **kwargs):
    rows = zip(range(len(token_counts)), token_counts, posteriors, strict=True)
    memberships = create_small_dataframe(
        spark, rows, "id long, n_tokens long, posterior array<double>"
    )
    rates = fit_rates(memberships.coalesce(2), weights, **kwargs)
    rate_rows = memberships.orderBy("id").select(rates.rate("posterior")).collect()
    return rates, np.array(rate_rows)[:, 0]


def test_rates_meet_token_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 900, 500)
    posteriors = rng.dirichlet([1, 0.5, 0.3], 500)

    rates, doc_rates = solve(
        spark, token_counts, posteriors, [0.3, 0.3, 0.4], total_tokens=100_000
    )

    assert (doc_rates * token_counts) @ posteriors == pytest.approx(
        [30_000, 30_000, 40_000], abs=10
    )
    assert (doc_rates * token_counts) @ posteriors == pytest.approx(
        rates.expected_tokens
    )
    assert len(rates.steps) > STEPS_PER_CHECKPOINT
    assert doc_rates.min() == 0 and doc_rates.max() <= 4 and len(set(doc_rates)) > 300


def test_infeasible_targets_get_closest_rates_within_bounds(spark):
    rates, doc_rates = solve(
        spark, [100, 900], [[1, 0, 0], [0, 1, 0]], [0.4, 0.4, 0.2], max_rate=2
    )

    assert rates.target_tokens == (500, 500, 0)
    assert doc_rates == pytest.approx([2, 5 / 9])


def test_resamples_skewed_corpus_by_predicted_language(spark):
    langs = ["en"] * 7 + ["de", "fr", "es"]
    rows = [
        (i, corpus.prose(i, 60, langs[i % 10]), langs[i % 10] if i < 200 else None)
        for i in range(1_000)
    ]
    docs = corpus.table(spark, rows, DOCUMENT_SCHEMA)

    mixture = fit_mixture(docs, docs, {"en": 0.5, "de": 0.3, "fr": 0.2, "absent": 0.5})

    plan = mixture.plan(docs).orderBy("doc_id").toPandas()
    assert plan["domain"].tolist() == (["en"] * 7 + ["de", "fr", None]) * 100
    expected_tokens = (plan["rate"] * plan["n_tokens"]).to_numpy() @ np.stack(
        plan["posterior"]
    )
    assert expected_tokens == pytest.approx([30_000, 18_000, 12_000, 0, 0], abs=10)
    sampled = mixture.sample(docs)
    copy_counts = Counter(row.doc_id for row in sampled.collect())
    assert sampled.schema == docs.schema and "Exchange" not in get_physical_plan(
        sampled
    )
    assert [copy_counts[i] for i in range(1_000)] == plan["copies"].tolist()
    assert plan.query("domain == 'en'")["copies"].sum() == pytest.approx(500, abs=40)


@pytest.mark.parametrize("rows", [[], corpus.ODD_DOCUMENTS], ids=["empty", "odd"])
@pytest.mark.parametrize("domain", ["en", None])
def test_sampling_preserves_rows_with_at_most_one_domain(spark, rows, domain):
    docs = corpus.table(spark, [(*row, domain) for row in rows], DOCUMENT_SCHEMA)

    sampled = fit_mixture(docs, docs, {"en": 0.5, "de": 0.5}).sample(docs)

    assert Counter(sampled.collect()) == Counter(docs.collect())
