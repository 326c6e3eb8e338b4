"""Test the compression-based quality classifier on synthetic prose and corrupted text."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysift.llm.labelled import fit_sigmoid, labelled_sample
from paysift.llm.quality import WINDOW_BYTES, fit_quality, windows
from tests.compare import collect_sorted_rows
from tests.llm import corpus


def make_low_quality_text(seed: int, words: int = 120) -> str:
    text = corpus.prose(seed, words)
    return [text.upper().replace(" ", "!! "), text.replace(" ", "### ")][seed // 4 % 2]


@given(st.integers(0, 5_000))
def test_windows_cover_the_whole_text(size):
    text = np.random.default_rng(size).bytes(size)

    assert b"".join(windows(text)) == text
    assert all(0 < len(window) <= WINDOW_BYTES for window in windows(text))


def test_classifies_unseen_texts_of_any_length(spark):
    rows = [
        (i, make_low_quality_text(i) if i % 4 == 0 else corpus.prose(i))
        for i in range(400)
    ]
    rows += [
        (400, make_low_quality_text(400, 30_000)),
        (401, corpus.prose(401, 30_000)),
    ]
    rows += [(404, corpus.prose(404, 300) + make_low_quality_text(404, 30_000))]
    label_rows = [(i, int(i % 4 > 0)) for i in range(300)] + [
        (-1, 0),
        (None, 1),
        (5, None),
    ]
    docs = corpus.documents(spark, rows + corpus.ODD_DOCUMENTS)

    model = fit_quality(docs, corpus.labels(spark, label_rows))
    scored_rows = docs.select("doc_id", model.score(docs.text)).collect()

    scores = dict(scored_rows)
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [doc_id for doc_id, _ in rows if scores[doc_id] < 0.7] == list(
        range(0, 405, 4)
    )
    assert [scores[doc_id] for doc_id in (-1, -2, -3)] == [0, 0, 0]


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_fits_model_with_few_or_no_labels(spark, known):
    docs = corpus.documents(
        spark, [(1, corpus.prose(1)), (2, make_low_quality_text(2))]
    )

    model = fit_quality(docs, corpus.labels(spark, known))

    (_, good_score), (_, bad_score) = sorted(
        docs.select("doc_id", model.score(docs.text)).collect()
    )
    assert good_score > bad_score if len(known) == 2 else good_score == bad_score == 1


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs = corpus.documents(
        spark, [(i, f"text {i}") for i in range(300)] + [(0, "twin")] * 50
    )
    labels = corpus.labels(spark, [(i, int(i < 20)) for i in range(400)] * 2)

    sample = labelled_sample(docs, labels, rows_per_label=30)

    assert sample.totals == {0: 280, 1: 20}
    assert dict(sample.rows.groupBy("label").count().collect()) == {0: 30, 1: 20}
    repartitioned_sample = labelled_sample(
        docs.repartition(5), labels.repartition(3), rows_per_label=30
    )
    assert collect_sorted_rows(repartitioned_sample.rows) == collect_sorted_rows(
        sample.rows
    )


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(scale=0.1, size=50_000)
    labels = (rng.random(50_000) < 1 / (1 + np.exp(1 - 30 * raw_scores))).astype(int)

    sigmoid = fit_sigmoid(raw_scores, labels, np.ones(50_000))

    assert (sigmoid.slope, sigmoid.intercept) == pytest.approx((30, -1), rel=0.05)
