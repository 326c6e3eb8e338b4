"""Tests for toxicity lexicon matching and training. All insults are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from paysift.llm.toxicity import PADDING_WORDS, Lexicon, fit_toxicity, normalize_words
from tests.compare import get_physical_plan
from tests.llm import corpus

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser": 0.5,
        "trash": 0.25,
        "shut up": 0.125,
        "zorb*": 0.0625,
        "zorbak": 0.75,
    },
    exceptions=["trash can", "idiot proof"],
)


def matched_weight(text: str) -> float:
    return LEXICON.matcher()(text.encode()) * (
        len(normalize_words(text)) + PADDING_WORDS
    )


@pytest.mark.parametrize(
    "disguise",
    "IDIOT 1d10t id!ot іdіοt ídíöt ｉｄｉｏｔ id\u200biot 𝐢𝐝𝐢𝐨𝐭 idiot!! idiot$$$".split(),
)
def test_obfuscated_terms_are_normalized(disguise):
    assert matched_weight(f"what an {disguise}, really") == pytest.approx(1.0)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("", 0),
        ("idiot l0$er 1oser", 2.0),
        ("closer idiotic trashy", 0),
        ("Shut,\n up", 0.125),
        ("zorb zorbul", 0.125),
        ("zorbak", 0.75),
        ("an idiot-proof trash can", 0),
        ("trash can trash, idiot", 1.25),
        ("idiot " * 9, 3.0),
    ],
)
def test_matcher_handles_words_phrases_stems_and_exceptions(text, weight):
    assert matched_weight(text) == pytest.approx(weight)


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("GRÜNK", 1),
        ("gru\u0308nk", 1),
        ("grunk grùnk", 0),
        ("vlôrp", 1),
        ("grünk täl", 0),
    ],
)
def test_matching_is_accent_sensitive_only_for_accented_terms(text, matches):
    density = Lexicon({"grünk": 1.0, "vlorp": 1.0}, exceptions=["grünk tal"]).matcher()

    assert density(text.encode()) * (
        len(text.split()) + PADDING_WORDS
    ) == pytest.approx(matches)


def test_plain_numbers_are_not_decoded_as_leetspeak():
    assert normalize_words("room 455, $455") == ["room", "#", "#"]


def test_match_density_decreases_with_text_length():
    density = LEXICON.matcher()

    assert (
        density(b"idiot") > 5 * density(f"idiot {corpus.prose(1, 1_000)}".encode()) > 0
    )


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = corpus.prose(seed).split()
    for _ in range(4):
        insult = rng.choice(["grunk", "vlorp", f"zorb{rng.choice('aeiou')}k"])
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_learns_toxic_terms_from_labels_and_detects_them_in_unseen_text(spark):
    rows = [
        (i, make_toxic_text(i) if i % 5 == 0 else corpus.prose(i)) for i in range(400)
    ]
    rows += [(400, "GRUNK! gr\u200bunk, vl0rp zorbyx"), *corpus.ODD_DOCUMENTS]
    label_rows = [(i, int(i % 5 == 0)) for i in range(300)]
    label_rows += [(-1, 0), (-4, 0), (-4, 0), (None, 1), (7, None), (8, 3), (10**6, 1)]
    docs = corpus.documents(spark, rows)

    model = fit_toxicity(docs, corpus.labels(spark, label_rows), rows_per_label=150)
    scored = docs.select("doc_id", model.score(F.col("text")))

    scores = scored.collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert sorted(doc_id for doc_id, score in scores if score >= 0.5) == list(
        range(0, 401, 5)
    )
    assert "zorb*" in model.lexicon.weights
    assert "Exchange" not in get_physical_plan(scored)


def test_learns_toxic_term_that_differs_from_benign_word_only_by_accent(spark):
    suffixes = ["grünk " * 3, "grunk " * 3, "grunk", "", ""]
    rows = [(i, f"{corpus.prose(i)} {suffixes[i % 5]}") for i in range(300)]
    docs = corpus.documents(spark, rows)
    labels = corpus.labels(spark, [(i, int(i % 5 == 0)) for i in range(200)])

    flagged = docs.filter(fit_toxicity(docs, labels).score(docs.text) >= 0.5)

    assert sorted(row.doc_id for row in flagged.collect()) == list(range(0, 300, 5))


def test_empty_training_data_falls_back_to_seed_lexicon(spark):
    model = fit_toxicity(corpus.documents(spark, []), corpus.labels(spark, []))
    docs = corpus.documents(
        spark, [(1, "you stupid 1diot"), (2, "empty the trash can"), (3, None)]
    )

    assert [
        row.doc_id for row in docs.filter(model.score(docs.text) >= 0.5).collect()
    ] == [1]
