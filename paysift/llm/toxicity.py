"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick against deobfuscated text.

A text's density is its total match weight per word, excluding matches in exception phrases. Weights
are learned from labelled texts and a short seed list, and a sigmoid calibrates the density to a
probability. Scoring takes a single scan with no shuffle.
"""

import itertools
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.execution import map_texts
from paysift.llm.labelled import (
    FOLDS,
    LabelledSample,
    Sigmoid,
    calibrate,
    labelled_sample,
)
from paysift.runtime import materialize, create_small_dataframe

# Common English insults used to seed the lexicon.
SEED_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "loser",
    "losers",
    "moron",
    "morons",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

# Allowlist of benign phrases containing a word that is often an insult.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "idiot light",
    "idiot proof",
    "loser bracket",
    "losers bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
    "trash folder",
)

# Maps Latin letters to their Cyrillic, Greek and other lookalikes.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak substitutions. A 1 can mean i or l, so both letters are normalised to i.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "l": "i",
}

SEED_TEXTS = 20
"""Pseudocount of toxic texts for each seed word; enough clean texts can outweigh it."""

STEM_LENGTHS = (4, 5, 6)
WORDS_PER_STEM = 3
TERM_PRIOR, TERM_LIFT = 0.002, 100
"""Prior probability that a term is toxic, and the assumed lift of such terms in toxic texts."""

FULL_WEIGHT_LIFT = 1000
MIN_WEIGHT = 0.02
PADDING_WORDS = 100
"""Smoothing added to the word count, so one weak match cannot dominate a very short text."""

TYPICAL_ROOT_DENSITIES = (0.0, 0.14)

_DIGIT_OR_SIGN = re.compile(r"[0-9@$!]")
_PUNCTUATION = re.compile(r"[@$!]{3,}|!+(?!\w)|(?<!\w)!+")
_NUMBER = re.compile(r"(?<!\S)\$?[0-9]+(?!\S)")


_LATIN = {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}

# Maps each accented lowercase Latin letter to its normalised base letter.
_UNACCENTED = {
    ord(letter): SUBSTITUTES.get(base, base)
    for letter in map(chr, range(0xC0, 0x1F00))
    if "a" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "z"
}


class _CharFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        folded = chr(codepoint).lower()
        if len(folded) > 1 or ord(folded) not in _UNACCENTED:
            decomposed = unicodedata.normalize(
                "NFKD", _LATIN.get(chr(codepoint), chr(codepoint))
            )
            base_chars = [
                char
                for char in decomposed
                if unicodedata.category(char) not in ("Mn", "Me", "Cf")
            ]
            folded = "".join(_LATIN.get(char, char) for char in base_chars).casefold()
        self[codepoint] = "".join(
            char if char.isalnum() or char in "@$!" else " " for char in folded
        )
        return self[codepoint]


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalising case, invisible characters, homoglyphs and leetspeak.

    Latin letters keep their accents. Standalone numbers become ``#`` rather than letters.
    """
    text = unicodedata.normalize("NFC", text).translate(_CHAR_FOLDING_TABLE)
    if _DIGIT_OR_SIGN.search(text):
        text = _NUMBER.sub("#", _PUNCTUATION.sub(" ", text))
    for substitute, letter in SUBSTITUTES.items():
        text = text.replace(substitute, letter)
    return text.split()


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases weighted from 0 to 1; a trailing ``*`` makes a term a prefix match.

    Accents can be used for obfuscation, but in many languages they distinguish an insult from a
    benign word. Unaccented terms therefore match regardless of accents, while accented terms
    require the same accents.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS

    def density(self, text: Column) -> Column:
        """Return the match weight per word of the full text, or 0 if it is null or empty."""
        return map_texts(self.matcher, text, "double")

    def matcher(self) -> Callable[[bytes], float]:
        """Compile the automaton and return a function that computes the density of one text.

        If several terms start at the same word, only the highest-weighted one counts. Each term is
        capped at three matches plus one per 200 words, so a repeated weak term cannot dominate.
        """
        automaton = ahocorasick.Automaton()
        for term, weight in sorted(self.weights.items(), key=lambda entry: entry[1]):
            pattern = _term_pattern(term)
            automaton.add_word(pattern, (weight, pattern))
        for pattern in map(_term_pattern, self.exceptions):
            automaton.add_word(pattern.translate(_UNACCENTED), (None, pattern))
        automaton.make_automaton()

        def compute_density(text: bytes) -> float:
            words = normalize_words(text.decode(errors="replace"))
            line = f" {' '.join(words)} "
            variants = dict.fromkeys(
                [line, line.translate(_UNACCENTED)] if len(automaton) else []
            )
            best_matches, excluded_offsets = {}, set()
            for end, match in itertools.chain.from_iterable(
                map(automaton.iter, variants)
            ):
                weight, pattern = match
                start = end + 1 - len(pattern)
                if weight is None:
                    excluded_offsets.update(range(start, end))
                else:
                    best_matches[start] = max(best_matches.get(start, match), match)
            counts = Counter(
                match
                for start, match in best_matches.items()
                if start not in excluded_offsets
            )
            max_count = 3 + len(words) // 200
            total = sum(
                weight * min(count, max_count) for (weight, _), count in counts.items()
            )
            return total / (len(words) + PADDING_WORDS)

        return compute_density


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibration curve mapping the square root of its density to a probability."""

    lexicon: Lexicon
    curve: Sigmoid

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text. Null and empty texts score lowest."""
        return self.curve(F.sqrt(self.lexicon.density(text)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    max_terms: int = 50_000,
    seed_words: Sequence[str] = SEED_WORDS,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> ToxicityModel:
    """Fit a model with up to ``max_terms`` terms on up to ``rows_per_label`` texts per label.

    ``labels`` is ``(doc_id, label)`` with 1 for toxic and 0 for clean; other values and nulls are
    ignored, and duplicate rows count once. With no labels, the model uses only the seed words.
    """
    sample = labelled_sample(docs, labels.filter("label IN (0, 1)"), rows_per_label)
    terms = _weighted_terms(sample, seed_words, max_terms)
    *fold_lexicons, full_lexicon = [
        Lexicon(
            {term: weights[i] for term, weights in terms if weights[i] >= MIN_WEIGHT},
            exceptions,
        )
        for i in range(FOLDS + 1)
    ]
    fold_scores = [F.sqrt(lexicon.density(F.col("text"))) for lexicon in fold_lexicons]
    return ToxicityModel(
        full_lexicon, calibrate(sample, fold_scores, TYPICAL_ROOT_DENSITIES)
    )


def _term_pattern(term: str) -> str:
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")


def _distinct_words(text: bytes) -> list[str]:
    return list(set(normalize_words(text.decode(errors="replace"))) - {"#"})


def _strip_accents(word: bytes) -> str:
    return word.decode().translate(_UNACCENTED)


def _weighted_terms(
    sample: LabelledSample, seed_words: Sequence[str], max_terms: int
) -> list:
    """Return the top terms, each with one weight per held-out fold, then its full-sample weight."""
    spark = sample.rows.sparkSession
    count_conditions = {
        f"n{label}_{fold}": (F.col("label") == label) & (F.col("fold") == fold)
        for label in (0, 1)
        for fold in range(FOLDS)
    } | {"seeded": F.col("label").isNull()}
    seeds = {word for seed in seed_words for word in normalize_words(seed)}
    doc_words = map_texts(lambda: _distinct_words, F.col("text"), "array<string>")
    word_counts = materialize(
        sample.rows.select(F.explode_outer(doc_words).alias("term"), "label", "fold")
        .filter("length(term) BETWEEN 1 AND 64")
        .unionByName(
            create_small_dataframe(spark, zip(seeds), "term string"),
            allowMissingColumns=True,
        )
        .groupBy("term")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )

    def count_docs(label: int, holdout: int = FOLDS) -> Column:
        return F.expr(
            " + ".join(f"n{label}_{fold}" for fold in range(FOLDS) if fold != holdout)
        )

    toxic_total, clean_total = word_counts.agg(
        F.sum(count_docs(1)), F.sum(count_docs(0))
    ).first()
    base_rate = ((toxic_total or 0) + 100) / (
        (toxic_total or 0) + (clean_total or 0) + 1000
    )
    variant_cols = ["term", "plain"]
    stems = [
        f"IF(length(term) >= {size}, left({column}, {size}) || '*', term)"
        for column, size in itertools.product(variant_cols, STEM_LENGTHS)
    ]
    term_counts = (
        word_counts.withColumn(
            "plain", map_texts(lambda: _strip_accents, F.col("term"), "string")
        )
        .withColumn(
            "term",
            F.explode(F.array_distinct(F.array(*variant_cols, *map(F.expr, stems)))),
        )
        .withColumn("seeded", F.expr("IF(endswith(term, '*'), 0, seeded)"))
        .groupBy("term")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.count_if(count_docs(1) > 0).alias("forms"),
        )
        .filter(f"forms >= {WORDS_PER_STEM} OR NOT endswith(term, '*')")
    )
    weights = [
        _term_weight(
            count_docs(1, fold) + F.col("seeded") * SEED_TEXTS,
            count_docs(0, fold),
            base_rate,
        )
        for fold in range(FOLDS + 1)
    ]
    return (
        term_counts.filter(count_docs(1) + F.col("seeded") > 0)
        .select("term", F.array(*weights).alias("weights"))
        .filter(F.array_max("weights") >= MIN_WEIGHT)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .collect()
    )


def _term_weight(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Return a term's scaled log lift in toxic texts times its posterior probability of toxicity.

    ``base_rate`` is the expected fraction of a neutral term's occurrences that are in toxic texts.
    """
    toxic_rate = TERM_LIFT * base_rate / (TERM_LIFT * base_rate + 1 - base_rate)
    log_bayes_factor = toxic_count * math.log(
        toxic_rate / base_rate
    ) + clean_count * math.log((1 - toxic_rate) / (1 - base_rate))
    lift = (
        (toxic_count + base_rate)
        / (clean_count + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    scaled_log_lift = F.least(F.log(lift) / math.log(FULL_WEIGHT_LIFT), F.lit(1.0))
    return scaled_log_lift / (1 + F.exp(-log_bayes_factor) / TERM_PRIOR)
