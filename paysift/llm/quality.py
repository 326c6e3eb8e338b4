"""Score text quality by comparing compressed sizes under good-text and bad-text dictionaries.

The full text is compressed in short windows, so the dictionaries have the same effect regardless
of document length. The bytes saved by the good dictionary relative to the bad one, per input byte,
are calibrated into a probability. Scoring takes a single scan with no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import zstandard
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

WINDOW_BYTES = 512
DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3

TYPICAL_SAVINGS = (-0.06, 0.1)
"""Typical per-byte savings for bad and good text, respectively."""

PADDING_BYTES = 64
"""Bytes of good text assumed as a smoothing prior, since very short texts give little evidence."""


def windows(text: bytes) -> list[bytes]:
    """Split text into the fewest evenly sized windows of at most ``WINDOW_BYTES``."""
    size = len(text)
    count = math.ceil(len(text) / WINDOW_BYTES)
    return [text[size * i // count : size * (i + 1) // count] for i in range(count)]


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on bad and good text."""

    bad: bytes
    good: bytes

    def saving(self, text: Column) -> Column:
        """Return the bytes saved by the good dictionary over the bad one, per input byte."""
        return map_texts(self.measurer, text, "double")

    def measurer(self) -> Callable[[bytes], float]:
        """Load both dictionaries and return a function that computes a text's per-byte savings."""
        compress_bad = _make_compressor(self.bad)
        compress_good = _make_compressor(self.good)

        def compute_savings(text: bytes) -> float:
            bytes_saved = sum(
                len(compress_bad(w)) - len(compress_good(w)) for w in windows(text)
            )
            return (bytes_saved + TYPICAL_SAVINGS[1] * PADDING_BYTES) / (
                len(text) + PADDING_BYTES
            )

        return compute_savings


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and a calibration curve mapping savings to a probability."""

    dictionaries: Dictionaries
    curve: Sigmoid

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null, empty or blank.

        A model that was not trained on both classes has no basis for rejecting text and returns 1.
        """
        is_trained = self.dictionaries.bad and self.dictionaries.good
        probability = (
            self.curve(self.dictionaries.saving(text)) if is_trained else F.lit(1.0)
        )
        return F.when(text.rlike(r"\S"), probability).otherwise(0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4_000,
    windows_per_label: int = 8_000,
) -> QualityModel:
    """Fit a quality model on at most ``rows_per_label`` documents per label.

    ``labels`` is ``(doc_id, label)`` with 1 for good and 0 for bad; other values and nulls are
    ignored, and duplicate rows count once. Each dictionary is trained on at most
    ``windows_per_label`` sampled windows. The calibration curve is fitted on whole documents,
    each scored with out-of-fold dictionaries.
    """
    sample = labelled_sample(docs, labels.filter("label IN (0, 1)"), rows_per_label)
    windows_by_label = [
        _sample_windows(sample, label, windows_per_label) for label in (0, 1)
    ]
    *fold_dictionaries, full_dictionaries = [
        Dictionaries(
            *[
                _train_dictionary([w for w, fold in pairs if fold != holdout])
                for pairs in windows_by_label
            ]
        )
        for holdout in range(FOLDS + 1)
    ]
    fold_savings = [
        dictionaries.saving(F.col("text")) for dictionaries in fold_dictionaries
    ]
    return QualityModel(
        full_dictionaries, calibrate(sample, fold_savings, TYPICAL_SAVINGS)
    )


def _sample_windows(
    sample: LabelledSample, label: int, count: int
) -> list[tuple[bytes, int]]:
    windows_col = map_texts(lambda: windows, F.col("text"), "array<binary>")
    docs = sample.rows.filter(F.col("label") == label)
    windows_df = docs.select(
        F.posexplode_outer(windows_col).alias("place", "part"), "fold"
    ).dropna()
    sampled_rows = (
        windows_df.orderBy(F.xxhash64("part", "place"), "fold").limit(count).collect()
    )
    return [(bytes(row.part), row.fold) for row in sampled_rows]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there is too little data."""
    try:
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]
    return trained.as_bytes()


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress
