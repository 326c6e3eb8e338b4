"""Synthetic texts, labels and vectors for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from paysift.runtime import create_small_dataframe

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "en": "th er on an re ing ed".split(),
    "de": "sch ung ich ein ge ber ü".split(),
    "fr": "eau que ment ier oi é ç".split(),
    "es": "ción ado os ll ñ ja ez".split(),
}

# The operators' intermediate and output column names, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "score label fold row place node leader mix rate copies ticket pool rank best salt digest scope"
    " site page partition piece ids Template a.b"
).split()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    lengths = rng.choices((1, 2, 3, 4), k=words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if f"{name} " not in schema
    ]
    return (
        create_small_dataframe(spark, rows, schema)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def labels(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, label int").coalesce(2)


ODD_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (None, prose(9_001)),
    (None, None),
    (-4, prose(9_002)),
    (-4, prose(9_002)),
    (-4, prose(9_003)),
    (-5, prose(9_004, words=40_000)),
    (-6, "x" * 100_000),
    (2**62, "\x00 🧾 größe\u00a0İK \u2028"),
]
