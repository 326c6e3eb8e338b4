"""Detect licence names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is joined on its hash to the matching positions in the templates.
Each match votes for its diagonal: the document position minus the template position. A verbatim
copy puts all its votes on one diagonal, while insertions and deletions shift later matches to a
nearby one. Nearby diagonals are therefore merged into bands, and each band is verified as a span.

Document text is read once and never shuffled; only the votes are shuffled.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.license_templates import TEMPLATES, Template
from paysift.runtime import broadcast_if_small, materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Matches a word in ASCII-lowercased text: a run of a-z, digits and non-ASCII characters."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TEMPLATE_COLUMNS = ("template", "label", "size", "width", "min_similarity")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matching ``spans``, in text order, for each input row.

    A span has zero-based ``first_word`` and ``last_word``, ``template`` (index in ``templates``),
    ``label`` and ``similarity``: the number of words matched in order, divided by the greater of
    the span and template lengths. Diagonals merge across gaps of up to ``max_drift`` words, limited
    by the template's ``min_similarity``; if that is 1, each exact occurrence is a separate span.

    Null or empty text has no words and no spans. Rows with null or duplicate ids are scanned
    independently. Empty input produces an empty result.
    """
    sizes = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if not sizes or min(*sizes, gram_words) < 1:
        raise ValueError(
            "there must be templates, and they and the k-grams must have words"
        )
    hashed = min(*sizes, gram_words)
    template_ngrams = _template_ngrams(docs.sparkSession, templates, gram_words, hashed)
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    # The hashed prefix is capped at the shortest template's length, so also compare every word.
    conditions = [
        f"(width <= {i} OR gram.w{i} = wanted.w{i})" for i in range(gram_words)
    ]
    votes = materialize(
        _explode_ngrams(rows, gram_words, hashed)
        .join(
            broadcast_if_small(template_ngrams, sum(sizes)),
            F.expr(" AND ".join(["gram_hash = wanted_hash", *conditions])),
            "left",
        )
        .filter("template IS NOT NULL OR gram.w0 IS NULL")
        .select("doc_id", "row", "place", "template_place", *_TEMPLATE_COLUMNS)
    )
    word_counts = votes.filter("template IS NULL").selectExpr(
        "row", "doc_id", "place AS n_words"
    )
    span = F.struct("first_word", "last_word", "template", "label", "similarity")
    spans = (
        _verify_bands(_candidate_bands(votes.filter("template IS NOT NULL"), max_drift))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return word_counts.join(spans, "row", "left").selectExpr(
        "doc_id", "bigint(n_words) AS n_words", "coalesce(spans, array()) AS spans"
    )


def words(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z. Null text yields an empty array."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD_PATTERN), 0)


def _explode_ngrams(rows: DataFrame, gram_words: int, hashed: int) -> DataFrame:
    """Explode ``text`` into one row per word position, with ``place``, ``gram`` and ``gram_hash``.

    N-grams are null-padded past the end of the text. An all-null sentinel follows the last word.
    """
    tokenized = rows.withColumn(
        "text", F.array_append(words(F.col("text")), F.lit(None))
    )
    slices = [
        F.slice("text", i + 1, F.size("text")).alias(f"w{i}") for i in range(gram_words)
    ]
    ngrams = tokenized.select(
        "*", F.posexplode_outer(F.arrays_zip(*slices)).alias("place", "gram")
    )
    hash_cols = [f"gram.w{i}" for i in range(hashed)]
    return ngrams.drop("text").withColumn("gram_hash", F.xxhash64(*hash_cols))


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int, hashed: int
) -> DataFrame:
    """Return all template n-grams. A template shorter than n yields one of smaller ``width``."""
    payload = json.dumps(
        [{"template": i, **t._asdict()} for i, t in enumerate(templates)]
    )
    schema = (
        "array<struct<template int, label string, text string, min_similarity double>>"
    )
    rows = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.from_json(F.lit(payload), schema)))
        .withColumn("size", F.size(words(F.col("text"))))
        .withColumn("width", F.least("size", F.lit(gram_words)))
    )
    return (
        _explode_ngrams(rows, gram_words, hashed)
        .filter("place + width <= size")
        .withColumnsRenamed(
            {"place": "template_place", "gram": "wanted", "gram_hash": "wanted_hash"}
        )
    )


def _candidate_bands(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands and return the ``anchors`` of those with enough votes."""
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    max_gap = F.expr(f"least({max_drift}, floor((1 - min_similarity) * size))")
    anchors_sql = (
        "transform(places, place -> struct(place, -votes AS weakness, diagonal))"
    )
    return (
        votes.repartition("row")
        .groupBy(
            "row",
            *_TEMPLATE_COLUMNS,
            F.expr("place - template_place").alias("diagonal"),
        )
        .agg(F.count("*").alias("votes"), F.collect_list("place").alias("places"))
        .withColumn(
            "apart", F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
        )
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy("row", *_TEMPLATE_COLUMNS, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.expr(f"sort_array(flatten(collect_list({anchors_sql})))").alias(
                "anchors"
            ),
        )
        .filter("votes * width >= min_similarity * size")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Score each band by greedy anchor chaining and keep those that meet ``min_similarity``.

    An anchor's words count only if it advances in both the document and the template. When anchors
    share a position, the one on the diagonal with the most votes is tried first.
    """
    advance_sql = (
        "least(next.place - at.place, next.place - next.diagonal - at.template_place)"
    )
    chain_sql = f"""aggregate(
        anchors,
        struct(-width AS place, -width AS template_place, 0 AS matched),
        (at, next) -> IF({advance_sql} <= 0, at, struct(
            next.place AS place,
            next.place - next.diagonal AS template_place,
            at.matched + least(width, {advance_sql}) AS matched)))"""
    return (
        bands.withColumn("walk", F.expr(chain_sql))
        .withColumn("first_word", F.expr("bigint(anchors[0].place)"))
        .withColumn("last_word", F.expr("bigint(walk.place + width - 1)"))
        .withColumn("longer", F.expr("greatest(size, last_word - first_word + 1)"))
        .withColumn("similarity", F.expr("walk.matched / longer"))
        .filter("similarity >= min_similarity")
    )
