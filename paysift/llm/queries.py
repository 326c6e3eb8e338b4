"""Predefined corpus jobs that run on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, label).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import embedding_dedup, simhash, warc
from paysift.llm.license_templates import COMMON_NAMES
from paysift.llm.licenses import scan_licenses
from paysift.llm.mixing import Mixture, fit_mixture
from paysift.llm.packing import pack_sequences
from paysift.llm.pieces import tokenize_and_chunk
from paysift.llm.quality import QualityModel, fit_quality
from paysift.llm.search import nearest_neighbors
from paysift.llm.style_tree import extract_main_text
from paysift.llm.toxicity import ToxicityModel, fit_toxicity
from paysift.runtime import scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior, target-mix sampling rate and copy count."""
    docs = read_table(spark, data_dir, "documents")
    return fit_language_mixture(docs).plan(docs)


def warc_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back each record's metadata.

    ``output`` is a new directory for the normalised archives and their indexes.
    """
    pages = read_table(spark, data_dir, "pages")
    output = output or scratch_folder(spark, "archives")
    manifest = warc.write_archives(pages, scratch_folder(spark, "streams"))
    warc.normalize_archives(warc.with_revisits(manifest, min_bytes=0), output)
    records = warc.fetch_records(warc.read_index(spark, output), output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and locate mentions of the three most common ones.

    The ``base`` columns summarise those mentions; ``first_word`` and ``last_word`` are the start
    positions of the first and last. ``score`` is the highest span similarity, or 0 with no spans.
    """
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(COMMON_NAMES))
    return scanned_df.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels."""
    score = toxicity_model(spark, data_dir).score(F.col("text"))
    return _predict_holdout(
        spark, data_dir, _is_toxicity_holdout(), score, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    score = quality_model(spark, data_dir).score(F.col("text"))
    return _predict_holdout(
        spark, data_dir, _is_quality_holdout(), score, QUALITY_THRESHOLD
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    result_df = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return result_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (same label, cosine >= 0.93) and its group."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.near_duplicates(vectors, threshold=0.93, within="label")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text without site boilerplate, and add its character count."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the directory's labels, excluding the holdout set."""
    return fit_toxicity(
        *_read_training_data(spark, data_dir, "toxic", _is_toxicity_holdout())
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the directory's labels, excluding the holdout set."""
    return fit_quality(
        *_read_training_data(spark, data_dir, "quality", _is_quality_holdout())
    )


def fit_language_mixture(docs: DataFrame) -> Mixture:
    """Fit the language mixture, training the classifier on rows that have a ``lang`` value."""
    return fit_mixture(
        docs, docs.selectExpr("doc_id", "lang AS domain"), LANGUAGE_WEIGHTS
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with their CRC-32.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_toxicity_holdout() -> Column:
    return F.expr("crc32(string(doc_id)) % 5 <=> 0")


def _is_quality_holdout() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def _read_training_data(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label).alias("label")
    )
    return read_table(spark, data_dir, "documents"), labels.filter(~held_out)


def _predict_holdout(
    spark: SparkSession,
    data_dir: str,
    held_out: Column,
    score: Column,
    threshold: float,
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
