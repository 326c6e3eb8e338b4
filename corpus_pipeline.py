"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last return rows of ``docs`` with the schema unchanged. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from paysift.llm import queries
from paysift.llm.simhash import drop_near_duplicates
from paysift.runtime import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fit on the ``sf_dir`` labels. Empty texts are kept."""
    model = queries.toxicity_model(spark, sf_dir)
    return docs.filter(model.score(docs["text"]) < queries.TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter on the compression classifier's score. Null, empty and blank texts are dropped."""
    model = queries.quality_model(spark, sf_dir)
    return docs.filter(model.score(docs["text"]) >= queries.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, per group of exact or near duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target weights, preserving the token count."""
    return queries.fit_language_mixture(docs).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk to a sequence. Each copy of an upsampled document is packed."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_near_dedup", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each result to Parquet and reading it back.

    ``output`` is a new directory in which each result is stored under its stage's name.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
