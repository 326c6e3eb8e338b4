"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paysift.llm import queries
from paysift.llm.__main__ import main
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_simhash import reference_simhash


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "floor"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.98),
        (queries.quality_scores, "quality", 4, 2, 0.98),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, sample_root, query, label, modulus, remainder, floor
):
    folder = f"{sample_root}/sf0.1"

    scores = query(spark, folder).toPandas()

    folds = scores["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % modulus
    )
    assert len(scores) == len(table(folder, "documents"))
    assert (
        scores["held_out"].equals(folds == remainder)
        and scores["score"].between(0, 1).all()
    )
    held_out = scores[scores["held_out"]].merge(table(folder, "labels"))
    assert (held_out["predicted"] == held_out[label]).mean() >= floor


@pytest.mark.parametrize(
    ("model", "fit", "modulus", "remainder"),
    [
        (queries.toxicity_model, "fit_toxicity", 5, 0),
        (queries.quality_model, "fit_quality", 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, monkeypatch, model, fit, modulus, remainder
):
    monkeypatch.setattr(queries, fit, lambda docs, labels: labels.collect())

    folds = {
        zlib.crc32(str(row.doc_id).encode()) % modulus
        for row in model(spark, small_dir)
    }

    assert folds == set(range(modulus)) - {remainder}


def test_fingerprints_are_sixteen_hex_digits(spark, tiny_dir):
    result = queries.simhash_near_duplicates(spark, tiny_dir).toPandas()

    joined = result.merge(table(tiny_dir, "documents"))
    assert joined["fingerprint"].tolist() == [
        f"{reference_simhash(t):016x}" for t in joined["text"]
    ]


def test_license_scan_distinguishes_common_licenses_from_other_matches(spark, tmp_path):
    texts = [
        None,
        "CC BY-NC 4.0",
        "An MIT license; the GNU Lesser General Public License.",
    ]
    pd.DataFrame({"doc_id": [1, 2, 3], "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )

    assert sorted(queries.license_scan(spark, str(tmp_path)).collect()) == [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 5, 0, None, None, "", "cc-by-nc", 1.0),
        (3, 9, 2, 1, 6, "gpl,mit", "gpl,lgpl,mit", 1.0),
    ]


@pytest.mark.parametrize(
    ("query", "source", "key"),
    [
        (queries.domain_mix, "documents", "doc_id"),
        (queries.main_text, "pages", "page_id"),
        (queries.embedding_near_duplicates, "embeddings", "vec_id"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, tiny_dir, query, source, key):
    assert sorted(query(spark, tiny_dir).toPandas()[key]) == sorted(
        table(tiny_dir, source)[key]
    )


def test_cli_saves_archives_and_result(spark, tiny_dir, tmp_path):
    main(["warc_archive", "--data", tiny_dir, "--save", str(tmp_path)])

    saved = pd.read_parquet(tmp_path / "result")
    assert sorted(saved["page_id"]) == sorted(table(tiny_dir, "pages")["page_id"])
    assert list(tmp_path.glob("files/*.warc.gz.idx"))


def test_every_twentieth_embedding_gets_twenty_neighbors(spark, tiny_dir):
    neighbors = queries.embedding_neighbors(spark, tiny_dir).toPandas()

    query_ids = table(tiny_dir, "embeddings").query("vec_id % 20 == 0")["vec_id"]
    assert neighbors.groupby("query_id").size().to_dict() == dict.fromkeys(
        query_ids, 20
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, small_dir, output):
    packed = corpus_pipeline.run(spark, small_dir, output).toPandas()

    docs = table(small_dir, "documents")
    labels = table(small_dir, "labels")
    stage_outputs = [
        pd.read_parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic, high_quality, deduplicated, mixed = stage_outputs
    for before, after in zip([docs, *stage_outputs], stage_outputs, strict=False):
        assert list(after.columns) == list(docs.columns)
        assert set(after["doc_id"]) < set(before["doc_id"])
    assert labels.query("toxic == 1")["doc_id"].isin(non_toxic["doc_id"]).mean() < 0.25
    assert (
        labels.query("quality == 0")["doc_id"].isin(high_quality["doc_id"]).mean() < 0.1
    )
    assert (
        labels.query("quality == 1 and toxic == 0")["doc_id"]
        .isin(high_quality["doc_id"])
        .mean()
        > 0.95
    )
    assert deduplicated["text"].is_unique and not high_quality["text"].is_unique
    word_counts = mixed["text"].str.split().str.len().groupby(mixed["lang"]).sum()
    assert (word_counts / word_counts.sum()).to_dict() == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.04
    )

    assert_valid_packing(packed, queries.SEQUENCE_TOKENS)
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encodings = tokenizer.encode_batch(mixed["text"].tolist(), add_special_tokens=False)
    checksums = [
        zlib.crc32(np.array([*encoding.ids, 1], "<u4")[:4096]) for encoding in encodings
    ]
    first_pieces = packed.query("piece == 0")[["doc_id", "ids_crc32"]].itertuples(
        index=False
    )
    assert sorted(first_pieces) == sorted(zip(mixed["doc_id"], checksums, strict=True))


def test_pipeline_handles_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        empty = pq.read_table(f"{tiny_dir}/{name}.parquet").slice(0, 0)
        pq.write_table(empty, tmp_path / f"{name}.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
