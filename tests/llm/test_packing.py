"""Test chunking against the reference tokenizer, and sequence packing invariants and bounds."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysift.llm.packing import (
    EvolutionConfig,
    Packer,
    assemble_sequences,
    pack_sequences,
)
from paysift.llm.pieces import tokenize_and_chunk, make_encoder
from tests.llm import corpus


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_valid_packing(packed: pd.DataFrame, capacity: int) -> None:
    packed = packed.sort_values(["sequence_id", "offset", "length"])
    end_offsets = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] + packed["length"] == end_offsets).all() and (
        end_offsets <= capacity
    ).all()


def make_triplet_lengths(n_bins: int) -> list[int]:
    """Generate ``n_bins`` triplets of lengths that each sum to 1,000, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1_000 - first) // 2)
    return np.r_[first, second, 1_000 - first - second].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = make_encoder(tokenizer.to_str())
    fragments = [*"aZ9'sΣé.!  \t\n\x0b\x1c\u00a0\u0301\u2028🧾", "<|endoftext|>", "the"]

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.sampled_from(fragments), max_size=30).map("".join))
    def assert_same_token_ids(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected

    assert_same_token_ids()


def test_packs_every_token_into_exactly_one_sequence(spark):
    rows = [(i, corpus.prose(i, 1 + i % 70)) for i in range(200)] + corpus.ODD_DOCUMENTS
    rows += [(300 + extra, "a " * (254 + extra)) for extra in range(3)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = enumerate(range(0, len(ids), 256))
        expected.update(
            (doc_id, n, start, ids[start : start + 256].tobytes())
            for n, start in starts
        )

    chunks = tokenize_and_chunk(
        corpus.documents(spark, rows), tokenizer_file(), end_id=1, max_length=256
    )
    packed = pack_sequences(chunks, 256, EvolutionConfig(pieces_per_pool=300))

    packed_rows = packed.collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in packed_rows)
        == expected
    )
    assert_valid_packing(pd.DataFrame([row.asDict() for row in packed_rows]), 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert len(sequences) <= math.ceil(sum(row.length for row in packed_rows) / 256) + 3


def test_evolution_needs_fewer_sequences_than_best_fit_decreasing(spark):
    chunks = corpus.table(spark, zip(make_triplet_lengths(100)), "length long")

    greedy = pack_sequences(
        chunks, 1_000, EvolutionConfig(islands=1, epochs=1, children_per_epoch=0)
    ).toPandas()
    evolved = pack_sequences(chunks, 1_000).toPandas()

    assert_valid_packing(evolved, 1_000)
    assert list(evolved.columns) == [*chunks.columns, "sequence_id", "offset"]
    assert (
        100 <= evolved["sequence_id"].nunique() <= greedy["sequence_id"].nunique() - 3
    )


@pytest.mark.parametrize(("length", "sequences"), [(1, 60), (6, 600)])
def test_partitioning_into_pools_does_not_increase_sequence_count(
    spark, length, sequences
):
    chunks = corpus.table(
        spark, [(i, length) for i in range(600)], "doc_id long, length long"
    )

    packed = pack_sequences(
        chunks, 10, EvolutionConfig(pieces_per_pool=80, epochs=1)
    ).toPandas()

    assert_valid_packing(packed, 10)
    assert sorted(packed["doc_id"]) == list(range(600))
    assert packed["sequence_id"].nunique() == sequences


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60), st.integers(0, 99))
def test_crossover_assigns_each_chunk_once_within_capacity(lengths, seed):
    packer = Packer(np.sort(lengths)[::-1], 50, np.random.default_rng(seed))

    child = packer.crossover(packer.founder(0), packer.founder(0.5))

    assert set(child) == set(range(child.max() + 1))
    assert packer.fills(child).max() <= 50 and packer.fills(child).sum() == sum(lengths)


def test_handles_empty_input_and_null_lengths_but_rejects_oversized_chunks(spark):
    def pack_lengths(*lengths):
        return pack_sequences(
            corpus.table(spark, zip(lengths), "length long"),
            10,
            EvolutionConfig(epochs=1),
        )

    assert pack_lengths().count() == 0
    assert len({row.sequence_id for row in pack_lengths(5, 5, None, -3).collect()}) == 1
    with pytest.raises(ValueError, match="does not fit"):
        pack_lengths(11)
