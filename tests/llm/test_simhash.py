"""Tests for SimHash, BK-trees and connected components against reference implementations."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm import simhash
from paysift.llm.components import component_roots
from paysift.runtime import create_small_dataframe
from tests.compare import get_physical_plan
from tests.llm import corpus


def reference_simhash(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(*[components[left] | components[right]] * 2)
            )
    return {node: min(component) for node, component in components.items()}


def close_pairs(values, radius: int) -> list:
    pairs = itertools.product(values, repeat=2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def make_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate fingerprints by random walks, with steps within and beyond the Hamming radius."""
    rng = np.random.default_rng(seed)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < count:
        flips = rng.choice(64, rng.choice([1, 3, 4, 5, 30]), replace=False)
        values.append(
            values[rng.integers(len(values))] ^ sum(1 << int(bit) for bit in flips)
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=60))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_matches_brute_force(radius):
    values = make_clustered_fingerprints(radius, 400)

    batches = simhash.Forest.plant(0, values).search(values, radius)

    pairs = [
        pair
        for batch in batches
        for pair in zip(*map(np.ndarray.tolist, batch), strict=True)
    ]
    assert sorted(pairs) == close_pairs(values.tolist(), radius)


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_close_fingerprints_share_a_blocking_key_at_any_scale(count):
    rng = np.random.default_rng(0)
    masks = simhash.block_masks(count, 4)

    for _ in range(2_000):
        difference = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("large", [False, True])
def test_hamming_links_yield_same_components_as_brute_force(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(simhash, "NODES_PER_SHARD", 8)
        monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", 0)
    values = make_clustered_fingerprints(1, 500).tolist()

    edges = simhash.hamming_links(
        create_small_dataframe(spark, zip(values), "node long"), 4
    )

    assert ("SortMergeJoin" in get_physical_plan(edges)) == large
    assert reference_connected_components(
        values, edges.collect()
    ) == reference_connected_components(values, close_pairs(values, 4))


def test_connected_components_of_long_chain_star_and_self_loops(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *itertools.pairwise(chain),
        *[(900, leaf) for leaf in range(100, 400)],
        (-7, -7),
    ] * 2

    roots = component_roots(
        create_small_dataframe(spark, edges, "node long, other long")
    )

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(roots.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_clusters_near_duplicates_and_keeps_one_document_per_cluster(spark):
    rows = [(i, f"{corpus.prose(i % 12, 600)} ending {i % 5}") for i in range(100)]
    rows += corpus.ODD_DOCUMENTS
    docs = corpus.documents(spark, rows)
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, close_pairs(set(fingerprints), 4)
    )
    min_doc_ids = dict.fromkeys(roots.values())
    for (doc_id, _), value in zip(rows, fingerprints, strict=True):
        non_null_ids = [x for x in (doc_id, min_doc_ids[roots[value]]) if x is not None]
        min_doc_ids[roots[value]] = min(non_null_ids, default=None)

    result = simhash.near_duplicates(docs).collect()
    deduplicated = simhash.drop_near_duplicates(docs)

    assert len(min_doc_ids) < len(set(fingerprints))
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in result
    ) == Counter(
        (row[0], value, min_doc_ids[roots[value]])
        for row, value in zip(rows, fingerprints, strict=True)
    )
    assert deduplicated.schema == docs.schema
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        min_doc_ids.values()
    )


@pytest.mark.parametrize("large", [False, True])
def test_removes_duplicate_rows_and_texts_with_or_without_broadcast(
    spark, monkeypatch, large
):
    if large:
        monkeypatch.setattr("paysift.runtime.MAX_BROADCAST_BYTES", 0)
    first, second, third, fourth = map(corpus.prose, range(4))
    expected = [(1, first), (1, second), (2, None), (5, third), (None, fourth)]
    duplicates = [(1, first)] * 40 + [
        (3, ""),
        (4, first),
        (4, first),
        (None, third),
        (None, fourth),
    ]

    deduplicated = simhash.drop_near_duplicates(
        corpus.documents(spark, duplicates + expected)
    )

    assert ("BroadcastHashJoin" in get_physical_plan(deduplicated)) != large
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_empty_table_has_no_duplicates(spark):
    assert simhash.near_duplicates(corpus.documents(spark, [])).count() == 0
