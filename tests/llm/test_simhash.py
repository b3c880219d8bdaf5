"""Test SimHash near-duplicate grouping against an all-pairs fingerprint comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tickwake.llm.simhash import (
    _simhash,
    hamming_edges,
    near_duplicate_groups,
    remove_near_duplicates,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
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


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    component_ids = list(range(n_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def components(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return reference_connected_components(len(bits), np.argwhere(adjacency).tolist())


def collect_hamming_links(
    spark, fingerprints: list[int], max_distance: int, **options
) -> list[tuple]:
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = table(spark, [(value,) for value in signed], "fingerprint bigint")
    indices = {value: i for i, value in enumerate(signed)}
    return [
        (indices[a], indices[b])
        for a, b in hamming_edges(df, max_distance, **options).collect()
    ]


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(700)] + [0, 2**64 - 1]
    fingerprints += [
        flip_bits(value, rng.sample(range(64), 1 + n % 6))
        for n, value in enumerate(fingerprints)
    ]
    edges = collect_hamming_links(spark, fingerprints, distance)
    assert reference_connected_components(len(fingerprints), edges) == components(
        fingerprints, distance
    )


def test_skewed_bucket_is_tiled_without_emitting_all_pairs(spark):
    rng = random.Random(15)
    dense = {flip_bits(7 << 40, rng.sample(range(16), 4)) for _ in range(900)}
    sparse = {flip_bits(0xABCDEF << 32, rng.sample(range(32), 6)) for _ in range(600)}
    fingerprints = list(dense | sparse)
    edges = collect_hamming_links(spark, fingerprints, 4, tile_size=100)
    assert reference_connected_components(len(fingerprints), edges) == components(
        fingerprints, 4
    )
    assert len(edges) < 8 * len(fingerprints)


def test_component_id_is_smallest_connected_doc_id(spark):
    words = generate_prose(16, 300).split()
    overlapping_texts = [
        " ".join(words[:i] + generate_prose(17, 300).split()[i:])
        for i in range(0, 300, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        "A\x0bb\x1cc\xa0D",
        "a b\x1cc\xa0d",
        "É",
        "é",
    ]
    texts.append(generate_prose(18, 70_000))
    fingerprints = [reference_simhash(text) for text in texts]
    rows = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == components(fingerprints, 4)
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_handles_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_prose(seed, 50) for seed in range(4))
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (8, a.title()),
        (7, b),
        (None, c),
        (None, c),
        (None, d),
    ]
    rows += [(1, None), (2, "")]
    corpus_df = with_conflicting_columns(
        table(spark, [(n, text and text.replace("É", "é")) for n, text in rows])
    )
    assert_same_rows(
        near_duplicate_groups(corpus_df).drop("fingerprint").collect(),
        [
            (None, 7),
            (7, 7),
            (7, 7),
            (8, 7),
            (7, 7),
            *[(None, None)] * 3,
            (1, 1),
            (2, 1),
        ],
    )
    deduplicated_df = remove_near_duplicates(corpus_df)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [(7, a), (7, b), (None, c), (None, d), (1, None)]
    assert_same_rows([row[:2] for row in deduplicated_df.collect()], expected)


def test_fingerprints_are_independent_of_chunk_boundaries(monkeypatch):
    monkeypatch.setattr("tickwake.llm.words._PIECE", 5)
    for text in ["", "One      two       THREE", "a b c d", generate_prose(1, 300)]:
        assert _simhash(4, text.encode()) % 2**64 == reference_simhash(text)
