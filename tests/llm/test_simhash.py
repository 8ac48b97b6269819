"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force baseline."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.bit_trie import BitTries
from starwright.llm.components import connected_components
from starwright.llm.queries import near_duplicates
from starwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from starwright.llm.tables import DOCUMENTS
from tests.llm.samples import (
    assert_columns_preserved,
    create_stored_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import session
from tests.support.frames import collect_sorted_tuples


def plain_fingerprint(text):
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(hashes, max_distance=3):
    pairs = combinations(range(len(hashes)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((hashes[i] ^ hashes[j]) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = component_by_node.get(
                src, frozenset([src])
            ) | component_by_node.get(dst, frozenset([dst]))
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def generate_clustered_hashes(rng, count):
    """Generate hashes by flipping a few random bits per step, sometimes only among ten fixed bits and the sign bit."""
    hashes = [0, 2**64 - 1]
    while len(hashes) < count:
        value = rng.getrandbits(64) if rng.random() < 0.1 else rng.choice(hashes)
        for bit in rng.sample(
            rng.choice([range(64), range(3, 64, 6)]), rng.randint(1, 5)
        ):
            value ^= 1 << bit
        hashes.append(value)
    return sorted(set(hashes))


@settings(deadline=None, database=None)
@given(st.text() | st.text("aAÉ \t\x0b\x1c\xa0"))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = "a b c " * 12_000 + "d " * 40_000
    assert (
        fingerprint(text.encode(), 3) % 2**64
        == plain_fingerprint(text)
        == plain_fingerprint("d d d")
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 7])
def test_close_pairs_yields_each_pair_within_a_trie_once(distance):
    hashes = generate_clustered_hashes(random.Random(distance), 700)
    batches = BitTries(
        np.array(hashes, np.uint64), np.array([0, 1, 300, len(hashes)])
    ).close_pairs(distance)
    actual = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(
        (i, j)
        for i, j in brute_force_close_pairs(hashes, distance)
        if i and (i < 300) == (j < 300)
    )


@pytest.mark.parametrize(("distance", "trie_size"), [(3, 2048), (3, 24), (1, 8)])
def test_splitting_oversized_tries_preserves_connectivity(spark, distance, trie_size):
    hashes = (
        np.array(generate_clustered_hashes(random.Random(4), 900), np.uint64)
        .view(np.int64)
        .tolist()
    )
    with session.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        df = create_stored_df(spark, list(zip(hashes * 2)), "fingerprint long")
        edges = link_fingerprints(df, distance, trie_size).collect()
    assert find_connected_components(edges) == find_connected_components(
        (hashes[i], hashes[j]) for i, j in brute_force_close_pairs(hashes, distance)
    )


def test_connected_components_of_chain_star_and_pairs(spark, as_if_huge):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 300)]
        + [(500, 501), (501, 500), (600, 601)]
    )
    actual = connected_components(
        create_stored_df(spark, [*edges, (700, 700)], "node long, neighbour long")
    ).collect()
    assert {
        frozenset(node for node, label in actual if label == component_id)
        for _, component_id in actual
    } == find_connected_components(edges)
    assert len(actual) == len(dict(actual))


def test_deduplication_handles_edge_cases(spark, either_size):
    long_text = generate_prose(random.Random(1), 3000)
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        *[(3, "twice")] * 9,
        (3, "other"),
        (None, "alone"),
        (None, "alone"),
    ]
    rows += [
        (5, long_text.upper().replace("É", "é")),
        (4, long_text + " more"),
        (None, long_text),
    ]
    docs_df = with_clashing_columns(
        create_stored_df(spark, rows, "doc_id long, text string"),
        "fingerprint",
        "identity",
        "count",
    )
    assert collect_sorted_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, None), (None, 1), (None, 4), (1, 1), (2, 1)],
        *[(3, 3)] * 10,
        *[(4, 4), (5, 4)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [
        (None, "alone"),
        (1, ""),
        (3, "other"),
        (3, "twice"),
        (4, long_text + " more"),
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected
    assert_columns_preserved(deduplicated_df, "fingerprint", "identity", "count")
    assert (
        find_near_duplicate_groups(docs_df.limit(0)).collect()
        == drop_near_duplicates(docs_df.limit(0)).collect()
        == []
    )


def test_near_duplicates_matches_brute_force_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_tuples(DOCUMENTS.read(spark, sample_dir), "doc_id", "text"),
        strict=True,
    )
    fingerprints = list(map(plain_fingerprint, texts))
    representatives = {
        member: min(group)
        for group in find_connected_components(brute_force_close_pairs(fingerprints))
        for member in group
    }
    expected = [
        (doc_ids[i], f"{value:016x}", doc_ids[representatives.get(i, i)])
        for i, value in enumerate(fingerprints)
    ]
    assert collect_sorted_tuples(near_duplicates(spark, sample_dir)) == expected
