import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from retailflow.llm import jobs, trie_join
from retailflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from retailflow.llm.trie_join import (
    max_differing_bits,
    find_close_pairs,
    find_spanning_edges,
)
from tests.comparison import rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_components(rows) -> list[tuple]:
    """Return (ID, fingerprint, minimum ID in group, group size) per row by comparing all pairs."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = find_connected_components(distinct, reference_edges(distinct, 2))
    results = []
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        results.append((doc_id, fingerprint, min_id, len(member_ids)))
    return results


def generate_clustered_fingerprints(seed: int, size: int) -> list[int]:
    """Generate boundary values plus random walks that flip up to four bits per step."""
    rng = random.Random(seed)
    fingerprints = [0, 1, 2**63, 2**64 - 1]
    while len(fingerprints) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_trie_traversal_yields_each_edge_once(distance, monkeypatch):
    monkeypatch.setattr(trie_join, "FRONTIER", 200)
    fingerprints = generate_clustered_fingerprints(distance, 500)
    pair_batches = find_close_pairs(
        np.array(fingerprints, np.uint64), 0, 0, lambda _: distance
    )
    actual = [
        tuple(sorted((fingerprints[a], fingerprints[b])))
        for batch in pair_batches
        for a, b in zip(*batch)
    ]
    assert sorted(actual) == reference_edges(fingerprints, distance)


def test_two_traversals_cover_every_split_of_differing_bits():
    for distance in range(12):
        for high_bits in range(distance + 1):
            assert high_bits <= max_differing_bits(
                distance, 0, 32
            ) or distance - high_bits <= max_differing_bits(distance, 1, 32)


@pytest.mark.parametrize(("distance", "task_rows"), [(2, 10_000), (3, 400)])
def test_join_finds_same_components_at_any_partition_depth(spark, distance, task_rows):
    rng = random.Random(7)
    skewed_fingerprints = [
        0xAB << 56 | rng.getrandbits(12) << 44 | rng.getrandbits(8) for _ in range(500)
    ]
    fingerprints = sorted(
        {*generate_clustered_fingerprints(1, 400), *skewed_fingerprints}
    )
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    edges = find_spanning_edges(
        spark.createDataFrame(table), distance, task_rows
    ).collect()
    actual = find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == find_connected_components(
        fingerprints, reference_edges(fingerprints, distance)
    )


def test_sample_document_groups_match_brute_force(spark, small_dir, small_texts):
    expected = reference_components(small_texts.items())
    assert rows_of(jobs.find_near_duplicate_documents(spark, small_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in expected
    )


def test_deduplicates_edge_case_rows_and_chained_near_duplicates(spark):
    words = generate_text(50, 1500).split()
    chain = [
        (100 + step, " ".join(words[3 * step : 3 * step + 1200])) for step in range(25)
    ]
    rows = EDGE_CASE_ROWS + chain
    docs_df = make_docs_df(spark, rows)
    expected = reference_components(rows)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, min_id, _ in expected
                if min_id == expected[-1][2]
            }
        )
        > 1
    )
    actual = find_near_duplicate_groups(docs_df).collect()
    assert Counter((row[0], row[1] % 2**64, *row[2:]) for row in actual) == Counter(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    canonical_rows = {
        row for row, (doc_id, _, min_id, _) in zip(rows, expected) if doc_id == min_id
    }
    assert rows_of(deduplicated_df.select("doc_id", "text")) == Counter(canonical_rows)
