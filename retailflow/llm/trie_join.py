"""Hamming-distance similarity join of 64-bit fingerprints, using a self-join of their binary trie.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its
prefixes exceeds the threshold. Spark traverses the top levels, replicating each fingerprint to its
node pairs, until every pair fits in one task. That task traverses the remaining levels locally.

Most pairs arise near the root, but in any match one 32-bit half has at most half of the differing
bits. The trie is therefore traversed twice, the second time with the halves swapped (``turned``),
using a tighter threshold for the leading half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.tasks import ship_package
from retailflow.operators.joins import lookup_join, union_all
from retailflow.workspace import materialize

BITS, HALF = 64, 32
# Number of trie levels Spark descends per shuffle. Must divide ``HALF``.
STRIDE = 4
# Maximum number of node pairs a task expands per batch.
FRONTIER = 1 << 16

# Node pair key: whether the halves are swapped, the XOR of the prefixes, and one of the prefixes.
_NODE_PAIR_KEYS = ["turned", "differing", "prefix"]


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, max_task_rows: int = 1 << 18
) -> DataFrame:
    """Return edges ``a``, ``b`` that span the connected components of matching fingerprints.

    The input has one column of distinct fingerprints, which match if their Hamming distance is at
    most ``distance``. Every match is found, but each task emits only a spanning forest, so output
    is linear in the size of a dense cluster. No task processes more than ``max_task_rows``
    fingerprints at a time, regardless of prefix skew.
    """
    if not 0 <= distance < BITS or max_task_rows < 2:
        raise ValueError("distance must be from 0 to 63, and task_rows at least 2")
    ship_package(fingerprints.sparkSession)
    key = F.col(fingerprints.columns[0])
    key_variants = F.posexplode(F.array(key, _swap_halves(key))).alias("turned", "key")
    members = fingerprints.select(
        key_variants, F.lit(0).cast("bigint").alias("differing")
    )

    depth, count = STRIDE, fingerprints.count()
    while depth < HALF and 4 * count > max_task_rows << depth:
        depth += STRIDE
    members = _descend(members, 0, depth, distance)
    ready_dfs = []
    while not (
        oversized := materialize(_find_oversized_pairs(members, max_task_rows))
    ).isEmpty():
        ready_dfs.append(lookup_join(members, oversized, _NODE_PAIR_KEYS, "left_anti"))
        members = materialize(
            lookup_join(
                members, oversized.filter("alive"), _NODE_PAIR_KEYS, "left_semi"
            )
        )
        members = _descend(members, depth, depth + STRIDE, distance)
        depth = depth + STRIDE

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        turned, diff_mask, level = (
            group[name][0].as_py() for name in (*_NODE_PAIR_KEYS[:2], "depth")
        )
        keys = np.sort(group["key"].to_numpy().view(np.uint64))
        roots = np.arange(len(keys))
        for matches in find_close_pairs(
            keys, level, diff_mask, lambda d: max_differing_bits(distance, turned, d)
        ):
            roots = _union_components(roots, *matches)
        non_root = roots != np.arange(len(keys))
        a = keys[non_root].view(np.int64)
        b = keys[roots[non_root]].view(np.int64)
        return pa.table({"turned": np.full(len(a), bool(turned)), "a": a, "b": b})

    pairs = union_all([*ready_dfs, members]).groupBy(*_NODE_PAIR_KEYS, "depth")
    edges = pairs.applyInArrow(
        build_spanning_forest, "turned boolean, a bigint, b bigint"
    )
    endpoints = (
        F.when(F.col("turned"), _swap_halves(F.col(name))).otherwise(F.col(name))
        for name in "ab"
    )
    return edges.select(*endpoints).toDF("a", "b")


def max_differing_bits(distance: int, turned: int, depth: int) -> int:
    """Return the maximum prefix Hamming distance at ``depth`` for the original or swapped pass."""
    if depth > HALF:
        return distance
    return distance - distance // 2 - 1 if turned else distance // 2


def find_close_pairs(
    keys: np.ndarray, depth: int, diff_mask: int, max_distance_at: Callable[[int], int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the trie from one node pair at ``depth`` and yield the indices of matching keys.

    ``keys`` are sorted and distinct, so each node is a contiguous range. They all belong to one node
    paired with itself, or to two nodes whose prefixes differ in the bits set in ``diff_mask``.
    """
    size = len(keys)
    split = keys.searchsorted(keys[0] | np.uint64((1 << BITS - depth) - 1), "right")
    mismatches = (diff_mask % (1 << BITS)).bit_count()
    root_pair = (
        [0, split, split, size, mismatches] if diff_mask else [0, size, 0, size, 0]
    )
    stack = [(depth, _prune(np.array([root_pair]).T, max_distance_at(depth)))]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (
            np.bitwise_count(keys[a] ^ keys[b]) <= max_distance_at(BITS)
        )
        if is_match.any():
            yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            children = _prune(
                _expand_child_pairs(keys, pairs[:, ~is_leaf_pair], depth),
                max_distance_at(depth + 1),
            )
            for start in range(0, children.shape[1], FRONTIER):
                stack.append((depth + 1, children[:, start : start + FRONTIER]))


def _expand_child_pairs(keys: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    """Return the child pairs. Each column holds two nodes' bounds and their Hamming distance."""
    a_start, a_stop, b_start, b_stop, mismatches = pairs
    shift = np.uint64(BITS - 1 - depth)
    one = np.uint64(1)
    a_split = keys.searchsorted((keys[a_start] >> shift | one) << shift)
    b_split = keys.searchsorted((keys[b_start] >> shift | one) << shift)
    # For a node paired with itself, child pairs (0, 1) and (1, 0) are equivalent, so keep only one.
    b_zeros_stop = np.where(a_start == b_start, b_start, b_split)
    return np.hstack(
        [
            [a_start, a_split, b_start, b_split, mismatches],
            [a_split, a_stop, b_split, b_stop, mismatches],
            [a_start, a_split, b_split, b_stop, mismatches + 1],
            [a_split, a_stop, b_start, b_zeros_stop, mismatches + 1],
        ]
    )


def _prune(pairs: np.ndarray, max_distance: int) -> np.ndarray:
    a_start, a_stop, b_start, b_stop, mismatches = pairs
    return pairs[
        :, (a_start < a_stop) & (b_start < b_stop) & (mismatches <= max_distance)
    ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges from ``a`` to ``b`` and map each index to the smallest index in its component."""
    while (disconnected := roots[a] != roots[b]).any():
        a = roots[a[disconnected]]
        b = roots[b[disconnected]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _descend(
    members: DataFrame, depth: int, new_depth: int, distance: int
) -> DataFrame:
    """Replicate each row to its descendant node pairs that are within the distance threshold."""
    max_distances = [
        max_differing_bits(distance, turned, new_depth) for turned in (0, 1)
    ]
    new_bits = [1 << BITS - 1 - level for level in range(depth, new_depth)]
    flip_masks = [
        sum(bits)
        for count in range(max_distances[0] + 1)
        for bits in combinations(new_bits, count)
    ]
    diff_mask = F.col("differing").bitwiseOR(F.col("flip"))
    key_prefix = F.col("key").bitwiseAND(_bits(-1 << BITS - new_depth))
    return (
        members.withColumn("flip", F.explode(F.array(*map(_bits, flip_masks))))
        .filter(F.bit_count(diff_mask) <= F.lit(max_distances)[F.col("turned")])
        .select(
            "turned",
            diff_mask.alias("differing"),
            F.least(key_prefix, key_prefix.bitwiseXOR(diff_mask)).alias("prefix"),
            F.lit(new_depth).alias("depth"),
            "key",
        )
    )


def _find_oversized_pairs(members: DataFrame, max_task_rows: int) -> DataFrame:
    """Return node pairs with too many rows for a task. ``alive`` is false if a node is empty."""
    side = F.col("key").bitwiseAND(F.col("differing"))
    return (
        members.groupBy(_NODE_PAIR_KEYS)
        .agg(
            F.count("*").alias("size"), (F.min(side) < F.max(side)).alias("both_sides")
        )
        .filter(F.col("size") > max_task_rows)
        .select(*_NODE_PAIR_KEYS, F.expr("both_sides OR differing = 0").alias("alive"))
    )


def _swap_halves(key: Column) -> Column:
    return F.shiftleft(key, HALF).bitwiseOR(F.shiftrightunsigned(key, HALF))


def _bits(pattern: int) -> Column:
    """Convert a 64-bit pattern to a signed ``bigint`` literal."""
    return F.lit((pattern + (1 << BITS - 1)) % (1 << BITS) - (1 << BITS - 1)).cast(
        "bigint"
    )
