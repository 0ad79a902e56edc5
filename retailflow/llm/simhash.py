"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailflow.llm.corpus import sparse_join, doc_id, doc_text, row_key, row_as_struct
from retailflow.llm.slabs import iter_text_slices
from retailflow.llm.tasks import map_rows
from retailflow.llm.trie_join import find_spanning_edges
from retailflow.operators.components import connected_components
from retailflow.operators.joins import lookup_join
from retailflow.operators.ordered import top_n_per_group
from retailflow.workspace import materialize

SEED = 42

_WHITESPACE_PATTERN = re.compile(rb"\s")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed 64-bit integer.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are weighted by frequency.
    Text with fewer than ``shingle_words`` words is one shingle; text with no words hashes to 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming ``distance``.

    Fingerprints are deduplicated first, so exact duplicates contribute only one row to the join.

    Returns per row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its group;
    null only if all are null) and ``component_size`` in rows. Texts without words form one group.
    """
    groups = _assign_groups(docs, shingle_words, distance)
    return groups.select(
        "doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id (nulls last) is kept, with ties broken by row hash.
    """
    keep_flags = materialize(
        _assign_groups(docs, shingle_words, distance)
        .filter("size > 1")
        .select("row_key", F.expr("row_key = first.row_key").alias("stays"))
        .distinct()
    )
    flagged = sparse_join(
        docs.select(row_as_struct(), row_key()), keep_flags, "row_key"
    )
    canonical = top_n_per_group(
        flagged.filter("stays"), ["row_key"], [F.xxhash64(F.to_json("doc"))], 1
    )
    return (
        flagged.filter("stays IS NULL")
        .select("doc")
        .union(canonical.select("doc"))
        .select("doc.*")
    )


def _shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """For each text slice, yield the shingles that end in that slice."""
    words, has_full_shingle = [], False
    for text_slice in iter_text_slices(text, _WHITESPACE_PATTERN):
        words = words[max(0, len(words) - width + 1) :] + text_slice.lower().split()
        if len(words) >= width:
            has_full_shingle = True
            yield map(
                b" ".join, zip(*(islice(words, start, None) for start in range(width)))
            )
    if words and not has_full_shingle:
        yield [b" ".join(words)]


def _assign_groups(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Return each row's fingerprint and its group's ``first`` row and ``size``.

    Both group columns are null for rows with no near duplicates.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints = materialize(
        map_rows(
            docs.select(doc_id(), row_key(), doc_text().cast("binary")),
            lambda document_id, key, text: (
                document_id,
                key,
                simhash(text, shingle_words),
            ),
            "doc_id bigint, row_key string, fingerprint bigint",
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    fingerprint_groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    labels = connected_components(
        find_spanning_edges(fingerprint_groups.select("fingerprint"), distance)
    )
    duplicates = materialize(
        fingerprint_groups.join(
            labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("size > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    components = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    memberships = lookup_join(
        duplicates.select("fingerprint", "component"), components, "component"
    )
    return lookup_join(
        fingerprints, memberships.drop("component"), "fingerprint", "left"
    )
