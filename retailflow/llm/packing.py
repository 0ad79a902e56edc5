"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.corpus import doc_id, doc_text
from retailflow.llm.tasks import deal_groups, flat_map, map_partitions
from retailflow.llm.tokenizer import Encoder

TOKEN_ID_DTYPE = np.dtype("<u4")

_SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class BestFitPacker:
    """Assign each segment to the open bin with the smallest remaining capacity that fits it.

    Leaf ``c`` of a segment tree stores ``c`` while any bin has exactly that capacity left, and each
    internal node stores its subtree's maximum. One root-to-leaf traversal finds the best fit.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a segment to a bin and return the bin ID and the segment's offset in it."""
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            bin_id = self._with_room[capacity].pop()
            self._update(capacity)
        else:
            capacity, bin_id = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(bin_id)
            self._update(capacity - length)
        return bin_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    docs_per_pool: int = 8192,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack the tokens into sequences.

    Documents are split into full windows plus a remainder, so one that fits a window stays whole.
    Segments are hash-partitioned into pools, one per ``docs_per_pool`` documents. Each pool is
    sorted by descending length, then ``doc_id``, and streamed through the packer without buffering
    token IDs. The result is independent of the cluster and input partitioning, so retries are safe.

    Returns one row per segment: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` (unique but not contiguous) and
    ``offset``. Null or empty text yields only ``end_id``. Duplicate rows are each packed.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file, end_id))
    encoder_dtype = encoder.value.dtype
    n_pools = max(1, ceil(docs.count() / docs_per_pool))

    def split_document(document_id: int | None, text: str) -> Iterator[tuple]:
        ids = np.frombuffer(
            encoder.value.encode(text) + encoder.value.end, encoder_dtype
        )
        for start in range(0, len(ids), window):
            segment = ids[start : start + window]
            yield document_id, start, len(segment), len(ids), segment.tobytes()

    def pack_partition(segments: Iterator[tuple]) -> Iterator[tuple]:
        for pool, pool_segments in groupby(segments, itemgetter(0)):
            packer = BestFitPacker(window)
            for _, document_id, start, length, doc_tokens, ids in pool_segments:
                bin_id, offset = packer.place(length)
                uint32_ids = (
                    np.frombuffer(ids, encoder_dtype).astype(TOKEN_ID_DTYPE).tobytes()
                )
                yield document_id, start, length, doc_tokens, uint32_ids, bin_id * n_pools + pool, offset

    pool = (
        F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_pools))
        .cast("int")
        .alias("pool")
    )
    sorted_segments = (
        flat_map(docs.select(doc_id(), doc_text()), split_document, _SEGMENT_SCHEMA)
        .select(pool, "*")
        .transform(deal_groups, "pool", n_pools)
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return map_partitions(
        sorted_segments,
        pack_partition,
        f"{_SEGMENT_SCHEMA}, sequence_id bigint, offset bigint",
    )


def build_padded_sequences(
    segments: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed segments into one row per training sequence.

    Returns ``sequence_id``, ``ids`` (padded to ``window``) and ``lengths``, the ordered segment
    lengths that a trainer uses to build the attention mask.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            F.col("pieces.length").alias("lengths"),
        )
    )
