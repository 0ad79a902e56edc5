"""Detect candidate duplicate hashes with a pair of Bloom filters: seen-once and seen-twice.

Both are blocked Bloom filters: a hash selects one 64-bit word and one bit in each of its four
lanes. A bit is set in the second filter if it is already set in the first. Filter pairs can be
merged in any order, so each task builds its own and the merge is distributed by segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, starmap
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.tasks import map_partitions
from retailflow.session import get_parallelism
from retailflow.workspace import discard, materialize

# Limit task memory by capping the hashes per partial filter pair and the words per segment.
HASHES_PER_FILTER = 1 << 20
WORDS_PER_SEGMENT = 1 << 21

_LANE_INDICES = np.arange(4, dtype=np.uint64)
# Lookup table from a hash's low 16 bits to the bits it sets in its word.
_BIT_MASKS = np.bitwise_or.reduce(
    1
    << (
        16 * _LANE_INDICES
        + (np.arange(1 << 16, dtype=np.uint64)[:, None] >> 4 * _LANE_INDICES) % 16
    ),
    axis=1,
)


class BloomFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    def __contains__(self, hash_value: int) -> bool:
        mask = _BIT_MASKS.item(hash_value & 0xFFFF)
        return self.words.item((hash_value >> 16) % len(self.words)) & mask == mask


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[..., Iterable[int]],
    expected_hashes: int,
    max_bytes: int,
) -> BloomFilter:
    """Build a Bloom filter of every unsigned 64-bit hash that the rows produce more than once.

    Only nonzero words are shuffled, so overestimating ``expected_hashes`` is cheap. The seen-twice
    filter is then folded down to fit its contents, capped at ``max_bytes``. Setting either value
    too low increases false positives but never causes false negatives.
    """
    n_words = _next_power_of_two(expected_hashes // 4)
    n_segments = max(get_parallelism(df.sparkSession), n_words // WORDS_PER_SEGMENT)

    def build_partials(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes = chain.from_iterable(starmap(hash_fn, rows))
        while len(batch := np.fromiter(islice(hashes, HASHES_PER_FILTER), np.uint64)):
            cells = _build_partial_filters(batch, n_words)
            cells = cells[np.argsort(cells[:, 0] % n_segments)]
            segments, starts = np.unique(cells[:, 0] % n_segments, return_index=True)
            yield from zip(
                segments.tolist(), map(np.ndarray.tobytes, np.split(cells, starts[1:]))
            )

    def merge_partials(partials: Iterator[tuple]) -> Iterator[tuple]:
        for segment, group in groupby(partials, itemgetter(0)):
            once, twice = np.zeros((2, n_words // n_segments + 1), np.uint64)
            for _, cells in group:
                word_idx, other_once, other_twice = (
                    np.frombuffer(cells, np.uint64).reshape(-1, 3).T
                )
                offsets = word_idx // n_segments
                twice[offsets] |= other_twice | once[offsets] & other_once
                once[offsets] |= other_once
            used = np.flatnonzero(twice.view(np.uint16).reshape(-1, 4).all(axis=1))
            yield from zip(
                (used * n_segments + segment).tolist(), twice[used].view("i8").tolist()
            )

    partials_df = map_partitions(df, build_partials, "segment bigint, cells binary")
    sorted_df = partials_df.repartition("segment").sortWithinPartitions("segment")
    merged_df = materialize(
        map_partitions(sorted_df, merge_partials, "word bigint, bits bigint")
    )
    size = min(
        n_words,
        _next_power_of_two(merged_df.count()),
        _next_power_of_two(max_bytes // 16 + 1),
    )
    folded = merged_df.groupBy(F.col("word") % size).agg(F.bit_or("bits")).toArrow()
    discard(merged_df)
    words = np.zeros(size, np.uint64)
    words[folded[0].to_numpy()] = folded[1].to_numpy().view(np.uint64)
    return BloomFilter(words)


def _build_partial_filters(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a (word index, seen-once bits, seen-twice bits) row for each nonzero word."""
    hashes = hashes[np.argsort((hashes >> 16) % n_words)]
    word_idx = (hashes >> 16) % n_words
    masks = _BIT_MASKS[hashes & 0xFFFF]
    # Compute the seen-once state after each hash: a prefix OR per word, doubling the stride.
    once, step = masks.copy(), 1
    while (same_word := word_idx[step:] == word_idx[:-step]).any():
        once[step:] |= once[:-step] * same_word
        step *= 2
    twice = np.zeros_like(masks)
    twice[1:] = masks[1:] & once[:-1] * (word_idx[1:] == word_idx[:-1])
    used, starts = np.unique(word_idx, return_index=True)
    return np.column_stack(
        [used, *(np.bitwise_or.reduceat(b, starts) for b in (once, twice))]
    )


def _next_power_of_two(min_value: int) -> int:
    return 1 << max(min_value - 1, 0).bit_length()
