"""MinHash LSH over sliding windows, to find which small sets a long sequence may contain.

A sequence of shingle hashes is split into blocks, and each window spans two adjacent blocks. Block
sizes are powers of two, and each size's signatures are derived from the previous size's, so a
shingle is hashed only once. Each set is searched using the smallest window that fits its passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from math import ceil, log, log1p
from typing import NamedTuple

import numpy as np

# Number of high-order band key bits that index the prefilter checked before the bucket lookup.
PREFILTER_BITS = 18
# Number of shingles hashed per batch, unless the largest window is longer.
BATCH_SIZE = 1024

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SearchTarget(NamedTuple):
    """A query for ``needed`` of the distinct ``hashes`` within ``reach`` consecutive shingles."""

    hashes: np.ndarray
    needed: int
    reach: int

    @property
    def window(self) -> int:
        """The window size at which any passage fits in a single window, given 50% overlap."""
        return 1 if self.reach == 1 else 2 << (self.reach - 2).bit_length()

    @property
    def least_similarity(self) -> float:
        """The minimum Jaccard similarity to a window that contains ``needed`` of the hashes."""
        return self.needed / (self.window + len(self.hashes) - self.needed)


def bands_needed(similarity: float, rows_per_band: int, miss_probability: float) -> int:
    """Return the smallest ``b`` with ``(1 - similarity ** rows_per_band) ** b <= miss_probability``."""
    return (
        1
        if similarity == 1
        else ceil(log(miss_probability) / log1p(-(similarity**rows_per_band)))
    )


class WindowBandIndex:
    """An LSH index of targets by ID. Each window size uses as many bands as its targets need."""

    def __init__(
        self,
        targets: Mapping[int, SearchTarget],
        rows_per_band: int,
        miss_probability: float,
    ):
        self._band_rows = rows_per_band
        self._bands: dict[int, int] = {}
        for target in targets.values():
            num_bands = bands_needed(
                target.least_similarity, rows_per_band, miss_probability
            )
            self._bands[target.window] = max(
                num_bands, self._bands.get(target.window, 0)
            )
        num_perm = rows_per_band * max(self._bands.values())
        self._permutations = (
            np.random.default_rng(0).integers(2**32, size=num_perm, dtype="u4") | 1
        )
        self._buckets = {window: defaultdict(set) for window in self._bands}
        self._screens = {
            window: np.zeros(1 << PREFILTER_BITS, bool) for window in self._bands
        }
        for target_id, target in targets.items():
            signature = np.outer(target.hashes, self._permutations).min(
                axis=0, keepdims=True
            )
            for key in self._band_keys(signature, target.window).tolist():
                self._buckets[target.window][key].add(target_id)
                self._screens[target.window][key >> 32 - PREFILTER_BITS] = True

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Return the IDs of targets that share a band with any window of the 32-bit hashes."""
        candidate_ids = set()
        max_window = max(self._bands)
        batch_size = max(BATCH_SIZE, max_window)
        for start in range(0, len(hashes), batch_size):
            signatures = np.outer(
                hashes[start : start + batch_size + max_window // 2], self._permutations
            )
            for window in (1 << power for power in range(max_window.bit_length())):
                if window > 2:
                    signatures = _merge_block_minima(signatures)
                if window in self._bands:
                    candidate_ids.update(*self._collisions(signatures, window))
        return candidate_ids

    def _collisions(self, block_signatures: np.ndarray, window: int) -> list[set[int]]:
        signatures = block_signatures[:, : self._band_rows * self._bands[window]]
        if window > 1 and len(signatures) > 1:
            signatures = np.minimum(signatures[:-1], signatures[1:])
        keys = self._band_keys(signatures, window)
        buckets = self._buckets[window]
        filtered_keys = keys[self._screens[window].take(keys >> 32 - PREFILTER_BITS)]
        return [buckets[key] for key in filtered_keys.tolist() if key in buckets]

    def _band_keys(self, signatures: np.ndarray, window: int) -> np.ndarray:
        num_bands = self._bands[window]
        keys = signatures[:, :num_bands] * _HASH_MULTIPLIER
        for row in range(1, self._band_rows):
            keys += signatures[:, row * num_bands : (row + 1) * num_bands]
            keys *= _HASH_MULTIPLIER
        return keys.ravel()


def _merge_block_minima(signatures: np.ndarray) -> np.ndarray:
    """Merge the MinHash signatures of adjacent blocks, doubling the block size."""
    num_pairs = len(signatures) // 2
    merged = np.empty(
        (len(signatures) - num_pairs, signatures.shape[1]), signatures.dtype
    )
    merged[-1] = signatures[-1]
    np.minimum(
        signatures[: 2 * num_pairs : 2], signatures[1::2], out=merged[:num_pairs]
    )
    return merged
