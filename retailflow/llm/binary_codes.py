"""Binary hashing of vectors and Hamming radius search over the resulting codes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from math import ceil

import numpy as np

MAX_BITS = 64
ROTATION_ITERATIONS = 30


@dataclass(frozen=True)
class BinaryHasher:
    """Encodes a vector as its sign bits after L2 normalization, centring and projection."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray) -> BinaryHasher:
        """Fit a hasher using iterative quantization (Gong and Lazebnik, CVPR 2011).

        The top principal components are rotated to minimize the sample's quantization error.
        """
        normalized = _l2_normalize(sample)
        mean = normalized.mean(axis=0)
        centred = normalized - mean
        components = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_BITS:]
        projected = centred @ components
        bits = components.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(0).standard_normal((bits, bits)))[
            0
        ]
        for _ in range(ROTATION_ITERATIONS):
            u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vh
        return cls(mean, components @ rotation)

    @property
    def dimension(self) -> int:
        return self.projection.shape[0]

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (_l2_normalize(vectors) - self.mean) @ self.projection > 0
        return signs @ (1 << np.arange(self.bits, dtype=np.uint64))


class MultiIndexHashTables:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Codes are split into substrings of about log2(n) bits, each indexed in its own hash table.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self._codes = codes
        num_tables = ceil(bits / max(len(codes).bit_length(), 4))
        self._tables = []
        for low, high in pairwise(
            bits * i // num_tables for i in range(num_tables + 1)
        ):
            keys = (codes >> low & (1 << high - low) - 1).astype(np.intp)
            sizes = np.bincount(keys, minlength=1 << high - low)
            self._tables.append(
                (low, high - low, keys.argsort(), sizes.cumsum(), sizes)
            )

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius``, inclusive.

        The search is exact: the substring radii, each plus one, sum to more than ``radius``, so by
        the pigeonhole principle every match is in a probed bucket of at least one table.
        """
        is_candidate = np.zeros(len(self._codes), bool)
        for table_idx, (low, width, positions, ends, sizes) in enumerate(self._tables):
            substring_radius = (radius - table_idx) // len(self._tables)
            buckets = _bit_flip_masks(width, substring_radius) ^ (
                code >> low & (1 << width) - 1
            )
            counts = sizes[buckets]
            offsets = np.repeat(ends[buckets] - counts.cumsum(), counts) + np.arange(
                counts.sum()
            )
            is_candidate[positions.take(offsets)] = True
        indices = np.flatnonzero(is_candidate)
        return indices[
            np.bitwise_count(self._codes.take(indices) ^ np.uint64(code)) <= radius
        ]


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)).astype(int) <= radius)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
