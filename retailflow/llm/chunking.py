"""Content-defined chunking of text and exact merging of the per-chunk token ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import blake2b
from itertools import pairwise

import numpy as np

from retailflow.llm.tokenizer import WHITESPACE

HASH_WINDOW = 16
# Minimum words per chunk, so that re-encoding a boundary stays within its two adjacent chunks.
MIN_WORDS = 8

_HASH_MULTIPLIER = 0x9E3779B1
_IS_WHITESPACE = np.isin(
    np.arange(ord(max(WHITESPACE)) + 2), list(map(ord, WHITESPACE))
)


def chunk_digest(chunk: str) -> bytes:
    return blake2b(chunk.encode(), digest_size=16).digest()


class ChunkedText:
    """Text split into chunks where the rolling hash falls below a threshold.

    Boundaries depend only on nearby characters, so texts that share a passage share the chunks
    within it, regardless of offset. Boundaries are about ``mean_chars`` apart and often mid-word.
    """

    def __init__(self, text: str, mean_chars: int):
        self.text = text
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_whitespace = _IS_WHITESPACE.take(code_points, mode="clip")
        self._word_ends = np.flatnonzero(is_whitespace[1:] > is_whitespace[:-1]) + 1
        offsets = np.flatnonzero(
            _rolling_hashes(code_points[:-1]) <= (2**32 - 1) // mean_chars
        )
        offsets += HASH_WINDOW
        self._bounds, last_word_idx = [0], 0
        for pos, word_idx in zip(
            offsets.tolist(), self._word_ends.searchsorted(offsets).tolist()
        ):
            if word_idx - last_word_idx >= MIN_WORDS:
                self._bounds.append(pos)
                last_word_idx = word_idx
        self._bounds.append(len(text))

    def chunks(self) -> list[str]:
        return [self.text[start:end] for start, end in pairwise(self._bounds)]

    def join(
        self, encoded: Iterable[bytes], encode: Callable[[str], bytes], width: int
    ) -> bytes:
        """Merge separately encoded chunks into the full text's token ids, ``width`` bytes each.

        A window of words around each boundary is re-encoded. The window doubles until both halves
        reproduce the existing ids and its first and last ids match theirs, which shows that the
        split affected no tokens outside it. The window's ids then replace those of the two halves.
        """
        text, word_ends = self.text, self._word_ends
        parts = zip(
            encoded,
            pairwise(self._bounds),
            word_ends.searchsorted(self._bounds).tolist(),
        )
        ids = bytearray(next(parts)[0])
        for next_ids, (boundary, end), idx in parts:
            radius = 1
            while True:
                start = word_ends[idx - radius] if radius <= idx else 0
                stop = (
                    word_ends[idx + radius - 1]
                    if idx + radius <= len(word_ends)
                    else end
                )
                stop = min(stop, end)
                left = encode(text[start:boundary])
                right = encode(text[boundary:stop])
                window = encode(text[start:stop])
                left_matches = (
                    left and ids.endswith(left) and window.startswith(left[:width])
                )
                right_matches = (
                    right
                    and next_ids.startswith(right)
                    and window.endswith(right[-width:])
                )
                if (left_matches or start == 0) and (right_matches or stop == end):
                    break
                radius *= 2
            ids[len(ids) - len(left) :] = window + next_ids[len(right) :]
        return bytes(ids)


def _rolling_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of each ``HASH_WINDOW``-character sliding window by doubling."""
    hashes = code_points * np.uint32(_HASH_MULTIPLIER)
    span = 1
    while span < HASH_WINDOW:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_MULTIPLIER, span, 2**32))
            + hashes[span:]
        )
        span *= 2
    return hashes
