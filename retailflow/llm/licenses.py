"""Detect license texts and notices in documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property
from itertools import islice
from math import ceil, floor
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from retailflow.llm.corpus import doc_id, doc_text
from retailflow.llm.license_texts import LicenseTemplate
from retailflow.llm.slabs import iter_text_slices
from retailflow.llm.tasks import flat_map
from retailflow.llm.window_bands import SearchTarget, WindowBandIndex

# Cap the total template size because the scanner is broadcast. This is about 60 MB of shingles.
MAX_TEMPLATE_WORDS = 500_000

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SEPARATOR_PATTERN = re.compile(r"[\W_]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LicenseMatch(NamedTuple):
    """A passage containing ``shared`` distinct template shingles. Word offsets are zero-based."""

    containment: float
    shared: int
    first_word: int
    last_word: int
    template: LicenseTemplate


class _TokenizedText:
    """A text's words, stored as ``hashes`` and as one byte string of space-terminated words."""

    def __init__(self, text: str):
        chunks, hashes = [], []
        for words in map(words_of, iter_text_slices(text, _SEPARATOR_PATTERN)):
            chunks.append(b" ".join([*words, b""]))
            hashes.append(
                np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            )
        self._spelled = b"".join(chunks)
        self.hashes = np.concatenate(hashes)

    def __len__(self) -> int:
        return len(self.hashes)

    def shingle(self, pos: int, width: int) -> bytes:
        return self._spelled[
            self._ends[pos - 1] + 1 if pos else 0 : self._ends[pos + width - 1]
        ]

    @cached_property
    def _ends(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._spelled, np.uint8) == ord(" "))


class LicenseScanner:
    """Find candidate templates with MinHash LSH over text windows, then verify them exactly.

    Words are case-insensitive runs of letters and digits, so line breaks, punctuation and comment
    markers are ignored. A template shorter than a shingle is treated as one shingle. A text matches
    if a passage no longer than the template length divided by ``containment`` contains at least
    that fraction of the template's distinct shingles. The false-negative probability is at most
    ``miss_probability``, even for the weakest qualifying passage.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        shingle_words: int = 5,
        containment: float = 0.8,
        band_rows: int = 2,
        miss_probability: float = 1e-3,
    ):
        if not 0 < containment <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "containment and miss_probability must lie between 0 and 1"
            )
        tokenized = [_TokenizedText(template.text) for template in templates]
        if not all(tokenized) or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
            )
        threshold = Fraction(str(containment))
        self._templates = list(templates)
        self._shingles = []
        self._targets: dict[int, dict[int, SearchTarget]] = defaultdict(dict)
        for template_id, words in enumerate(tokenized):
            width = min(shingle_words, len(words))
            hashes = _shingle_hashes(words.hashes, width)
            self._shingles.append(
                {words.shingle(pos, width) for pos in range(len(hashes))}
            )
            min_shared = ceil(threshold * len(self._shingles[-1]))
            max_span = floor(len(hashes) / threshold)
            self._targets[width][template_id] = SearchTarget(
                np.unique(hashes), min_shared, max_span
            )
        self._indexes = {
            width: WindowBandIndex(targets, band_rows, miss_probability)
            for width, targets in self._targets.items()
        }

    def matches(self, text: str) -> list[LicenseMatch]:
        """Return the best passage for each matching template, taking the earliest on ties."""
        words, results = _TokenizedText(text), []
        for width, index in self._indexes.items():
            hashes = _shingle_hashes(words.hashes, width)
            candidates = sorted(index.candidates(hashes))
            results += filter(
                None, (self._verify(i, width, words, hashes) for i in candidates)
            )
        return results

    def _verify(
        self, template_id: int, width: int, words: _TokenizedText, hashes: np.ndarray
    ) -> LicenseMatch | None:
        target = self._targets[width][template_id]
        shingles = self._shingles[template_id]
        positions = np.flatnonzero(np.isin(hashes, target.hashes)).tolist()
        hits = [
            (pos, hit)
            for pos in positions
            if (hit := words.shingle(pos, width)) in shingles
        ]
        counts, stop, best = Counter(), 0, None
        for start, shingle in hits:
            while stop < len(hits) and hits[stop][0] < start + target.reach:
                counts[hits[stop][1]] += 1
                stop += 1
            if len(counts) >= (best.shared + 1 if best else target.needed):
                last = hits[stop - 1][0] + width - 1
                template = self._templates[template_id]
                best = LicenseMatch(
                    len(counts) / len(shingles), len(counts), start, last, template
                )
            counts[shingle] -= 1
            if not counts[shingle]:
                del counts[shingle]
        return best


def scan_licenses(docs: DataFrame, scanner: LicenseScanner) -> DataFrame:
    """Scan each row's full text and emit one row per matching template, without a shuffle.

    Returns ``doc_id``, ``license``, ``template``, ``containment``, the passage's ``start`` and
    ``end`` as zero-based code point offsets, and ``best``. Related licenses share most of their
    wording, so ``best`` is false if an overlapping match has higher containment, or equal
    containment and more shingles. Texts with no match, including null or empty ones, emit no rows.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

    def scan_document(document_id: int | None, text: str) -> Iterator[tuple]:
        matches = broadcast_scanner.value.matches(text)
        for match in matches:
            passage = list(
                islice(
                    _WORD_PATTERN.finditer(text), match.first_word, match.last_word + 1
                )
            )
            span = passage[0].start(), passage[-1].end()
            is_best = not any(_supersedes(other, match) for other in matches)
            license_id, name, _ = match.template
            yield document_id, license_id, name, match.containment, *span, is_best

    schema = (
        "doc_id bigint, license string, template string, containment double, "
        "start bigint, end bigint, best boolean"
    )
    return flat_map(docs.select(doc_id(), doc_text()), scan_document, schema)


def words_of(text: str) -> list[bytes]:
    return " ".join(_WORD_PATTERN.findall(text)).lower().encode().split()


def _supersedes(match: LicenseMatch, other: LicenseMatch) -> bool:
    overlaps = (
        match.first_word <= other.last_word and other.first_word <= match.last_word
    )
    return overlaps and (match.containment, match.shared) > (
        other.containment,
        other.shared,
    )


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.uint32) | 1
