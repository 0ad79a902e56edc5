"""Count WordPiece tokens in linear time (LinMaxMatch: Song et al., EMNLP 2021)."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from retailflow.llm.corpus import doc_id, doc_text
from retailflow.llm.slabs import iter_text_slices
from retailflow.llm.tasks import map_rows
from retailflow.llm.tokenizer import WordCache

CONTINUATION_PREFIX = "##"

# A word is a punctuation mark or ASCII symbol, or a run of other characters.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(f"[^{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WHITESPACE_PATTERN = re.compile(r"\s")
_WORD_START, _WORD_REST = 0, 1


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary, with continuation pieces prefixed by ``##``.

    Accepts a text file with one piece per line or a SentencePiece ``.model``. For SentencePiece,
    pieces with the whitespace marker are word-initial, the others are continuations, and single
    characters are added in both forms.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.vocab_size()):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            stripped = piece.lstrip("▁")
            if len(stripped) == 1:
                pieces.update((stripped, CONTINUATION_PREFIX + stripped))
            elif stripped:
                pieces.add(
                    stripped if stripped != piece else CONTINUATION_PREFIX + stripped
                )
    return sorted(pieces)


class WordPieceCounter:
    """Counts tokens using tries of word-initial and continuation pieces with failure links.

    When a character has no edge, the longest-match rule determines the next pieces. Each node
    stores only their count, and its failure link points to the node for the remaining suffix. This
    avoids backtracking and building token strings. Automaton size is linear in vocabulary size.
    """

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_REST, 1
                else:
                    self._failure[node], n_popped = self._step(
                        self._failure[parent], char
                    )
                    self._popped[node] = self._popped[parent] + n_popped
                queue.append(node)

    def count_word(self, word: str) -> int | None:
        """Return the token count for a word of any length, or None if it is not fully matched."""
        node, count = _WORD_START, 0
        for char in word:
            node, n_popped = self._step(node, char)
            count += n_popped
        while node not in (None, _WORD_START, _WORD_REST):
            node, count = self._failure[node], count + self._popped[node]
        return None if node is None else count

    def count_text(self, text: str) -> tuple[int, ...]:
        """Return the word, token and unknown-word counts. An unknown word counts as one token."""
        get_counts = self._runs.__getitem__
        return _sum_counts(
            _sum_counts(map(get_counts, text_slice.split()))
            for text_slice in iter_text_slices(text, _WHITESPACE_PATTERN)
        )

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _WORD_REST if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if char not in self._edges[node]:
                self._edges[node][char] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][char]
        return node

    def _step(self, node: int | None, char: str) -> tuple[int | None, int]:
        """Return the next node and the number of pieces popped while following failure links."""
        n_popped = 0
        while node is not None and char not in self._edges[node]:
            node, n_popped = self._failure[node], n_popped + self._popped[node]
        return (None if node is None else self._edges[node][char]), n_popped

    @cached_property
    def _runs(self) -> WordCache[tuple[int, int, int]]:
        def count_segment(segment: str) -> tuple[int, int, int]:
            counts = [self.count_word(word) for word in _WORD_PATTERN.findall(segment)]
            return len(counts), sum(count or 1 for count in counts), counts.count(None)

        return WordCache(count_segment)


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on whitespace and around punctuation, preserving case, then tokenized by greedy
    longest match. A word that cannot be fully matched counts as one unknown token. Null or empty
    text has zero counts.
    """
    counter = docs.sparkSession.sparkContext.broadcast(WordPieceCounter(pieces))
    return map_rows(
        docs.select(doc_id(), doc_text()),
        lambda document_id, text: (document_id, *counter.value.count_text(text)),
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )


def _sum_counts(counts: Iterable[tuple[int, ...]]) -> tuple[int, ...]:
    return tuple(map(sum, zip((0, 0, 0), *counts)))
