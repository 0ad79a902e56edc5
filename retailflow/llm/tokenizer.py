"""A tokenizer of the ``tokenizers`` library, prepared for use in tasks."""

from __future__ import annotations

import gc
import os
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import accumulate, product
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from retailflow.llm.slabs import iter_text_slices

T = TypeVar("T")

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# A word with the white space before it, or the white space that ends a text.
_WORD_PATTERN = re.compile(f"[{WHITESPACE}]*[^{WHITESPACE}]+|[{WHITESPACE}]+")
_WORD_END_PATTERN = re.compile(f"(?<=[^{WHITESPACE}])[{WHITESPACE}]")
# Most words are Latin-1 letters after a space or line feed, up to the end or a mark or digit.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION_AND_DIGITS = string.punctuation + string.digits
_PLAIN_WORD_PATTERN = re.compile(
    f"(\n(?! ))?( ?[{_LETTERS}]+)([{re.escape(_PUNCTUATION_AND_DIGITS)}].*)?"
)
# Like ``_WORD``, with the marks after a plain word apart: "end" and "end." are remembered once.
_WORD_PART_PATTERN = re.compile(
    f" [{_LETTERS}]+(?![^{re.escape(_PUNCTUATION_AND_DIGITS)}{WHITESPACE}])|{_WORD_PATTERN.pattern}"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache(dict, Generic[T]):
    """Remembers what ``compute`` gave for short words, in some 90 MB.

    When full it has the common words. It starts anew only after missing as many words again.
    """

    # A dictionary doubles its table just above this size.
    ENTRIES = 699_000
    LONGEST_WORD = 32

    def __init__(self, compute: Callable[[str], T]):
        # A reused worker holds the memos of earlier jobs in reference cycles until it collects.
        gc.collect()
        self._compute = compute
        self._turned_away = 0

    def __missing__(self, word: str) -> T:
        value = self._compute(word)
        if len(word) > self.LONGEST_WORD:
            return value
        if len(self) < self.ENTRIES:
            self[word] = value
        elif self._turned_away < self.ENTRIES:
            self._turned_away += 1
        else:
            self._turned_away = 0
            self.clear()
        return value


class Encoder:
    """Gives the library's ids for whole texts: nothing added, truncated or padded.

    Ids are packed as bytes of type ``dtype``, the narrowest that holds the vocabulary. Where no
    token can reach from a word into the white space after it, the library is asked only once for
    each word. An encoder is as large as its vocabulary file, so it is safe to broadcast.
    """

    def __init__(self, tokenizer_file: str, end_id: int = 0):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_after_words(self._tokenizer)
        self._spelling = (
            _infer_char_mapping(self._tokenizer) if self._by_words else None
        )
        self._split = (_WORD_PART_PATTERN if self._spelling else _WORD_PATTERN).findall
        self._id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(
            "<u2" if max(end_id + 1, self._id_limit) <= 1 << 16 else "<u4"
        )
        self.end = np.array([end_id], self.dtype).tobytes()

    def __getstate__(self) -> dict:
        """What is sent to tasks; each process remembers words for itself."""
        caches = "_words", "_tokens"
        return {name: value for name, value in vars(self).items() if name not in caches}

    def encode(self, text: str) -> bytes:
        if not self._by_words:
            return self._encode_at_once(text)
        ids_of = self._words.__getitem__
        parts = iter_text_slices(text, _WORD_END_PATTERN)
        return b"".join([b"".join(map(ids_of, self._split(part))) for part in parts])

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The library's text for the ids, special tokens included; unknown ids are left out."""
        ids = np.asarray(ids, np.int64)
        if self._tokenizer.decoder is not None:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        tokens = self._tokens.take(ids[ids < self._id_limit])
        one_list = pa.ListArray.from_arrays(
            np.array([0, len(tokens)], np.int32), tokens
        )
        return pc.binary_join(one_list, pa.scalar("", pa.string()))[0].as_py()[1:]

    def _encode_at_once(self, text: str) -> bytes:
        return np.array(_encode_ids(self._tokenizer, text), self.dtype).tobytes()

    @cached_property
    def _words(self) -> WordCache[bytes]:
        if not (spelling := self._spelling):
            return WordCache(self._encode_at_once)
        # Normalizing and splitting a word take the library far longer than its model's merges do.
        tokenize = self._tokenizer.model.tokenize
        space = " ".translate(spelling)
        unchanged = "".join(
            letter for letter in _LETTERS if letter.translate(spelling) == letter
        )
        is_spelled_as_it_is = re.compile(f" ?[{unchanged}]+").fullmatch
        packed = [
            each.to_bytes(self.dtype.itemsize, "little")
            for each in range(self._id_limit)
        ]

        def encode_word(word: str) -> bytes:
            if is_spelled_as_it_is(word):
                spelled = word.replace(" ", space)
            elif not (plain := _PLAIN_WORD_PATTERN.fullmatch(word)):
                return self._encode_at_once(word)
            elif plain[2] == word:
                spelled = word.translate(spelling)
            else:
                return b"".join([memo[part] for part in plain.groups() if part])
            return b"".join([packed[token.id] for token in tokenize(spelled)])

        memo = WordCache(encode_word)
        return memo

    @cached_property
    def _tokens(self) -> pa.StringArray:
        """Each id's token after a space, which is all that a tokenizer without a decoder adds."""
        tokens = map(self._tokenizer.id_to_token, range(self._id_limit))
        return pa.array([f" {token}" if token else "" for token in tokens], pa.string())


def _splits_after_words(tokenizer: Tokenizer) -> bool:
    """Try every kind of word end, gap and word start: does the tokenizer treat the words apart?"""
    if tokenizer.pre_tokenizer is None:
        return False
    added = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or len(_WORD_PATTERN.findall(f"a{token.content}")) > 1
        for token in added
    ):
        return False
    edges = ["a", "Z", "7", ".", "'s", "é", "語"]
    gaps = [" ", "  ", "\n", "\n\n", "\r\n", "\t", " \n ", "\xa0"]
    text = "".join(map("".join, product(edges, gaps, edges)))
    words = _WORD_PATTERN.findall(text)
    cuts = set(accumulate(map(len, words)))
    spans = (span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text))
    if any(cuts.intersection(range(start + 1, end)) for start, end in spans):
        return False
    return _encode_ids(tokenizer, text) == [
        number for word in words for number in _encode_ids(tokenizer, word)
    ]


def _infer_char_mapping(tokenizer: Tokenizer) -> list[str] | None:
    """What each character of a plain word has become when the word reaches the tokenizer's model.

    None unless such a word arrives there in one piece, and apart from what is around it.
    """

    def pieces(text: str) -> list[str]:
        normal = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    spelling = ["".join(pieces(chr(code))) for code in range(256)]
    added = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.single_word or token.content[0] not in _PUNCTUATION_AND_DIGITS
        for token in added
    ):
        return None
    letters = "".join(f"{letter}a{letter}A" for letter in _LETTERS)
    trials = [("", letters, ""), ("", f" {letters}", ""), ("\n", letters, "")]
    trials += [
        ("", " it", mark + more)
        for mark in _PUNCTUATION_AND_DIGITS
        for more in ("", "s")
    ]
    is_apart = all(
        pieces(before + word + after)
        == [*pieces(before), word.translate(spelling), *pieces(after)]
        for before, word, after in trials
    )
    return spelling if is_apart else None


def _encode_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
