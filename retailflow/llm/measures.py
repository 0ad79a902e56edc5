"""Text metrics implemented as native column expressions that run in roughly linear time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum stupid trash worthless"
).split()


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` for ``func`` so Spark evaluates it once, not once per element in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for non-null text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words; ``n_symbols``, ``n_capitals`` and ``n_non_letters``
    count subsets of them. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated 8-gram.
    """

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
            "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": count_repeated_words(words, REPEAT_WINDOW),
            "n_insults": F.regexp_count(
                text, F.lit(rf"(?i)(?<!\w)(?:{'|'.join(INSULTS)})(?!\w)")
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    def split_and_count(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            words,
            lambda words: let(lines, lambda lines: build_metrics(text, words, lines)),
        )

    return let(text, split_and_count)


def count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by any repeated n-gram of ``width`` words.

    Hashes identify candidate duplicates, and only those are compared by their text.
    """

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + offset] for offset in range(width)))

    def count_covered(starts: Column) -> Column:
        # The next start is null for the last n-gram, and ``least`` ignores nulls.
        spans = F.transform(
            starts, lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(width))
        )
        return F.aggregate(spans, F.lit(0), lambda total, span: total + span)

    candidates = _filter_repeated_starts(
        F.sequence(F.lit(0), F.size(words) - width), _window_hashes(words, width)
    )
    repeats = let(
        candidates,
        lambda starts: _filter_repeated_starts(starts, F.transform(starts, get_ngram)),
    )
    return F.when(
        F.size(words) > width, let(F.sort_array(repeats), count_covered)
    ).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window by merging smaller windows, so each word is hashed only once."""

    def merge_hashes(hashes: Column, step: int) -> Column:
        count = F.size(hashes) - step
        slices = F.slice(hashes, 1, count), F.slice(hashes, 1 + step, count)
        return F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))

    hashes, span = F.transform(words, lambda word: F.xxhash64(word)), 1
    while step := min(span, width - span):
        hashes, span = (
            let(hashes, lambda arr, step=step: merge_hashes(arr, step)),
            span + step,
        )
    return hashes


def _filter_repeated_starts(starts: Column, keys: Column) -> Column:
    """Return the ``starts`` whose corresponding entry in ``keys`` occurs more than once."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                F.get(ordered, i - 1)["key"], F.get(ordered, i + 1)["key"]
            )

        return F.filter(ordered, is_duplicate)["start"]

    def find_duplicates(keys: Column) -> Column:
        entries = F.zip_with(
            keys, starts, lambda k, s: F.struct(k.alias("key"), s.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(
            has_duplicates, let(F.sort_array(entries), filter_adjacent_duplicates)
        ).otherwise(F.array())

    return let(keys, find_duplicates)
