"""Deduplicate boilerplate lines across documents, such as menus, footers and notices."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from retailflow.llm.bloom import build_duplicate_filter
from retailflow.llm.corpus import sparse_join, doc_id, doc_text, row_key, row_as_struct
from retailflow.llm.measures import let
from retailflow.llm.tasks import flat_map
from retailflow.operators.joins import lookup_join
from retailflow.workspace import discard, materialize

# Lines per document, used to size the Bloom filters. Exceeding it only adds false positives.
EXPECTED_LINES = 64


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. Keys are lines with ASCII whitespace trimmed and A-Z lowercased.

    If a key has at least ``min_chars`` code points and appears in at least ``min_docs`` documents,
    its lines are removed from all but the first document: the one with the smallest ID, or the
    largest if ``descending`` is set. Rows with the same ID count as one document. All rows with a
    null ID also count as one document, which sorts last.
    """

    min_chars: int = 40
    min_docs: int = 5
    descending: bool = False
    max_filter_bytes: int = 32 << 20
    """Maximum size of the broadcast Bloom filter. Allow two bytes per distinct repeated line."""

    def __post_init__(self) -> None:
        if self.min_docs < 2:
            raise ValueError("min_docs must be at least 2")

    def keys(self, text: bytes) -> dict[bytes, list[int]]:
        """Map each key of at least ``min_chars`` code points to its line numbers."""
        lines_by_key = defaultdict(list)
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(key.decode()) >= self.min_chars:
                lines_by_key[key].append(line_number)
        return lines_by_key


def deduplicate_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return each row's ``doc_id``, original ``n_lines``, ``n_dropped`` and deduplicated ``text``.

    Lines are split on ``\\n``. Null or empty text counts as one empty line.
    """
    return _apply_line_dedup(docs, rule).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def drop_repeated_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Deduplicate lines in ``text`` and update ``n_chars`` if present, keeping all columns.

    Rows with no dropped lines are unchanged, even if null. Dropping all lines leaves empty text.
    """
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    updated = F.when(F.col("n_dropped") > 0, doc).otherwise(F.col("doc"))
    return _apply_line_dedup(docs, rule).select(updated.alias("doc")).select("doc.*")


def find_candidate_duplicate_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return all eligible lines that appear in multiple rows, plus Bloom filter false positives."""
    duplicate_filter = build_duplicate_filter(
        docs.select(doc_text().cast("binary")),
        lambda text: map(xxh3_64_intdigest, rule.keys(text)),
        docs.count() * EXPECTED_LINES,
        rule.max_filter_bytes,
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(duplicate_filter)

    def probe_filter(
        document_id: int | None, join_key: str, text: bytes
    ) -> Iterator[tuple]:
        for key, line_numbers in rule.keys(text).items():
            if xxh3_64_intdigest(key) in broadcast_filter.value:
                yield key, document_id, join_key, line_numbers

    texts = docs.select(doc_id(), row_key(), doc_text().cast("binary"))
    return flat_map(
        texts,
        probe_filter,
        "key binary, doc_id bigint, row_key string, numbers array<int>",
    )


def _apply_line_dedup(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    candidates = materialize(find_candidate_duplicate_lines(docs, rule))
    agg_func = F.max if rule.descending else F.min
    duplicate_keys = (
        candidates.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("n_docs"), agg_func("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= rule.min_docs)
    )
    lines_to_drop = materialize(
        lookup_join(candidates, duplicate_keys, "key")
        .filter("NOT doc_id <=> keeper")
        .groupBy("row_key")
        .agg(F.flatten(F.collect_set("numbers")).alias("dropped"))
    )
    discard(candidates)

    text, lines = F.col("text"), F.split("text", "\n")
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    deduped_text = let(
        lines,
        lambda arr: F.array_join(F.transform(keep_indices, lambda i: arr[i]), "\n"),
    )
    return (
        sparse_join(
            docs.select(row_as_struct(), doc_id(), row_key()), lines_to_drop, "row_key"
        )
        .select("*", doc_text("doc.text").alias("text"))
        .select(
            "doc",
            "doc_id",
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("bigint")
            .alias("n_dropped"),
            F.when(F.isnull("dropped"), text).otherwise(deduped_text).alias("text"),
        )
    )
