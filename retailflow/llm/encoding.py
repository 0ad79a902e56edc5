"""BPE encoding and decoding. Chunks shared across documents are encoded only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.chunking import ChunkedText, chunk_digest
from retailflow.llm.corpus import sparse_join, doc_id, doc_text
from retailflow.llm.tasks import flat_map, map_rows
from retailflow.llm.tokenizer import Encoder
from retailflow.workspace import discard, materialize


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    mean_chunk_chars: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to tokenizing the whole text.

    Texts are chunked with a rolling hash. A chunk found in multiple documents is encoded once and
    its ids are joined back to them. All other chunks are encoded locally, and texts with no shared
    chunks are not shuffled. The chunk boundaries are then re-encoded.

    Null or empty text produces no ids. ``with_decoded`` adds a column with the decoded text.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))
    # Hash collisions on ``holder`` are harmless: a document just receives chunks it does not use.
    texts_df = docs.select(doc_id(), doc_text()).withColumn(
        "holder", F.xxhash64("doc_id", "text")
    )
    shared_df = encode_shared_chunks(texts_df, encoder, mean_chunk_chars)

    def encode_row(
        document_id: int | None, text: str, shared_chunks: list[dict] | None
    ) -> tuple:
        bpe = encoder.value
        cache = {entry["digest"]: entry["ids"] for entry in shared_chunks or ()}
        chunked = ChunkedText(text, mean_chunk_chars)
        parts = (
            cache.get(chunk_digest(chunk)) or bpe.encode(chunk)
            for chunk in chunked.chunks()
        )
        packed = chunked.join(parts, bpe.encode, bpe.dtype.itemsize)
        ids = np.frombuffer(packed, bpe.dtype).astype(np.int32)
        return document_id, ids, bpe.decode(ids) if with_decoded else None

    joined_df = sparse_join(texts_df, shared_df, "holder").select(
        "doc_id", "text", "offered"
    )
    encoded_df = map_rows(
        joined_df, encode_row, "doc_id bigint, ids array<int>, decoded string"
    )
    return encoded_df if with_decoded else encoded_df.drop("decoded")


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    A null array is treated as empty. Null and out-of-vocabulary token ids are skipped.
    """
    encoder = encoded_df.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))
    return map_rows(
        encoded_df.select(
            doc_id(), F.filter("ids", lambda token_id: token_id >= 0).alias("ids")
        ),
        lambda document_id, ids: (document_id, encoder.value.decode(ids or [])),
        "doc_id bigint, decoded string",
    )


def encode_shared_chunks(
    df: DataFrame, encoder: Broadcast[Encoder], mean_chars: int
) -> DataFrame:
    """Encode shared chunks once and collect their digests and ids per ``holder`` as ``offered``."""

    def index_chunks(text: str) -> dict[bytes, str]:
        return {chunk_digest(c): c for c in ChunkedText(text, mean_chars).chunks() if c}

    def emit_digests(doc_hash: int, text: str) -> Iterator[tuple]:
        return ((doc_hash, digest) for digest in index_chunks(text))

    def encode_chunks(text: str, digests: list[bytes]) -> Iterator[tuple]:
        chunks = index_chunks(text)
        return ((d, encoder.value.encode(chunks[d])) for d in digests if d in chunks)

    df = df.select("holder", "text")
    occurrences_df = materialize(
        flat_map(df, emit_digests, "holder bigint, digest binary")
    )
    assignments_df = materialize(
        occurrences_df.groupBy("digest")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("other"))
        .filter("holder <> other")
        .groupBy("holder")
        .agg(F.collect_list("digest").alias("digests"))
    )
    owners_df = sparse_join(df, assignments_df, "holder", "inner").dropDuplicates(
        ["holder"]
    )
    encoded_chunks_df = materialize(
        flat_map(
            owners_df.select("text", "digests"),
            encode_chunks,
            "digest binary, ids binary",
        )
    )
    discard(assignments_df)
    return (
        sparse_join(occurrences_df, encoded_chunks_df, "digest", "inner")
        .groupBy("holder")
        .agg(F.collect_list(F.struct("digest", "ids")).alias("offered"))
    )
