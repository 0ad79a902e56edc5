"""Store token ids in seekable Zstandard files with random access to individual documents.

Each frame holds token ids from a single document, as 2- or 4-byte little-endian unsigned integers.
File metadata is one byte for that width, followed by one ``DIRECTORY_ENTRY`` per document.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.corpus import doc_id, doc_text
from retailflow.llm.files import (
    repartition_files,
    read_manifest,
    open_file,
    write_files,
)
from retailflow.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from retailflow.llm.tasks import flat_map
from retailflow.llm.tokenizer import Encoder
from retailflow.operators.ordered import with_window_measures, running_sum

DIRECTORY_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("n_tokens", "<i8"),
        ("first", "<u4"),
        ("stop", "<u4"),
    ]
)
# Limits the memory a task needs for the directory and seek table when writing or reading a file.
DOCS_PER_FILE = 1 << 18


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 1 << 27,
    tokens_per_frame: int = 1 << 15,
    compression_level: int = 3,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    ``output_dir`` must be new or empty. Files roll over at the first document boundary at or past
    ``tokens_per_file``. Null or empty text is written as just ``end_id``. Null document ids sort
    last, ties are broken by text hash, and duplicate rows are preserved.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file, end_id))

    def write_file(out: BinaryIO, rows: Iterator[tuple]) -> tuple:
        byte_width = encoder.value.dtype.itemsize
        writer = FrameWriter(out, compression_level)
        entries = []
        total_tokens = 0
        for document_id, text in rows:
            packed_ids = encoder.value.encode(text) + encoder.value.end
            first_frame = len(writer)
            for start in range(0, len(packed_ids), tokens_per_frame * byte_width):
                writer.add(packed_ids[start : start + tokens_per_frame * byte_width])
            n_tokens = len(packed_ids) // byte_width
            entries.append(
                (
                    document_id or 0,
                    document_id is not None,
                    n_tokens,
                    first_frame,
                    len(writer),
                )
            )
            total_tokens += n_tokens
            if total_tokens >= tokens_per_file or len(entries) == DOCS_PER_FILE:
                break
        directory = np.array(entries, DIRECTORY_ENTRY)
        writer.finish(bytes([byte_width]) + directory.tobytes())
        doc_ids = directory["doc_id"][directory["has_id"]].tolist() or [None]
        return len(entries), total_tokens, doc_ids[0], doc_ids[-1]

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    partitioned = docs.select(doc_id(), doc_text()).repartitionByRange(*sort_keys)
    summary_schema = "n_docs bigint, n_tokens bigint, first_id bigint, last_id bigint"
    write_files(
        partitioned.sortWithinPartitions(*sort_keys),
        output_dir,
        ".tokens.zst",
        write_file,
        summary_schema,
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents from the token files in ``input_dir``, optionally filtered by ``doc_ids``.

    Files are pruned by id range, and only the requested documents' frames are decompressed. Each
    frame is verified against its checksum, and a corrupt frame fails the job.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit).
    """
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_file(
        path: str, end_offset: int, n_tokens: int, first_id: int, last_id: int
    ) -> Iterator[tuple]:
        if requested_ids is None or (
            first_id is not None and _any_between(requested_ids, first_id, last_id)
        ):
            with open_file(path) as file:
                yield from _read_documents(
                    FrameReader(file, path),
                    end_offset - n_tokens,
                    n_tokens,
                    requested_ids,
                )

    manifest = read_manifest(spark, input_dir)
    with_offsets = with_window_measures(
        manifest, [], ["task_no", "file_no"], end=running_sum("n_tokens")
    )
    partitioned = repartition_files(
        with_offsets.select("path", "end", "n_tokens", "first_id", "last_id")
    )
    return flat_map(
        partitioned,
        read_file,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _any_between(sorted_ids: np.ndarray, first_id: int, last_id: int) -> bool:
    return sorted_ids.searchsorted(first_id) < sorted_ids.searchsorted(last_id, "right")


def _read_documents(
    reader: FrameReader,
    base_offset: int,
    expected_tokens: int,
    requested_ids: np.ndarray | None,
) -> Iterator[tuple]:
    metadata = reader.metadata()
    dtype = f"<u{metadata[0]}"
    directory = np.frombuffer(metadata, DIRECTORY_ENTRY, offset=1)
    end_offsets = directory["n_tokens"].cumsum()
    if end_offsets[-1] != expected_tokens:
        raise CorruptFileError(
            f"a file has {end_offsets[-1]} ids, and its manifest says {expected_tokens}"
        )
    if requested_ids is not None:
        is_requested = directory["has_id"] & np.isin(directory["doc_id"], requested_ids)
        directory = directory[is_requested]
        end_offsets = end_offsets[is_requested]
    for (document_id, has_id, n_tokens, first_frame, stop_frame), end_offset in zip(
        directory.tolist(), end_offsets.tolist()
    ):
        ids = np.frombuffer(
            b"".join(map(reader.frame, range(first_frame, stop_frame))), dtype
        ).astype("<u4")
        yield document_id if has_id else None, base_offset + end_offset - n_tokens, len(
            ids
        ), ids.tobytes()
