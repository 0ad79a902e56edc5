"""Read and write WARC archives (ISO 28500) in chunks, so no record has to fit in memory.

A record spans one or more rows, keyed by ``record_id`` and a zero-based ``chunk_no``. Each row has
the record's ``warc_head`` and ``http_head``, a payload chunk in ``data``, and ``is_last``. The
reader also adds the cumulative ``bytes_so_far`` and ``sha1_so_far``, so the last row describes the
full payload. An empty payload is represented by one empty chunk.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.files import (
    MANIFEST,
    repartition_files,
    read_manifest,
    open_file,
    write_files,
)
from retailflow.llm.tasks import flat_map
from retailflow.sources.filesystem import Location

CHUNK_BYTES = 64 << 10
MAX_HEADER_BYTES = 1 << 20

# Base-32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_FIELD_PATTERN = r"(?i)\n{}:[ \t]*([^\r\n]*[^\r\n \t])"
_WRITE_COLUMNS = ["record_id", "chunk_no", "warc_head", "http_head", "data", "is_last"]
_CHUNK_SCHEMA = (
    "record_id string, chunk_no bigint, warc_head string, http_head binary, data binary, "
    "is_last boolean, bytes_so_far bigint, sha1_so_far string"
)


def write_warc(
    chunks: DataFrame,
    output_dir: str,
    bytes_per_file: int = 256 << 20,
    compression_level: int = 3,
) -> None:
    """Write chunks as ``.warc.gz`` files in a new directory, with one gzip member per record.

    A record's rows must be consecutive within one partition, as returned by ``read_warc``,
    ``build_page_chunks`` and ``sort_chunks_by_record``. The job fails if they are not, or if their
    total size differs from the record's ``Content-Length``.
    """

    def write_records(out: BinaryIO, rows: Iterator[tuple]) -> tuple:
        num_records = 0
        for first_chunk in rows:
            compressor = zlib.compressobj(compression_level, wbits=zlib.MAX_WBITS | 16)
            for part in _iter_record_bytes(first_chunk, rows):
                out.write(compressor.compress(part))
            out.write(compressor.flush())
            num_records += 1
            if out.tell() >= bytes_per_file:
                break
        return num_records, out.tell()

    rows = chunks.select(_WRITE_COLUMNS)
    write_files(
        rows, output_dir, ".warc.gz", write_records, "n_records bigint, n_bytes bigint"
    )


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition and sort stored or joined chunks by record, as ``write_warc`` requires.

    The sort can spill to disk, so a record may exceed a task's memory. Repeated records are
    deduplicated. Multi-chunk records must have unique headers.
    """
    # Including the header avoids skew when record IDs are missing or shared.
    record_keys = "record_id", "warc_head"
    deduplicated = chunks.select(_WRITE_COLUMNS).distinct()
    return deduplicated.repartition(*record_keys).sortWithinPartitions(
        *record_keys, "chunk_no"
    )


def read_warc(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory of plain or gzipped archives as chunks of at most ``chunk_bytes``.

    Reads the files in the manifest if there is one, otherwise all ``*.warc`` and ``*.warc.gz``
    files. A truncated or malformed file fails the job with an error that includes its path.
    """
    if (Location(spark, input_dir) / MANIFEST).exists():
        files = read_manifest(spark, input_dir)
    else:
        reader = spark.read.options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        files = reader.format("binaryFile").load(input_dir)

    def read_archive(path: str) -> Iterator[tuple]:
        with open_file(path) as file:
            stream = (
                gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == _GZIP_MAGIC else file
            )
            try:
                yield from stream_chunks(stream, chunk_bytes)
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is no valid WARC file: {error}") from error

    return flat_map(
        repartition_files(files.select("path")), read_archive, _CHUNK_SCHEMA
    )


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Parse an uncompressed archive and yield one row per chunk."""
    while version := stream.readline(MAX_HEADER_BYTES):
        if version.isspace():
            continue
        header = (version + _read_header(stream, MAX_HEADER_BYTES)).decode(
            errors="replace"
        )
        length = _get_header_field(header, "Content-Length") or ""
        is_complete = header.startswith("WARC/") and header.endswith(("\n\r\n", "\n\n"))
        if not is_complete or not length.isdecimal():
            raise ValueError(f"bad record head {header[:60]!r}")
        is_http = (
            (_get_header_field(header, "Content-Type") or "")
            .lower()
            .startswith("application/http")
        )
        http_header = (
            _read_header(stream, min(int(length), MAX_HEADER_BYTES)) if is_http else b""
        )
        record_id = _get_header_field(header, "WARC-Record-ID")
        size = int(length) - len(http_header)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, size or 1, chunk_bytes)):
            end = min(start + chunk_bytes, size)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise EOFError(f"record {record_id} is cut short")
            digest.update(data)
            yield record_id, chunk_no, header, http_header, data, end == size, end, digest.hexdigest()


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, using only its last chunk to avoid a shuffle.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the payload stored in the record.
    ``intact`` indicates whether that digest matches the declared SHA-1. It is null for revisit
    records and for records that declare no SHA-1.
    """
    declared_digest = F.upper(warc_field("WARC-Payload-Digest"))
    digest = F.col("sha1_so_far")
    record_type = warc_field("WARC-Type")
    digest_matches = F.substring(declared_digest, 6, 40).isin(
        base32(digest), F.upper(digest)
    )
    return chunks.filter("is_last").select(
        "record_id",
        record_type.alias("record_type"),
        warc_field("WARC-Target-URI").alias("url"),
        F.col("bytes_so_far").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.when(
            declared_digest.startswith("SHA1:") & (record_type != "revisit"),
            digest_matches,
        ).alias("intact"),
        "warc_head",
    )


def warc_field(name: str) -> Column:
    """Extract a header field from ``warc_head``, or null if it is absent."""
    return F.nullif(
        F.regexp_extract("warc_head", _FIELD_PATTERN.format(name), 1), F.lit("")
    )


def base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to Base32, the usual WARC encoding (8 characters per 10 hex digits)."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _iter_record_bytes(first_chunk: tuple, rows: Iterator[tuple]) -> Iterator[bytes]:
    """Serialize the record starting at ``first_chunk``, consuming the rest of it from ``rows``."""
    record_id, chunk_no, header, http_header, data, is_last = first_chunk
    yield header.encode() + http_header + data
    in_order = chunk_no == 0
    size = len(http_header) + len(data)
    while in_order and not is_last and (row := next(rows, None)):
        chunk_no += 1
        *_, data, is_last = row
        yield data
        in_order = row[:2] == (record_id, chunk_no)
        size = size + len(data)
    if not in_order or str(size) != _get_header_field(header, "Content-Length"):
        raise ValueError(
            f"the chunks of record {record_id} are incomplete or out of order"
        )
    yield b"\r\n\r\n"


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping early at ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _get_header_field(header: str, name: str) -> str | None:
    match = re.search(_FIELD_PATTERN.format(name), header)
    return match and match[1]
