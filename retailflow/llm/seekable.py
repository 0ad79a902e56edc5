"""Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table and the application metadata before it are stored in skippable frames, so any
Zstandard tool can decompress a file to the concatenated data.
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and the footer flag indicating that the seek table includes checksums.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")  # magic, size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic
_CHECKSUM = struct.Struct("<I")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


class FrameWriter:
    def __init__(self, out: BinaryIO, level: int):
        self._out = out
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def __len__(self) -> int:
        return len(self._entries) // _ENTRY.size

    def add(self, data: bytes) -> None:
        self._write(self._compressor.compress(data), data)

    def finish(self, metadata: bytes) -> None:
        self._write(
            _build_skippable_frame(
                METADATA_MAGIC, _CHECKSUM.pack(_checksum(metadata)) + metadata
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self), WITH_CHECKSUMS, FOOTER_MAGIC)
        self._out.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, data: bytes) -> None:
        self._out.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(data), _checksum(data))


class FrameReader:
    """Loads the seek table eagerly and reads individual frames on demand."""

    def __init__(self, file: BinaryIO, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, io.SEEK_END) - _FOOTER.size
        self._require(table_end >= 0, "has no seek table")
        n_frames, *flags_and_magic = _FOOTER.unpack(self._read(table_end, _FOOTER.size))
        table_start = table_end - n_frames * _ENTRY.size
        has_seek_table = (
            flags_and_magic == [WITH_CHECKSUMS, FOOTER_MAGIC]
            and 0 <= table_start < table_end
        )
        self._require(has_seek_table, "has no seek table")
        table = self._read(table_start, table_end - table_start)
        self._entries = np.frombuffer(table, "<u4").reshape(n_frames, 3)
        self._ends = self._entries[:, 0].cumsum(dtype=np.int64)
        self._require(
            self._ends[-1] + _SKIPPABLE_HEADER.size == table_start, "has a wrong size"
        )

    def frame(self, index: int) -> bytes:
        _, size, checksum = self._entries[index].tolist()
        compressed = self._stored(index)
        try:
            size_matches = zstandard.frame_content_size(compressed) == size
            data = self._decompressor.decompress(compressed) if size_matches else None
        except zstandard.ZstdError:
            data = None
        self._require(
            data is not None and _checksum(data) == checksum, f"has a bad frame {index}"
        )
        return data

    def metadata(self) -> bytes:
        content = self._stored(-1)[_SKIPPABLE_HEADER.size :]
        metadata = content[_CHECKSUM.size :]
        self._require(
            content.startswith(_CHECKSUM.pack(_checksum(metadata))), "has bad metadata"
        )
        return metadata

    def _stored(self, index: int) -> bytes:
        size = int(self._entries[index, 0])
        return self._read(int(self._ends[index]) - size, size)

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name} {message}")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
