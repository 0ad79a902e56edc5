import io
import shutil
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from retailflow.llm import jobs
from retailflow.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from retailflow.llm.token_files import read_token_files, write_token_files
from retailflow.llm.tokenizer import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    compute_crc32,
    library_ids,
    unpack_token_ids,
)

FRAMES = [b"first " * 50, b"", bytes(range(256))]


def make_seekable_file() -> bytes:
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, level=3)
    for data in FRAMES:
        writer.add(data)
    writer.finish(b"notes")
    return buffer.getvalue()


def read_all(content: bytes) -> list[bytes]:
    reader = FrameReader(io.BytesIO(content), "file")
    return [*map(reader.frame, range(len(FRAMES))), reader.metadata()]


def reference_decompress(content: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )


def test_frames_support_random_access_and_standard_zstd_decompression():
    assert read_all(make_seekable_file()) == [*FRAMES, b"notes"]
    assert reference_decompress(make_seekable_file()) == b"".join(FRAMES)
    assert make_seekable_file().endswith(bytes.fromhex("04000000 80 b1ea928f"))


def test_corrupt_file_never_returns_incorrect_data():
    content = make_seekable_file()
    for offset in range(len(content)):
        with pytest.raises(CorruptFileError):
            read_all(content[:offset])
        # Deliberately corrupt one byte.
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]
        )
        try:
            actual = read_all(corrupted)
        except CorruptFileError:
            continue
        assert actual == [*FRAMES, b"notes"]


def test_sample_documents_round_trip(spark, small_dir, small_texts):
    expected, start = [], 0
    for doc_id, text in sorted(small_texts.items()):
        token_ids = (*library_ids(jobs.BYTE_BPE, text), 2)
        expected.append((doc_id, start, len(token_ids), compute_crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, jobs.stored_token_ids(spark, small_dir).collect()))
        == expected
    )


def test_edge_case_rows_round_trip_across_files_and_frames(
    spark, odd_docs, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "token files 100%"
    tokenizer_file = vocabulary_path(jobs.BYTE_BPE)
    write_token_files(
        odd_docs, str(output_dir), tokenizer_file, 70_000, 500, tokens_per_frame=64
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(output_dir), tokenizer_file, 2)
    files = sorted(output_dir.glob("*.zst"))
    assert len(files) > 8
    shutil.copy(files[0], output_dir / "left-by-a-lost-executor.tokens.zst")

    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows
    ) == Counter(
        (doc_id, (*library_ids(jobs.BYTE_BPE, text), 70_000))
        for doc_id, text in EDGE_CASE_ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    decompressed = b"".join(reference_decompress(path.read_bytes()) for path in files)
    assert decompressed == b"".join(row.ids for row in stored_rows)

    # Deliberately corrupt the first document's first frame and empty the last file.
    content = np.fromfile(files[0], np.uint8)
    content[20] ^= 1
    content.tofile(files[0])
    files[-1].write_bytes(b"")
    selected_rows = read_token_files(spark, str(output_dir), {0, 1, 6, 999}).collect()
    assert sorted(selected_rows) == [row for row in stored_rows if row.doc_id in (1, 6)]
    with pytest.raises(PythonException, match="has a bad frame 0"):
        read_token_files(spark, str(output_dir), [non_null_ids[0]]).collect()
