import gzip
import io
import re
import tracemalloc
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.llm import jobs
from retailflow.llm.page_archive import build_page_chunks, resolve_page_records
from retailflow.llm.warc import (
    sort_chunks_by_record,
    read_warc,
    summarize_records,
    stream_chunks,
    write_warc,
)
from tests.comparison import assert_matches_sql, rows_of
from tests.llm.corpus import generate_text, with_conflicting_columns

# Synthetic pages. One URL and one payload mimic WARC record headers.
PAGES = [
    (1, "http://example.org/a", "é" * 500),
    (2, "http://example.org/b c\r\nContent-Length: 0", "é" * 500),
    (3, None, "é" * 500),
    (3, None, "é" * 500),
    (None, "http://example.org/d", "é" * 500),
    (4, "http://example.org/e", "x" * 999),
    (5, "http://example.org/f", "x" * 999),
    (6, "", None),
    (7, "http://example.org/g", ""),
    (7, "http://example.org/h", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (8, "http://example.org/i", generate_text(1, 40_000)),
    (-9, "http://example.org/j", generate_text(1, 40_000)),
    (10, "http://example.org/k", "y" * (128 << 10)),
    (None, None, None),
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(pages_df.coalesce(2))


def record(kind: str, block: bytes, *extra_headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: <urn:{kind}>",
        *extra_headers,
    ]
    header = "\r\n".join([*lines, f"content-length:  {len(block)} ", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def test_sample_and_edge_case_pages_match_sql(spark, small_dir, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in small_dir, str(tmp_path):
        result_df = jobs.archived_pages(spark, data_dir)
        assert_matches_sql(result_df, get_equivalent_sql("archived_pages"), data_dir)


def test_archives_follow_warc_spec_and_chunks_have_running_digests(spark, tmp_path):
    payload = PAGES[0][2].encode()
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    chunks_df = build_page_chunks(
        make_pages_df(spark, PAGES[:2]), captured_at, chunk_bytes=99
    )
    write_warc(chunks_df, str(tmp_path), bytes_per_file=1)
    response, revisit = sorted(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.gz")
    )
    header, block = response.split(b"\r\n\r\n", 1)
    assert block.endswith(b"Content-Length: 1000\r\n\r\n" + payload + b"\r\n\r\n")
    record_id = re.search(
        rb"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", header
    )[0]
    assert header.split(b"\r\n") == [
        b"WARC/1.1",
        b"WARC-Type: response",
        b"WARC-Record-ID: " + record_id,
        b"WARC-Date: 2025-01-02T03:04:05Z",
        b"WARC-Target-URI: http://example.org/b%20c%0D%0AContent-Length:%200",
        b"WARC-Payload-Digest: sha1:" + b32encode(sha1(payload).digest()),
        b"X-Page-ID: 2",
        b"Content-Type: application/http; msgtype=response",
        b"Content-Length: %d" % (len(block) - 4),
    ]
    assert b"WARC-Refers-To: " + record_id in revisit and payload not in revisit

    response_df = read_warc(spark, str(tmp_path), 300).filter(
        f"record_id = '{record_id.decode()}'"
    )
    assert rows_of(
        response_df.select("chunk_no", "data", "sha1_so_far", "is_last")
    ) == {
        (
            n,
            payload[300 * n : 300 * n + 300],
            sha1(payload[: 300 * n + 300]).hexdigest(),
            n == 3,
        ): 1
        for n in range(4)
    }


def test_third_party_archives_are_read_validated_and_copied(spark, tmp_path):
    digest_header = f"WARC-Payload-Digest: sha1:{sha1(b'right').hexdigest()}"
    content_type_header = "Content-Type: application/http;msgtype=response"
    content = (
        record("warcinfo", b"software: other\r\n")
        + record(
            "response",
            b"HTTP/1.0 200 OK\nA: b\n\nright",
            content_type_header,
            digest_header,
        )
        + record("resource", b"wrong", digest_header)
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(content)
    chunks_df = read_warc(spark, str(tmp_path / "in"), chunk_bytes=2)
    summaries_df = summarize_records(chunks_df).select(
        "record_type", "payload_bytes", "intact"
    )
    assert set(rows_of(summaries_df)) == {
        ("warcinfo", 17, None),
        ("response", 5, True),
        ("resource", 5, False),
    }
    write_warc(chunks_df, str(tmp_path / "copy"))
    [copy_path] = (tmp_path / "copy").glob("*.gz")
    assert gzip.decompress(copy_path.read_bytes()) == content
    with pytest.raises(PythonException, match="incomplete or out of order"):
        write_warc(chunks_df.filter("chunk_no <> 1"), str(tmp_path / "gaps"))


def test_rebuilds_archives_from_repartitioned_chunk_table(spark, tmp_path):
    chunks_df = build_page_chunks(
        make_pages_df(spark, PAGES), datetime.now(timezone.utc), chunk_bytes=300
    )
    chunks_df.repartition(7, "chunk_no").write.parquet(str(tmp_path / "chunks"))
    write_warc(
        sort_chunks_by_record(spark.read.parquet(str(tmp_path / "chunks"))),
        str(tmp_path / "out"),
    )
    records_df = resolve_page_records(read_warc(spark, str(tmp_path / "out")))
    assert rows_of(records_df.select("page_id", "payload_digest", "intact")) == {
        (page_id, sha1((html or "").encode()).hexdigest(), True): 1
        for page_id, _, html in PAGES
    }


@pytest.mark.parametrize("cut", [3, 30, -8])
def test_truncated_archive_is_rejected(cut):
    with pytest.raises((ValueError, EOFError)):
        list(stream_chunks(io.BytesIO(record("resource", b"0123456789")[:cut]), 4))


def test_large_record_is_streamed_with_bounded_memory():
    payload = bytes(32 << 20)
    archive = io.BytesIO(gzip.compress(record("resource", payload), 1))
    tracemalloc.start()
    *_, last = (
        row[-2:] for row in stream_chunks(gzip.GzipFile(fileobj=archive), 64 << 10)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert last == (len(payload), sha1(payload).hexdigest()) and peak_bytes < 2 << 20
