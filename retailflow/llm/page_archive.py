"""Convert web pages to and from WARC records, deduplicating identical payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.corpus import sparse_join, doc_text
from retailflow.llm.warc import CHUNK_BYTES, base32, summarize_records, warc_field
from retailflow.operators.joins import lookup_join
from retailflow.workspace import materialize

PAGE_ID_FIELD = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build chunks for ``write_warc``, one record per (``page_id``, ``url``, ``html``) row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response and the others become revisit records. Only these pages are shuffled.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort
    first. Rows tied for the largest id are all responses. Duplicate rows produce duplicate records.
    """
    payload = doc_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        _escape_uri(doc_text("url")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
    record_fields = sparse_join(hashed_pages, originals, "content").select(
        "page_id",
        "url",
        F.when(is_revisit, F.col("original")).alias("original"),
        F.sha1("payload").alias("sha1"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("body"),
    )
    records = record_fields.withColumn(
        "record_id", _record_id(F.struct("page_id", "url"))
    )
    last_chunk_no = F.floor(F.greatest(F.length("body") - 1, F.lit(0)) / chunk_bytes)
    chunk_start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    return (
        records.withColumn("warc_head", _build_warc_header(captured_at))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .select(
            "record_id",
            "chunk_no",
            "warc_head",
            "http_head",
            F.substring("body", chunk_start, chunk_bytes).alias("data"),
            (F.col("chunk_no") == last_chunk_no).alias("is_last"),
        )
    )


def resolve_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, resolving each revisit to its response.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (computed from the full payload on
    read), ``record_type``, ``refers_to`` (the page id of the referenced response) and ``intact``.
    If a revisit's response is missing from ``chunks``, all columns except its id and type are null.
    """
    records = materialize(
        summarize_records(chunks)
        .filter("record_type IN ('response', 'revisit')")
        .withColumn("page_id", warc_field(PAGE_ID_FIELD).try_cast("bigint"))
        .withColumn(
            "response_id", F.coalesce(warc_field("WARC-Refers-To"), "record_id")
        )
        .drop("warc_head", "url", "record_id")
    )
    responses = records.filter("record_type = 'response'")
    targets = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved = lookup_join(
        revisits, targets.dropDuplicates(["response_id"]), "response_id", "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def _build_warc_header(captured_at: datetime) -> Column:
    date = F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.isnotnull("original")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head") + F.length("body"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _record_id(page: Column) -> Column:
    """Derive a UUID from the page id, url and payload so a revisit can reference its response."""
    hex_digest = F.sha2(F.concat_ws(" ", page["page_id"], page["url"], "sha1"), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _escape_uri(url: Column) -> Column:
    """Percent-encode whitespace that would corrupt the WARC header."""
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
