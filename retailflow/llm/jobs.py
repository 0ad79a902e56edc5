"""Jobs that run the corpus operators with production parameters on a folder of Parquet tables.

Jobs return digests in place of text and token IDs, so their results stay small enough to compare
between runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import quality
from retailflow.llm.encoding import encode_documents
from retailflow.llm.license_texts import get_builtin_templates
from retailflow.llm.licenses import LicenseScanner, scan_licenses
from retailflow.llm.line_dedup import LineDedupRule, deduplicate_lines
from retailflow.llm.neighbours import HammingIndex
from retailflow.llm.packing import pack_documents
from retailflow.llm.page_archive import build_page_chunks, resolve_page_records
from retailflow.llm.simhash import find_near_duplicate_groups
from retailflow.llm.token_counts import count_tokens, read_word_pieces
from retailflow.llm.token_files import read_token_files, write_token_files
from retailflow.llm.tokenizer import vocabulary_path
from retailflow.llm.warc import read_warc, write_warc
from retailflow.workspace import new_temp_path, write_table

# Vocabulary file names, relative to TOKENIZER_DIR.
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
WORD_PIECES = "piece_bpe_32k.model"

LINE_RULE = LineDedupRule(min_chars=40, min_docs=5, descending=True)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose ID is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return HammingIndex.build(vectors, k=5).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def pack_document_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position."""
    docs = read_table(spark, data_dir)
    segments = pack_documents(docs, vocabulary_path(BYTE_BPE), window=1024, end_id=0)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token IDs and decoded text."""
    docs = read_table(spark, data_dir)
    return encode_documents(docs, vocabulary_path(WORD_BPE), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token IDs to seekable files, then read them back and summarize each document."""
    folder = folder or new_temp_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir), folder, vocabulary_path(BYTE_BPE), end_id=2
    )
    tokens = read_token_files(spark, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group, linking pairs within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and return per-document stats."""
    deduped = deduplicate_lines(read_table(spark, data_dir), LINE_RULE)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and failure bitmask, then apply the standard policy."""
    rule_results = quality.evaluate_quality_rules(read_table(spark, data_dir))
    stored = write_table(rule_results, folder or new_temp_path(spark, "ledger"))
    return quality.apply_policy(
        stored.withColumn("base_failed", ~quality.BASE_POLICY.keeps())
    )


def run_quality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and words whose outcome depends on a single rule of the standard policy."""
    return quality.compute_rule_ablation(quality_verdicts(spark, data_dir))


def find_license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-known license texts, notices and statements in documents, with their offsets."""
    return scan_licenses(
        read_table(spark, data_dir), LicenseScanner(get_builtin_templates())
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the records."""
    folder = folder or new_temp_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    write_warc(
        build_page_chunks(pages, datetime.now(timezone.utc), min_revisit_bytes=1000),
        folder,
    )
    return resolve_page_records(read_warc(spark, folder))


def count_word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy word-piece matching."""
    vocabulary = read_word_pieces(vocabulary_path(WORD_PIECES))
    return count_tokens(read_table(spark, data_dir), vocabulary)
