from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from retailflow.llm import jobs
from retailflow.llm.chunking import ChunkedText, chunk_digest
from retailflow.llm.encoding import (
    decode_documents,
    encode_documents,
    encode_shared_chunks,
)
from retailflow.llm.tokenizer import Encoder, WordCache, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    library_ids,
    library_tokenizer,
    generate_text,
)

# Fragments where a naive chunk boundary would change the token IDs.
FRAGMENTS = [
    *" \n\t\xa0\x1c\x85\N{IDEOGRAPHIC SPACE}.'!7eΣİ語🙂\N{COMBINING ACUTE ACCENT}",
    *[
        "  ",
        "\r\n",
        " the",
        " a ",
        "ing ",
        "'s",
        "'ll ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ],
    *[" Éaß", " µª", " ÿ,", "?"],
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), min_size=60, max_size=200).map(
    "".join
)


@cache
def encoder_of(name: str) -> Encoder:
    return Encoder(vocabulary_path(name))


def encode_in_chunks(encoder: Encoder, text: str, mean_chars: int) -> tuple[int, ...]:
    chunked = ChunkedText(text, mean_chars)
    assert "".join(chunked.chunks()) == text
    encoded_chunks = map(encoder.encode, chunked.chunks())
    packed_ids = chunked.join(encoded_chunks, encoder.encode, encoder.dtype.itemsize)
    return tuple(np.frombuffer(packed_ids, encoder.dtype).tolist())


@pytest.mark.parametrize("name", [jobs.BYTE_BPE, jobs.WORD_BPE])
@settings(deadline=None, max_examples=200)
@given(text=tricky_texts | st.text(), mean_chars=st.integers(1, 9))
def test_cached_and_chunked_encoding_match_reference_tokenizer(name, text, mean_chars):
    encoder = encoder_of(name)
    expected = library_ids(name, text)
    assert (
        tuple(np.frombuffer(encoder.encode(text), encoder.dtype).tolist()) == expected
    )
    assert encode_in_chunks(encoder, text, mean_chars) == expected
    assert encoder.decode(list(expected)) == library_tokenizer(name).decode(
        expected, False
    )


@pytest.mark.parametrize("ids", [[], [60_000], [0], [60_000, 5, 49_407, 49_408, 320]])
def test_decode_skips_unknown_ids_like_reference_tokenizer(ids):
    expected = library_tokenizer(jobs.WORD_BPE).decode(ids, skip_special_tokens=False)
    assert encoder_of(jobs.WORD_BPE).decode(ids) == expected


def test_chunk_boundary_repair_is_exact_without_word_pretokenization(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    text = "\n".join(generate_text(seed, 3) for seed in range(200))
    expected = tuple(tokenizer.encode(text).ids)
    tokenizer.enable_truncation(5)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert (
        encode_in_chunks(Encoder(str(tmp_path / "tokenizer.json")), text, 20)
        == expected
    )


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text(1, 3000)
    original, shifted = (
        set(ChunkedText(prefix + passage, 256).chunks())
        for prefix in ("", generate_text(2, 77))
    )
    assert len(original) > 40 and len(original - shifted) <= 3


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(WordCache, "ENTRIES", 10)
    word_cache = WordCache(len)
    assert [word_cache["x" * size] for size in range(100)] == list(range(100))
    assert len(word_cache) <= 10 and max(map(len, word_cache)) <= WordCache.LONGEST_WORD


def test_encodes_only_shared_chunks_for_each_document(spark):
    texts = [
        generate_text(1, 400),
        generate_text(1, 400),
        f"{generate_text(2, 90)} {generate_text(1, 400)}",
        generate_text(3, 400),
    ]
    chunks_by_doc = [set(ChunkedText(text, 100).chunks()) for text in texts]
    doc_freq = Counter(chunk for chunks in chunks_by_doc for chunk in chunks)
    encoder = encoder_of(jobs.WORD_BPE)
    docs_df = make_docs_df(spark, list(enumerate(texts))).withColumn(
        "holder", F.col("doc_id")
    )
    actual = encode_shared_chunks(
        docs_df, spark.sparkContext.broadcast(encoder), 100
    ).collect()
    assert {doc_id: dict(encoded_chunks) for doc_id, encoded_chunks in actual} == {
        doc_id: {
            chunk_digest(chunk): encoder.encode(chunk)
            for chunk in chunks
            if doc_freq[chunk] > 1
        }
        for doc_id, chunks in enumerate(chunks_by_doc[:3])
    }


def test_sample_document_digests_match_reference_tokenizer(
    spark, small_dir, small_texts
):
    def make_expected_row(doc_id, text):
        ids = library_ids(jobs.WORD_BPE, text)
        hash_inputs = " ".join(map(str, ids)), library_tokenizer(jobs.WORD_BPE).decode(
            ids, False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    actual = jobs.encoded_documents(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        make_expected_row(*row) for row in small_texts.items()
    )


def test_edge_case_rows_match_unchunked_encoding_and_round_trip(spark, odd_docs):
    path = vocabulary_path(jobs.BYTE_BPE)
    encoded_rows = encode_documents(odd_docs, path, mean_chunk_chars=64).collect()
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in encoded_rows) == Counter(
        (doc_id, library_ids(jobs.BYTE_BPE, text)) for doc_id, text in EDGE_CASE_ROWS
    )
    invalid_rows = [(0, None), (0, [None, -1, 10**9])]
    ids_df = spark.createDataFrame(
        [*map(tuple, encoded_rows), *invalid_rows], "doc_id bigint, ids array<int>"
    )
    assert Counter(map(tuple, decode_documents(ids_df, path).collect())) == Counter(
        (doc_id, text or "") for doc_id, text in [*EDGE_CASE_ROWS, (0, ""), (0, "")]
    )
