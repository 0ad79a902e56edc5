"""Test that processing text in chunks (slabs) preserves results and keeps memory near text size."""

import tracemalloc
from functools import cache
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm import jobs, slabs
from retailflow.llm.license_texts import LicenseTemplate
from retailflow.llm.licenses import LicenseScanner
from retailflow.llm.simhash import simhash
from retailflow.llm.token_counts import WordPieceCounter
from retailflow.llm.tokenizer import Encoder, vocabulary_path
from tests.llm.corpus import generate_text

# Synthetic license notice.
NOTICE = "Anyone may copy this text, and change it too."
FRAGMENTS = [
    *" \n\t\xa0\x1c.'_aΣ語",
    "  ",
    "\r\n",
    " the",
    "'s",
    "<|endoftext|>",
    f" {NOTICE} ",
]
READERS = ["fingerprint", "piece_count", "licenses", jobs.BYTE_BPE, jobs.WORD_BPE]


@cache
def reader(name: str):
    if name == "fingerprint":
        return lambda text: simhash(text.encode(), 3)
    if name == "piece_count":
        return WordPieceCounter(["a", "the", "##a", "."]).count_text
    if name == "licenses":
        return LicenseScanner([LicenseTemplate("Own", "notice", NOTICE)]).matches
    return Encoder(vocabulary_path(name)).encode


@pytest.mark.parametrize("name", READERS)
@settings(deadline=None, max_examples=150)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS)).map("".join), length=st.integers(1, 12)
)
def test_result_is_independent_of_slab_length(name, text, length):
    expected = reader(name)(text)
    with patch.object(slabs, "SLAB_LENGTH", length):
        assert reader(name)(text) == expected


@pytest.mark.parametrize("name", READERS)
def test_peak_memory_is_bounded_for_long_text(name):
    passage = f"{generate_text(1, 500)}\n"
    text = passage * 600 + NOTICE
    process_text = reader(name)
    process_text(passage)
    tracemalloc.start()
    result = process_text(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result and peak_bytes < 7 * len(text)
