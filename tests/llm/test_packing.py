from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from retailflow.llm import jobs, tasks
from retailflow.llm.packing import BestFitPacker, pack_documents, build_padded_sequences
from retailflow.llm.tokenizer import vocabulary_path
from tests.comparison import rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    compute_crc32,
    make_docs_df,
    library_ids,
    unpack_token_ids,
)


def group_by_sequence(segments, window) -> dict[int, list]:
    """Group segments by sequence in offset order; assert they are contiguous and fit the window."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        assert segment.offset + segment.length <= window
        sequences[segment.sequence_id].append(segment)
    return sequences


def expected_pieces(rows, window):
    for doc_id, text in rows:
        ids = (*library_ids(jobs.BYTE_BPE, text), 0)
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window]


@given(st.integers(1, 40), st.lists(st.integers(1, 40)))
def test_packer_selects_best_fit_bin(window, lengths):
    packer, free_space = BestFitPacker(window), []
    for length in (min(raw_length, window) for raw_length in lengths):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(best_fit := window)
        bin_index, offset = packer.place(length)
        assert free_space[bin_index] == best_fit == window - offset
        free_space[bin_index] -= length


def test_packs_each_token_once_and_matches_best_fit_decreasing(
    spark, small_dir, small_texts
):
    segments = jobs.pack_document_segments(spark, small_dir).collect()
    expected = list(expected_pieces(small_texts.items(), 1024))
    assert Counter(
        (s.doc_id, s.start, s.doc_tokens, s.length, s.ids_crc32) for s in segments
    ) == (
        Counter(
            (*metadata, len(ids), compute_crc32(ids)) for *metadata, ids in expected
        )
    )
    free_space = []
    for length in sorted((len(ids) for *_, ids in expected), reverse=True):
        if best_fit := min(
            (space for space in free_space if space >= length), default=0
        ):
            free_space.remove(best_fit)
        free_space.append((best_fit or 1024) - length)
    assert len(group_by_sequence(segments, 1024)) == len(free_space)
    assert sum(free_space) < 0.05 * 1024 * len(free_space)


def test_packs_edge_case_rows_across_pools_regardless_of_partitioning(spark, odd_docs):
    def pack(docs_df):
        return pack_documents(
            docs_df, vocabulary_path(jobs.BYTE_BPE), window=100, docs_per_pool=8
        )

    packed_df = pack(odd_docs)
    segments = packed_df.collect()
    actual = Counter(
        (s.doc_id, s.start, s.doc_tokens, unpack_token_ids(s.ids)) for s in segments
    )
    assert actual == Counter(expected_pieces(EDGE_CASE_ROWS, 100))
    assert rows_of(pack(make_docs_df(spark, EDGE_CASE_ROWS[::-1], 1))) == Counter(
        map(tuple, segments)
    )

    sequences = group_by_sequence(segments, 100)
    padded_rows = build_padded_sequences(packed_df, 100, pad_id=70_000).collect()
    assert len(padded_rows) == len(sequences)
    for sequence_id, ids, lengths in padded_rows:
        unpadded_ids = unpack_token_ids(
            b"".join(segment.ids for segment in sequences[sequence_id])
        )
        assert unpack_token_ids(ids) == unpadded_ids + (70_000,) * (
            100 - len(unpadded_ids)
        )
        assert lengths == [segment.length for segment in sequences[sequence_id]]


def test_pools_in_same_partition_are_packed_independently(spark, odd_docs, monkeypatch):
    def pack():
        return pack_documents(
            odd_docs, vocabulary_path(jobs.BYTE_BPE), window=100, docs_per_pool=4
        )

    baseline_df = pack()
    monkeypatch.setattr(tasks, "MAX_TASKS", 2)
    capped_df = pack()
    assert (baseline_df.rdd.getNumPartitions(), capped_df.rdd.getNumPartitions()) == (
        6,
        2,
    )
    assert rows_of(capped_df) == rows_of(baseline_df)
