from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from retailflow.llm import jobs
from retailflow.llm.token_counts import WordPieceCounter, count_tokens, read_word_pieces
from retailflow.llm.tokenizer import vocabulary_path
from tests.comparison import rows_of
from tests.llm.corpus import make_docs_df

two_letter_alphabet_pieces = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=4)
)


def greedy_count(word: str, pieces: set[str]) -> int | None:
    count = 0
    while word:
        prefix = "##" if count else ""
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in pieces
        ]
        if not match_ends:
            return None
        word, count = word[match_ends[-1] :], count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    st.sets(two_letter_alphabet_pieces, min_size=6),
    st.lists(st.text("ab", max_size=12)),
)
def test_automaton_counts_equal_greedy_longest_match(pieces, words):
    counter = WordPieceCounter(pieces)
    assert list(map(counter.count_word, words)) == [
        greedy_count(word, pieces) for word in words
    ]


def test_sample_document_counts_match_hugging_face_wordpiece(
    spark, small_dir, small_texts
):
    pieces = ["[UNK]", *read_word_pieces(vocabulary_path(jobs.WORD_PIECES))]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**9))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    expected = Counter()
    for doc_id, text in small_texts.items():
        encoding = tokenizer.encode(text)
        expected[
            doc_id,
            len(set(encoding.word_ids)),
            len(encoding.ids),
            encoding.ids.count(0),
        ] += 1
    assert rows_of(jobs.count_word_pieces(spark, small_dir)) == expected


def test_counts_tokens_in_edge_case_rows_and_million_character_word(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "un\n##able\n##a\na\n!\n#\n" + "##" + "a" * 999 + "b\n"
    )
    cases = {
        (1, None): (0, 0, 0),
        (2, " \n"): (0, 0, 0),
        (None, "unable!\tunablex ##a"): (6, 7, 1),
        (3, "Unable 語"): (2, 2, 2),
        (4, "a" * 1_000_000): (1, 1_000_000, 0),
    }
    docs_df = make_docs_df(spark, [*cases, *cases])
    counts_df = count_tokens(docs_df, read_word_pieces(str(tmp_path / "vocab.txt")))
    assert rows_of(counts_df) == {
        (doc_id, *counts): 2 for (doc_id, _), counts in cases.items()
    }
