import string
from collections import Counter, defaultdict

import pytest

from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.llm import corpus, jobs
from retailflow.llm.line_dedup import (
    LineDedupRule,
    deduplicate_lines,
    drop_repeated_lines,
    find_candidate_duplicate_lines,
)
from tests.comparison import assert_matches_sql, rows_of
from tests.llm.corpus import FOOTER, EDGE_CASE_ROWS, make_docs_df, generate_text

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Boundary cases: 39 vs. 40 code points, four vs. five documents, and non-ASCII case variants.
BOUNDARY_ROWS = [
    (
        20 + n,
        "\n".join(["é" * 39, "é" * 40, *["b" * 40] * 2 * (n < 4), "Éé"[n % 2] * 50]),
    )
    for n in range(5)
]


def reference_deduplicate(rows, select_canonical_id) -> list[tuple]:
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: select_canonical_id(doc_ids - {None})
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(doc_ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_sample_documents_match_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    result_df = jobs.deduplicated_lines(spark, data_dir)
    assert_matches_sql(result_df, get_equivalent_sql("deduplicated_lines"), data_dir)


def test_edge_case_and_boundary_rows_match_reference(spark):
    rows = EDGE_CASE_ROWS + BOUNDARY_ROWS
    expected = reference_deduplicate(rows, min)
    assert (7, 1, 1, "") in expected
    assert rows_of(
        deduplicate_lines(make_docs_df(spark, rows), LineDedupRule())
    ) == Counter(expected)


def test_saturated_filters_preserve_results_and_other_columns(
    spark, odd_docs, monkeypatch
):
    monkeypatch.setattr(corpus, "BITMAP_WORDS", 1)
    deduped_df = drop_repeated_lines(
        odd_docs, LineDedupRule(descending=True, max_filter_bytes=8)
    )
    assert deduped_df.dtypes == odd_docs.dtypes
    row_pairs = zip(EDGE_CASE_ROWS, reference_deduplicate(EDGE_CASE_ROWS, max))
    expected = [
        (doc_id, deduped if n_dropped else text)
        for (doc_id, text), (*_, n_dropped, deduped) in row_pairs
    ]
    assert rows_of(
        deduped_df.select("doc_id", "text", "n_chars", "dropped")
    ) == Counter(
        (doc_id, text, None if text is None else len(text), "clash")
        for doc_id, text in expected
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    def make_text(doc_id):
        unique_lines = (f"{doc_id} {line_no} {FOOTER}" for line_no in range(30))
        return "\n".join([*unique_lines, generate_text(doc_id // 2, 20), FOOTER])

    docs_df = make_docs_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)], partitions=5
    )
    candidate_counts = Counter(
        row.key
        for row in find_candidate_duplicate_lines(docs_df, LineDedupRule()).collect()
    )
    assert sorted(count for count in candidate_counts.values() if count > 1) == [
        2
    ] * 300 + [600]
    assert sum(count == 1 for count in candidate_counts.values()) < 0.01 * 30 * 600


def test_rejects_min_docs_below_two():
    with pytest.raises(ValueError, match="min_docs"):
        LineDedupRule(min_docs=1)
