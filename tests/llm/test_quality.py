import random
import re
from collections import Counter

from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.llm import jobs, quality
from retailflow.llm.quality import (
    BASE_POLICY,
    RULE_BITS,
    NO_INSULTS_POLICY,
    RULES,
    STANDARD_POLICY,
    QualityPolicy,
)
from tests.comparison import assert_matches_sql, get_final_plan, rows_of
from tests.llm.corpus import make_docs_df, generate_text

CLEAN_TEXT = generate_text(1, 100)
# Synthetic low-quality texts, each failing one rule.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(2, 19),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text(3, 30)} between {generate_text(3, 30)}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "odd_word_length": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(30)
    ),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 5,
    "insults": f"You IDIOT, {CLEAN_TEXT} stupid.",
}


def test_sample_and_edge_case_documents_match_sql(spark, small_dir, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in small_dir, str(tmp_path):
        result_df = jobs.quality_verdicts(spark, data_dir)
        assert_matches_sql(result_df, get_equivalent_sql("quality_verdicts"), data_dir)


def test_repeated_word_counts_match_brute_force(spark):
    def count_repeated_words(words):
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        starts = [i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
        return len({start + offset for start in starts for offset in range(8)})

    rng = random.Random(1)
    word_lists = [
        rng.choices(["a", "A", "ab"], [9, 2, 1], k=size % 50) for size in range(400)
    ]
    docs_df = make_docs_df(spark, list(enumerate(map(" ".join, word_lists))))
    actual = dict(
        quality.evaluate_quality_rules(docs_df)
        .select("doc_id", "n_repeat_words")
        .collect()
    )
    assert actual == dict(enumerate(map(count_repeated_words, word_lists)))


def test_very_long_text_is_evaluated_without_truncation(spark):
    passage = generate_text(1, 100_000)
    [row] = quality.evaluate_quality_rules(
        make_docs_df(spark, [(1, f"{passage}\nmiddle\n{passage}")])
    ).collect()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (200_001, 200_000, 1)


def test_each_rule_sets_its_own_bit_and_policies_read_only_the_bitmask(spark):
    docs_df = make_docs_df(
        spark,
        [
            (0, CLEAN_TEXT),
            *((RULE_BITS[name], LOW_QUALITY_TEXTS[name]) for name in RULES),
        ],
    )
    rule_results = (
        quality.evaluate_quality_rules(docs_df).select("doc_id", "failures").collect()
    )
    assert all(doc_id == failures for doc_id, failures in rule_results)
    bitmask_df = spark.createDataFrame(rule_results).coalesce(1)
    for policy, expected_count in (
        (BASE_POLICY, 7),
        (STANDARD_POLICY, 2),
        (NO_INSULTS_POLICY, 1),
    ):
        accepted_df = (
            quality.apply_policy(bitmask_df, policy)
            .filter("kept")
            .select("policy_version")
        )
        assert rows_of(accepted_df) == {(policy.version,): expected_count}


def test_ablation_matches_toggling_each_rule(spark, small_dir):
    verdicts = jobs.quality_verdicts(spark, small_dir).collect()
    expected = Counter()
    for name, bit in RULE_BITS.items():
        toggled_policy = QualityPolicy(0, tuple(set(STANDARD_POLICY.rules) ^ {name}))
        affected_word_counts = [
            row.n_words
            for row in verdicts
            if row.kept != (not row.failures & toggled_policy.mask)
        ]
        failure_count = sum(bool(row.failures & bit) for row in verdicts)
        expected[
            name,
            name in STANDARD_POLICY.rules,
            failure_count,
            len(affected_word_counts),
            sum(affected_word_counts),
        ] = 1
    assert rows_of(jobs.run_quality_ablation(spark, small_dir)) == expected


def test_filter_evaluates_rules_once_without_python_udf_or_shuffle(
    spark, small_dir, odd_docs
):
    plan = get_final_plan(quality.filter_by_policy(jobs.read_table(spark, small_dir)))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("moron") == 1
    filtered_df = quality.filter_by_policy(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert rows_of(filtered_df.filter("doc_id BETWEEN 1 AND 7").select("doc_id")) == {
        (6,): 3
    }


def test_verdicts_agree_with_labels(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir("sf0.01"), "labels")
    rows = (
        jobs.quality_verdicts(spark, sample_dir("sf0.01"))
        .join(labels_df, "doc_id")
        .collect()
    )
    high_quality_kept = [
        row.kept for row in rows if row.quality == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if row.quality == 0]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)
