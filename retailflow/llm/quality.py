"""Document quality rules. Metrics are computed once, and policies only read the failure bitmask.

Uses only built-in Spark expressions, so text is never shuffled or sent to Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.corpus import doc_id, doc_text, row_as_struct
from retailflow.llm.measures import compute_text_metrics

# Failure condition for each rule, over the fields of ``compute_text_metrics``. A rule's position
# determines its bit in persisted results, so new rules must be appended.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "insults": "n_insults >= 2",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. To change them, add a policy with a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "shouting",
        "few_letters",
        "odd_word_length",
        "repeated_lines",
    ),
)
NO_INSULTS_POLICY = QualityPolicy(3, (*STANDARD_POLICY.rules, "insults"))


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, text metrics and ``failures`` bitmask (one bit per rule).

    Null or empty text has zero counts and fails only ``few_words``. Persist the results so that
    later policies and ablations do not need to rescan the text.
    """
    return _evaluate_rules(docs, doc_id())


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag indicating whether the row passes the policy."""
    return rule_results.withColumns(
        {"policy_version": F.lit(policy.version), "kept": policy.keeps()}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns."""
    return _evaluate_rules(docs, row_as_struct()).filter(policy.keeps()).select("doc.*")


def compute_rule_ablation(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each rule's impact on the corpus from counts grouped by failure bitmask.

    Returns per ``rule``: whether it is ``enforced``, its ``failed_docs``, and the ``decided_docs``
    and ``decided_words`` whose pass/fail result would change if only that rule were toggled.
    """
    bitmask_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_to_bit = F.create_map(
        *(F.lit(value) for entry in RULE_BITS.items() for value in entry)
    )
    fails_rule = "(failures & bit) <> 0"
    changes_result = f"(failures & ({policy.mask} | bit)) = bit"
    return (
        bitmask_counts.select("*", F.explode(rule_to_bit).alias("rule", "bit"))
        .groupBy("rule", F.expr(f"(bit & {policy.mask}) <> 0").alias("enforced"))
        .agg(
            F.expr(f"sum(if({fails_rule}, docs, 0))").alias("failed_docs"),
            F.expr(f"sum(if({changes_result}, docs, 0))").alias("decided_docs"),
            F.expr(f"sum(if({changes_result}, words, 0))").alias("decided_words"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    metrics = docs.select(
        passthrough_col, F.inline(F.array(compute_text_metrics(doc_text())))
    )
    bits = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failures", sum(bits, F.lit(0).cast("bigint")))
