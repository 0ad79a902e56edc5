"""Fuzzy matching of strings within a Levenshtein distance of one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_pairs_within_one_edit(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the pairs ``text_col`` < ``other`` at edit distance one in each group of ``keys``.

    Strings in ``df`` must be unique within a group. Two strings are one insertion, deletion or
    substitution apart only if deleting at most one code point from each makes them equal. Joining
    on these deletion variants costs work proportional to string length and avoids an all-pairs
    comparison within each group.
    """
    position = F.col("place")
    variant = F.concat(
        F.substring(text_col, 1, position), F.substr(F.col(text_col), position + 2)
    )
    # The last position is past the end of the string, so it yields the original string.
    variants = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    ).select(*keys, F.xxhash64(variant).alias("form"), text_col)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        variants.join(
            variants.withColumnRenamed(text_col, "other").hint("merge"), [*keys, "form"]
        )
        .filter(
            (F.col(text_col) < F.col("other")) & (F.levenshtein(text_col, "other") == 1)
        )
        .select(*keys, text_col, "other")
        .distinct()
    )
