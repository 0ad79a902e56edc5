"""Exact set similarity join that avoids an all-pairs comparison.

Sets are given as ``members``: distinct rows of ``set_id`` and ``element``. The method is prefix
filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If two sets must share ``n`` elements, each can
skip its ``n - 1`` most frequent ones and the two still match on a rarer element. This excludes the
hot join keys that would otherwise pair almost every set with every other.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_join, tiled_join
from retailflow.operators.ordered import with_window_measures, row_number
from retailflow.workspace import materialize

# Elements that occur in more sets than this are excluded from prefixes where possible.
COMMON_ELEMENT_THRESHOLD = 256


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum set size, intersection size and Jaccard similarity for a pair of sets to match."""

    min_size: int = 1
    min_shared: int = 1
    jaccard: Fraction = Fraction(0)

    def needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap required for two sets of the given sizes."""
        jaccard_overlap = _ceil_fraction(
            size + other_size, self.jaccard / (1 + self.jaccard)
        )
        return F.greatest(F.lit(self.min_shared), jaccard_overlap)

    def smallest_partner(self, size: Column) -> Column:
        return F.greatest(F.lit(self.min_size), _ceil_fraction(size, self.jaccard))


def find_overlapping_sets(members: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Return one row for each pair of different sets that meets the threshold.

    The columns are the ids ``small`` and ``large``, ``small_size``, ``large_size`` and ``shared``.
    ``members`` is read several times.
    """
    prefixes = _build_prefixes(members, threshold)

    def build_join_side(side: str) -> DataFrame:
        side_prefixes = prefixes.filter(F.col("remaining") >= F.col(f"{side}_skips"))
        aliases = {
            "set_id": side,
            "size": f"{side}_size",
            "remaining": f"{side}_remaining",
        }
        return side_prefixes.select(
            "element", f"{side}_skips", *aliases
        ).withColumnsRenamed(aliases)

    pair_cols = ["small", "large", "small_size", "large_size"]
    min_overlap = threshold.needed(F.col("small_size"), F.col("large_size"))
    max_suffix_overlap = F.greatest("small_skips", "large_skips", min_overlap - 2)
    candidates = (
        tiled_join(build_join_side("large"), build_join_side("small"), ["element"])
        .filter("small_size < large_size OR small_size = large_size AND small < large")
        .filter(F.col("small_size") >= min_overlap)
        .filter(F.least("small_remaining", "large_remaining") >= min_overlap - 2)
        .groupBy(pair_cols)
        .agg((F.count("*") + F.max(max_suffix_overlap)).alias("most_shared"))
        .filter(F.col("most_shared") >= min_overlap)
    )
    return count_shared(candidates.select(pair_cols), members).filter(
        F.col("shared") >= min_overlap
    )


def count_shared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size ``shared`` to distinct (``small``, ``large``) pairs of sets.

    Disjoint pairs are dropped. The cost per pair is proportional to the size of ``small``.
    """
    probes = lookup_join(members.withColumnRenamed("set_id", "small"), pairs, "small")
    large_members = members.withColumnRenamed("set_id", "large")
    matches = probes.join(large_members, ["large", "element"], "left_semi")
    return matches.groupBy(pairs.columns).agg(F.count("*").alias("shared"))


def _build_prefixes(members: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Return each set's rarest elements, with the count ``remaining`` after each by frequency."""
    size = F.col("size")
    frequency = F.col("frequency")
    frequencies = members.groupBy("element").agg(F.count("*").alias("frequency"))
    with_freq = lookup_join(members, frequencies, "element")
    sizes = with_freq.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.count_if(frequency > COMMON_ELEMENT_THRESHOLD).alias("common"),
    )
    eligible = materialize(
        lookup_join(with_freq, sizes.filter(size >= threshold.min_size), "set_id")
    )

    def get_suffix_length(other_size: Column) -> Column:
        # Skipping one element fewer than allowed makes a true pair match on two prefix elements,
        # which prunes most false positives before verification.
        max_skips = threshold.needed(size, other_size) - 1
        return F.greatest(max_skips - 1, F.least(max_skips, F.col("common")))

    ranked = with_window_measures(
        eligible, ["set_id"], [frequency, "element"], rank=row_number()
    )
    return materialize(
        ranked.filter(frequency > 1)
        .select(
            "set_id",
            "element",
            size,
            (size - F.col("rank")).alias("remaining"),
            get_suffix_length(size).alias("small_skips"),
            get_suffix_length(threshold.smallest_partner(size)).alias("large_skips"),
        )
        .filter("remaining >= large_skips")
    )


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Return ``ceil(count * ratio)``, multiplying before dividing to keep integer results exact."""
    return F.ceil(count * ratio.numerator / ratio.denominator)
