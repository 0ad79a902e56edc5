"""Co-occurrence counts for baskets with too many items to enumerate all pairs.

Items that occur in exactly the same wide baskets are interchangeable, so they are grouped into
equivalence classes and processed per class. A few huge baskets produce only a few classes. Even at
class level, the widest baskets are never used to generate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import symmetrize_pairs, lookup_join, tiled_join
from retailflow.operators.ordered import top_n_per_group
from retailflow.operators.overlap import (
    OverlapThreshold,
    count_shared,
    find_overlapping_sets,
)
from retailflow.workspace import materialize


class WideBaskets:
    """Co-occurrence queries over distinct rows of ``basket``, ``item`` and basket ``width``."""

    def __init__(self, members: DataFrame):
        # Two independent hashes and the count identify an item's baskets without collecting them.
        hashes = {f"hash{seed}": F.xxhash64(F.lit(seed), "basket") for seed in (1, 2)}
        signature_cols = ["baskets", *hashes]
        signatures = members.groupBy("item").agg(
            F.count("*").alias("baskets"),
            *(F.bit_xor(hashes[name]).alias(name) for name in hashes),
        )
        # Use the smallest item id as the class id.
        classes = signatures.groupBy(signature_cols).agg(
            F.min("item").alias("class"), F.count("*").alias("twins")
        )
        self._items = materialize(
            lookup_join(signatures, classes, signature_cols).drop(*hashes)
        )
        self._classes = self._items.filter("item = class")
        self._members = materialize(members.join(self._classes, "item"))
        self._sets = self._members.selectExpr("class AS set_id", "basket AS element")

    def add_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add ``wide_shared``, the number of wide baskets with both ``item`` and ``other``."""
        classes = self._items.select("item", F.struct("baskets", "class"))
        with_classes = lookup_join(pairs, classes.toDF("item", "own"), "item", "left")
        with_classes = lookup_join(
            with_classes, classes.toDF("other", "theirs"), "other", "left"
        )
        both_matched = F.col("own").isNotNull() & F.col("theirs").isNotNull()
        with_classes = materialize(
            with_classes.select(
                *pairs.columns,
                F.when(both_matched, F.least("own", "theirs")["class"]).alias("small"),
                F.when(both_matched, F.greatest("own", "theirs")["class"]).alias(
                    "large"
                ),
            )
        )
        overlaps = count_shared(
            with_classes.select("small", "large").distinct(), self._sets
        )
        overlaps = overlaps.withColumnRenamed("shared", "wide_shared")
        with_overlap = lookup_join(with_classes, overlaps, ["small", "large"], "left")
        return with_overlap.select(*pairs.columns, "wide_shared").fillna(
            {"wide_shared": 0}
        )

    def frequent_pairs(self, min_shared: int) -> DataFrame:
        """Return pairs ``item`` < ``other`` with ``min_shared`` or more ``shared`` wide baskets."""
        partners = self._partners_of_classes(self._items, min_shared)
        return self._for_every_twin(partners).filter("item < other")

    def best_pairs(self, top_n: int, min_shared: int) -> DataFrame:
        """Return frequent pairs in both directions, limited to each item's ``top_n`` candidates.

        Items in a class tie and the lower id wins, so only the first few of each class can rank.
        One extra candidate is kept because self-pairs are filtered out afterwards.
        """
        candidates = top_n_per_group(self._items, ["class"], ["item"], top_n + 1)
        partners = self._partners_of_classes(candidates, min_shared)
        top_partners = top_n_per_group(
            partners, ["class"], [F.desc("shared"), "other"], top_n + 1
        )
        return self._for_every_twin(top_partners).filter("item <> other")

    def neighbour_counts(self) -> DataFrame:
        """Count the ``neighbours`` of each ``item``: other items that share a wide basket with it.

        Neighbours in the item's widest basket are counted from its width, without enumerating them.
        Items from its other baskets are then added if they are not also in the widest.
        """
        widest = self._members.groupBy("class").agg(
            F.max(F.struct("width", "basket"))["basket"].alias("widest"),
            (F.max("width") - 1).alias("neighbours"),
        )
        other_baskets = lookup_join(self._members, widest, "class").filter(
            "basket <> widest"
        )
        partners = self._members.selectExpr("basket", "class AS other", "twins")
        outside_widest = (
            tiled_join(
                other_baskets.select("class", "basket", "widest"), partners, ["basket"]
            )
            .drop("basket")
            .distinct()
            .join(
                partners.withColumnRenamed("basket", "widest"),
                ["other", "widest"],
                "left_anti",
            )
        )
        counts = widest.select("class", "neighbours").union(
            outside_widest.select("class", "twins")
        )
        counts = counts.groupBy("class").agg(F.sum("neighbours").alias("neighbours"))
        return lookup_join(self._items, counts, "class").select("item", "neighbours")

    def _partners_of_classes(self, items: DataFrame, min_shared: int) -> DataFrame:
        """Return ``class``, ``other`` (one of ``items``) and their count of shared wide baskets."""
        class_pairs = find_overlapping_sets(
            self._sets, OverlapThreshold(min_shared, min_shared)
        )
        class_pairs = symmetrize_pairs(
            class_pairs.select("small", "large", "shared"), "small", "large"
        )
        self_pairs = self._classes.select("item", "class", "baskets")
        overlaps = class_pairs.union(self_pairs).toDF("class", "related", "shared")
        overlaps = materialize(overlaps.filter(F.col("shared") >= min_shared))
        partner_items = items.selectExpr("item AS other", "class AS related")
        return tiled_join(partner_items, overlaps, ["related"])

    def _for_every_twin(self, partners: DataFrame) -> DataFrame:
        pairs = tiled_join(self._items.select("item", "class"), partners, ["class"])
        return pairs.select("item", "other", "shared")
