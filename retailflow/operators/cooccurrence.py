"""Exact item co-occurrence counts for baskets of any size.

Narrow baskets are exploded into item pairs at a bounded cost per row. Wide baskets are never
exploded and are handled by ``WideBaskets`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import symmetrize_pairs, lookup_join
from retailflow.operators.ordered import top_n_per_group
from retailflow.operators.wide_baskets import WideBaskets
from retailflow.session import get_parallelism
from retailflow.workspace import materialize

MAX_NARROW_WIDTH = 256


class Baskets:
    """Co-occurrence queries over distinct (``basket``, ``item``) rows, scanned multiple times."""

    def __init__(
        self, basket_items: DataFrame, max_narrow_width: int = MAX_NARROW_WIDTH
    ):
        widths = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
        wide_baskets = widths.filter(F.col("width") > max_narrow_width)
        self._narrow = basket_items
        self._wide = None
        if not wide_baskets.isEmpty():
            wide_baskets = materialize(wide_baskets)
            self._narrow = lookup_join(
                basket_items, wide_baskets, "basket", "left_anti"
            )
            self._wide_members = materialize(
                lookup_join(basket_items, wide_baskets, "basket")
            )
            self._wide = WideBaskets(self._wide_members)

    def frequent_pairs(self, min_shared: int) -> DataFrame:
        """Return pairs (``item`` < ``other``) with a ``shared`` basket count >= ``min_shared``."""
        pairs = self._pairs_met_in_narrow(min_shared)
        if not self._wide:
            return pairs
        return _max_shared_counts(pairs, self._wide.frequent_pairs(min_shared))

    def top_partners(self, n: int, min_shared: int) -> DataFrame:
        """Return the top ``n`` co-occurring items per ``item`` (``other``, ``shared``, ``rank_no``).

        Pairs must share at least ``min_shared`` baskets. Ties are broken by ascending id.
        """

        def select_top_n(pairs: DataFrame) -> DataFrame:
            return top_n_per_group(pairs, ["item"], [F.desc("shared"), "other"], n)

        top = select_top_n(
            symmetrize_pairs(self._pairs_met_in_narrow(min_shared), "item", "other")
        )
        if not self._wide:
            return top
        return select_top_n(
            _max_shared_counts(
                top.drop("rank_no"), self._wide.best_pairs(n, min_shared)
            )
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``neighbours``) of each ``item`` that has any."""
        pairs = self._narrow_pairs().select("item", "other").distinct()
        if self._wide:
            pairs = self._wide.add_overlap(pairs).filter("wide_shared = 0")
        endpoints = F.explode(F.array("item", "other")).alias("item")
        counts = pairs.select(endpoints, F.lit(1).alias("neighbours"))
        if self._wide:
            counts = counts.unionByName(self._wide.neighbour_counts())
        return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))

    def holding(self, pairs: DataFrame) -> DataFrame:
        """Join each (``rare``, ``common``) pair to every ``basket`` that contains both items."""
        join_keys = {
            "item": F.least("rare", "common"),
            "other": F.greatest("rare", "common"),
        }
        matches = lookup_join(
            self._narrow_pairs(), pairs.withColumns(join_keys), list(join_keys)
        )
        matches = matches.select("basket", "rare", "common")
        if not self._wide:
            return matches
        wide_items = self._wide_members.select("basket", "item")
        candidates = lookup_join(wide_items.toDF("basket", "rare"), pairs, "rare")
        wide_matches = candidates.join(
            wide_items.toDF("basket", "common"), ["basket", "common"], "left_semi"
        )
        return matches.unionByName(wide_matches.select(matches.columns))

    def _narrow_pairs(self) -> DataFrame:
        later_items = F.slice("items", F.col("place") + 2, F.size("items"))
        # Use a fixed partition count because the baskets are far smaller than the exploded pairs.
        return (
            self._narrow.repartition(
                get_parallelism(self._narrow.sparkSession), "basket"
            )
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select("basket", "items", F.posexplode("items").alias("place", "item"))
            .select("basket", "item", F.explode(later_items).alias("other"))
        )

    def _pairs_met_in_narrow(self, min_shared: int) -> DataFrame:
        """Return the frequent pairs that occur in a narrow basket, counted over all baskets."""
        pairs = (
            self._narrow_pairs()
            .groupBy("item", "other")
            .agg(F.count("*").alias("shared"))
        )
        if self._wide:
            pairs = self._wide.add_overlap(pairs)
            pairs = pairs.selectExpr("item", "other", "shared + wide_shared AS shared")
        return pairs.filter(F.col("shared") >= min_shared)


def _max_shared_counts(total_counts: DataFrame, wide_counts: DataFrame) -> DataFrame:
    pairs = total_counts.unionByName(wide_counts)
    return pairs.groupBy("item", "other").agg(F.max("shared").alias("shared"))
