"""Level-wise frequent itemset mining, starting from the frequent pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.cooccurrence import MAX_NARROW_WIDTH, Baskets
from retailflow.operators.joins import lookup_join, union_all
from retailflow.workspace import materialize


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    max_narrow_width: int = MAX_NARROW_WIDTH,
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    ``basket_items`` has distinct (``basket``, ``item``) rows. The result has ``items`` in ascending
    order and the exact support count in ``baskets``. MLlib's FP-growth cannot limit itemset size,
    so a few similar wide baskets would make its output grow exponentially.

    Itemsets are built in ascending order of item frequency. A candidate is generated for a basket
    only if its prefix (all but the last item) and suffix (all but the first) are both frequent and
    in that basket. The most frequent items therefore come last, where they cannot act as join keys
    that pair up all their co-occurring items.
    """
    baskets = Baskets(basket_items, max_narrow_width)
    pairs = materialize(
        _orient_pairs_by_frequency(baskets.frequent_pairs(min_baskets), basket_items)
    )
    levels = [pairs.toDF("item1", "item2", "baskets")]
    occurrences = baskets.holding(pairs).toDF("basket", "item1", "item2")
    for size in range(3, max_size + 1):
        item_cols = [f"item{position}" for position in range(1, size + 1)]
        prefixes = materialize(occurrences.select("basket", *item_cols[:-1]))
        candidates = prefixes.join(
            prefixes.toDF("basket", *item_cols[1:]), ["basket", *item_cols[1:-1]]
        )
        support_counts = candidates.groupBy(item_cols).agg(
            F.count("*").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_baskets))
        )
        occurrences = lookup_join(candidates, levels[-1], item_cols, "left_semi")
    return union_all(
        level.select(
            F.sort_array(F.array(level.columns[:-1])).alias("items"), "baskets"
        )
        for level in levels
    )


def _orient_pairs_by_frequency(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    frequencies = basket_items.groupBy("item").agg(
        F.struct(F.count("*").alias("baskets"), "item")
    )
    pairs = lookup_join(pairs, frequencies.toDF("item", "own"), "item")
    pairs = lookup_join(pairs, frequencies.toDF("other", "theirs"), "other")
    return pairs.select(
        F.least("own", "theirs")["item"].alias("rare"),
        F.greatest("own", "theirs")["item"].alias("common"),
        "shared",
    )
