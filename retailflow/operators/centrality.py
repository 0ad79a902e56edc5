"""PageRank over the item co-occurrence graph, computed without materializing its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import size_aware_join, lookup_join
from retailflow.session import run_in_parallel
from retailflow.workspace import discard, materialize

DAMPING = 0.85


def basket_pagerank(
    basket_items: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return the PageRank ``score`` of each connected ``item`` after a fixed number of iterations.

    ``basket_items`` has distinct (``basket``, ``item``) rows. The edge between two items is
    weighted by the number of baskets they share, and scores sum to 1. Instead of traversing edges,
    each iteration sums item contributions per basket, adds up those totals per item and subtracts
    the item's own contributions. Its cost is linear in the input rows, regardless of basket size.
    """
    widths = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("width"))
        .filter("width > 1")
    )
    linked = materialize(lookup_join(basket_items, widths, "basket"))
    items = materialize(
        linked.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.sum(F.col("width") - 1).alias("link_weight"),
        )
    )
    item_count, basket_count = run_in_parallel(
        basket_items.sparkSession, items.count, widths.count
    )

    uniform_score = 1 / max(item_count, 1)
    contribution = F.col("score") / F.col("link_weight")
    incoming_score = F.col("drawn") - F.col("baskets") * contribution
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    basket_sum = F.sum(contribution).alias("pooled")
    item_sum = F.sum("pooled").alias("drawn")

    scores = items.withColumn("score", F.lit(uniform_score))
    previous = items
    for _ in range(iterations):
        basket_totals = (
            size_aware_join(linked, scores, "item", item_count)
            .groupBy("basket")
            .agg(basket_sum)
        )
        item_totals = (
            size_aware_join(linked, basket_totals, "basket", basket_count)
            .groupBy("item")
            .agg(item_sum)
        )
        scores = materialize(
            item_totals.join(scores, "item").select(*items.columns, new_score)
        )
        discard(previous)
        previous = scores
    discard(linked)
    return scores.select("item", "score")
