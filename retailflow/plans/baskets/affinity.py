"""Product affinity metrics. A basket is the set of products in one order, ignoring quantity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.centrality import basket_pagerank
from retailflow.operators.cooccurrence import Baskets
from retailflow.operators.itemsets import find_frequent_itemsets
from retailflow.operators.joins import lookup_join
from retailflow.operators.overlap import OverlapThreshold, find_overlapping_sets
from retailflow.session import run_in_parallel
from retailflow.shop import Shop
from retailflow.workspace import materialize


def bought_together(lines: DataFrame, top_n: int, min_shared_orders: int) -> DataFrame:
    """Return the ``top_n`` products most often ordered with each product.

    ``confidence`` is the fraction of the product's baskets that also contain the other product.
    ``lift`` is the confidence divided by the other product's support across all baskets.
    """
    members = _basket_members(lines)
    item_counts = members.groupBy("item").count()
    total_baskets = members.agg(F.count_distinct("basket")).scalar()
    top_pairs = Baskets(members).top_partners(top_n, min_shared_orders)
    top_pairs = top_pairs.join(item_counts.toDF("item", "with_item"), "item")
    confidence = F.col("shared") / F.col("with_item")
    return lookup_join(
        top_pairs, item_counts.toDF("other", "with_other"), "other"
    ).select(
        F.col("item").alias("product_id"),
        "rank_no",
        F.col("other").alias("other_product_id"),
        F.col("shared").alias("shared_orders"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_other") / total_baskets)).alias("lift"),
    )


def frequent_product_sets(
    lines: DataFrame, min_orders: int, max_size: int
) -> DataFrame:
    """Return itemsets in at least ``min_orders`` baskets, with ids ascending across columns."""
    return find_frequent_itemsets(_basket_members(lines), min_orders, max_size).select(
        *(
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )


def compute_copurchase_rank(lines: DataFrame, iterations: int) -> DataFrame:
    """Compute each product's neighbour count and PageRank in the co-purchase graph."""
    members = _basket_members(lines)
    neighbour_counts, scores = run_in_parallel(
        lines.sparkSession,
        lambda: materialize(Baskets(members).neighbour_counts()),
        lambda: basket_pagerank(members, iterations),
    )
    return neighbour_counts.join(scores, "item").toDF(
        "product_id", "neighbour_count", "score"
    )


def find_similar_audiences(
    shop: Shop, min_buyers: int, min_similarity: Fraction
) -> DataFrame:
    """Return product pairs whose buyers have a Jaccard similarity of ``min_similarity`` or more."""
    buyers = shop.purchases.selectExpr(
        "product_id AS set_id", "customer_id AS element"
    ).distinct()
    buyers = buyers.join(
        shop.products.selectExpr("product_id AS set_id"), "set_id", "left_semi"
    )
    threshold = OverlapThreshold(min_size=min_buyers, jaccard=min_similarity)
    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    return find_overlapping_sets(materialize(buyers), threshold).select(
        F.least("small", "large").alias("product_a"),
        F.greatest("small", "large").alias("product_b"),
        F.col("shared").alias("shared_buyers"),
        (F.col("shared") / union_size).alias("similarity"),
    )


def _basket_members(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("order_id AS basket", "product_id AS item")
