"""Market basket analysis jobs for cross-selling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.baskets import affinity
from retailflow.sources.inputs import Inputs


def bought_together(
    spark: SparkSession, data_dir: str, partners: int = 5, min_shared_orders: int = 2
) -> DataFrame:
    """List the products most often ordered with each product, with confidence and lift."""
    return affinity.bought_together(
        Inputs(spark, data_dir).shop.lines, partners, min_shared_orders
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find the sets of products often ordered together, as candidates for bundles."""
    return affinity.frequent_product_sets(
        Inputs(spark, data_dir).shop.lines, min_orders, max_size
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return affinity.compute_copurchase_rank(
        Inputs(spark, data_dir).shop.lines, iterations
    )


def approx_similar_audiences(
    spark: SparkSession,
    data_dir: str,
    min_buyers: int = 5,
    min_similarity: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Find pairs of products bought by largely the same customers, for cross-promotion.

    This use case tolerates a few false negatives, but the implementation is exact.
    """
    return affinity.find_similar_audiences(
        Inputs(spark, data_dir).shop, min_buyers, min_similarity
    )
