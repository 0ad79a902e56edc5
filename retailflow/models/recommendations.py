"""Item-to-item recommendations based on products frequently bought together."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.cooccurrence import Baskets
from retailflow.operators.joins import lookup_join
from retailflow.operators.ordered import (
    top_n_per_group,
    with_window_measures,
    row_number,
)
from retailflow.session import run_in_parallel
from retailflow.shop import Shop
from retailflow.workspace import materialize, write_table

# The products with the most buyers are excluded because they need no promotion.
NUM_BEST_SELLERS = 10
NUM_NEIGHBOURS = 10
# Minimum co-occurrence count for a product to qualify as a neighbour.
MIN_SHARED_ORDERS = 2
# Added to a product's order count to down-weight chance co-occurrences of rare products.
SHRINKAGE = 5

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def purchases(shop: Shop) -> DataFrame:
    """Return dated order lines that reference an existing product, order and customer."""
    valid_lines = shop.purchases.join(shop.products, "product_id", "left_semi")
    return valid_lines.select(
        *_CUSTOMER_PRODUCT_KEYS, "order_id", "datePlaced"
    ).dropna()


@dataclass(frozen=True)
class Recommender:
    """A co-occurrence recommender. Both tables grow with the catalogue, so they stay distributed."""

    neighbours: DataFrame
    """The probability (``weight``) that an order with ``product_id`` also contains ``suggested``."""
    popularity: DataFrame
    """Each ``product_id``'s rank (``place``) by buyer count, with 1 the first after the best sellers."""

    @classmethod
    def train(
        cls,
        purchases_df: DataFrame,
        model_dir: str,
        num_neighbours: int = NUM_NEIGHBOURS,
    ) -> Recommender:
        """Find each product's top eligible neighbours and save the model to ``model_dir``."""
        basket_items = purchases_df.selectExpr(
            "order_id AS basket", "product_id AS item"
        )

        def compute_cooccurrences() -> DataFrame:
            # Over-fetch so that ``num_neighbours`` remain even if every best seller is removed.
            top_pairs = Baskets(basket_items).top_partners(
                num_neighbours + NUM_BEST_SELLERS, MIN_SHARED_ORDERS
            )
            return materialize(top_pairs.drop("rank_no"))

        def compute_popularity() -> DataFrame:
            buyer_counts = materialize(
                purchases_df.select(_CUSTOMER_PRODUCT_KEYS)
                .distinct()
                .groupBy("product_id")
                .count()
            )
            ranked = with_window_measures(
                buyer_counts, [], [-F.col("count"), "product_id"], rank=row_number()
            )
            offset_ranks = ranked.select(
                "product_id", (F.col("rank") - NUM_BEST_SELLERS).alias("place")
            )
            return write_table(offset_ranks, f"{model_dir}/popularity")

        pairs, popularity = run_in_parallel(
            purchases_df.sparkSession, compute_cooccurrences, compute_popularity
        )
        best_sellers = F.broadcast(
            popularity.filter("place <= 0").selectExpr("product_id AS other")
        )
        eligible_pairs = pairs.join(best_sellers, "other", "left_anti")
        top_neighbours = top_n_per_group(
            eligible_pairs, ["item"], [F.desc("shared"), "other"], num_neighbours
        )
        weighted = top_neighbours.join(
            basket_items.groupBy("item").count(), "item"
        ).select(
            F.col("item").alias("product_id"),
            F.col("other").alias("suggested"),
            (F.col("shared") / (F.col("count") + SHRINKAGE)).alias("weight"),
        )
        return cls(write_table(weighted, f"{model_dir}/neighbours"), popularity)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Recommender:
        return cls(
            *(spark.read.parquet(f"{model_dir}/{table.name}") for table in fields(cls))
        )

    def most_popular(self, purchased: DataFrame, top_k: int) -> DataFrame:
        """Return each customer's ``top_k`` most popular unpurchased products, except best sellers.

        ``purchased`` has distinct ``customer_id``, ``product_id`` rows. Each purchased product ranked
        above a customer's ``top_k``-th unpurchased one extends the candidate range by one rank.
        """
        purchased_ranks = lookup_join(
            purchased, self.popularity.filter("place > 0"), "product_id"
        )
        purchased_ranks = purchased_ranks.select("customer_id", "place")
        numbered = with_window_measures(
            purchased_ranks, ["customer_id"], ["place"], number=row_number()
        )
        excluded_ranks = materialize(
            numbered.filter(F.col("place") - F.col("number") < top_k)
        )

        top_ranks = F.explode(F.sequence(F.lit(1), F.lit(top_k)))
        candidates = (
            purchased.select("customer_id").distinct().withColumn("place", top_ranks)
        )
        candidates = candidates.union(
            excluded_ranks.select("customer_id", F.col("number") + top_k)
        )
        eligible_ranks = candidates.join(
            excluded_ranks, ["customer_id", "place"], "left_anti"
        )
        return lookup_join(eligible_ranks, self.popularity, "place")

    def recommend(
        self, purchased: DataFrame, fallback: DataFrame, top_k: int
    ) -> DataFrame:
        """Return each customer's ``top_k`` unpurchased products with ``rank_no`` and ``score``.

        If the purchase history yields too few candidates, products from ``fallback`` (see
        ``most_popular``) fill the remaining ranks with negative scores.
        """
        candidates = lookup_join(purchased, self.neighbours, "product_id")
        # Decimal sums are independent of row order, which keeps ties deterministic.
        weight = F.col("weight").cast("decimal(8,7)")
        scored = (
            candidates.select(
                "customer_id", F.col("suggested").alias("product_id"), weight
            )
            .unionByName(fallback, allowMissingColumns=True)
            .groupBy(_CUSTOMER_PRODUCT_KEYS)
            .agg(
                F.coalesce(F.sum("weight"), -F.min("place"))
                .cast("double")
                .alias("score")
            )
            .join(purchased, _CUSTOMER_PRODUCT_KEYS, "left_anti")
        )
        top_products = top_n_per_group(
            scored, ["customer_id"], [F.desc("score"), "product_id"], top_k
        )
        return top_products.select("customer_id", "rank_no", "product_id", "score")


def train_and_score(
    shop: Shop,
    cut_off: date,
    top_k: int,
    model_dir: str,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> tuple[DataFrame, dict[str, float]]:
    """Return recommendations trained on pre-cutoff purchases, and hit counts on the holdout set."""
    purchases_df = materialize(purchases(shop))
    train_df = purchases_df.filter(F.col("datePlaced") < cut_off)
    test_df = (
        purchases_df.filter(F.col("datePlaced") >= cut_off)
        .select(_CUSTOMER_PRODUCT_KEYS)
        .distinct()
    )
    spark = purchases_df.sparkSession
    model, purchased = run_in_parallel(
        spark,
        lambda: Recommender.train(train_df, model_dir, num_neighbours),
        lambda: materialize(train_df.select(_CUSTOMER_PRODUCT_KEYS).distinct()),
    )
    baseline = materialize(model.most_popular(purchased, top_k))
    recommendations = materialize(model.recommend(purchased, baseline, top_k))
    hits = run_in_parallel(
        spark,
        *(
            df.join(test_df, _CUSTOMER_PRODUCT_KEYS).count
            for df in (recommendations, baseline)
        ),
    )
    return recommendations, dict(
        zip(("model_hits", "baseline_hits"), hits, strict=True)
    )
