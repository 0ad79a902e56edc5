"""Sales summaries by customer, product and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.formatting import format_zip
from retailflow.functions.money import as_money, line_amount, total
from retailflow.operators.joins import join_parent, lookup_join
from retailflow.operators.ordered import (
    top_n_per_group,
    with_window_measures,
    running_sum,
)
from retailflow.plans.sales.totals import order_totals
from retailflow.session import create_single_row_df
from retailflow.shop import Shop
from retailflow.workspace import materialize

# Regional rollup levels below "all", from coarsest to finest.
REGION_LEVELS = ("state", "city", "zip")


def summarize_customer_value(shop: Shop) -> DataFrame:
    """Return each customer's order count, order date range, distinct products, spend and rank."""
    order_stats = shop.orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.min("datePlaced").alias("first_order"),
        F.max("datePlaced").alias("last_order"),
    )
    purchase_stats = (
        join_parent(shop.items, shop.orders, "order_id")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            total(line_amount()).alias("spend"),
        )
    )
    customer_stats = materialize(
        shop.customers.select("customer_id")
        .join(order_stats, "customer_id", "left")
        .join(purchase_stats, "customer_id", "left")
        .fillna(0, ["order_count", "product_count"])
    )
    ranked = lookup_join(
        customer_stats, _rank_by_spend(customer_stats), "spend", "left"
    )
    return ranked.select(*customer_stats.columns, "spend_rank")


def summarize_product_purchases(shop: Shop) -> DataFrame:
    """Summarize each product's orders, units, revenue, buyers, repeat buyers and last order date."""
    buyers = shop.customers.select("customer_id", F.col("customer_id").alias("buyer"))
    buyer = F.col("buyer")
    order_count = F.col("order_count")
    product_sales = (
        shop.lines_of(shop.orders.join(buyers, "customer_id", "left"))
        .groupBy("product_id", buyer)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.max("datePlaced").alias("last_ordered"),
        )
        .groupBy("product_id")
        .agg(
            F.sum(order_count).alias("order_count"),
            F.sum("units").alias("units"),
            F.count(buyer).alias("buyer_count"),
            F.count_if(buyer.isNotNull() & (order_count > 1)).alias("repeat_buyers"),
            F.max("last_ordered").alias("last_ordered"),
        )
    )
    return (
        shop.products.join(product_sales, "product_id", "left")
        .fillna(0, ["order_count", "units", "buyer_count", "repeat_buyers"])
        .select(
            "product_id",
            "order_count",
            "units",
            as_money(line_amount(quantity="units")).alias("revenue"),
            "buyer_count",
            "repeat_buyers",
            "last_ordered",
        )
    )


def summarize_regional_revenue(shop: Shop) -> DataFrame:
    """Roll up orders, buyers and revenue by zip, city and state, with a grand total.

    Each customer has one zip, so buyer counts are additive and every level can be derived from
    a single aggregate of at most 100,000 zips.
    """
    by_zip = (
        order_totals(shop)
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"), total("order_total").alias("revenue"))
        .join(shop.located_customers, "customer_id")
        .groupBy("state", "city", format_zip().alias("zip"))
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("buyer_count"),
            total("revenue").alias("revenue"),
        )
    )
    level = F.col("region_level")
    exploded = by_zip.withColumn(
        "region_level", F.explode(F.lit(["all", *REGION_LEVELS]))
    )
    # Ensure the grand total row exists even when there are no orders.
    grand_total_row = create_single_row_df(by_zip.sparkSession, region_level="all")
    region_cols = (
        F.when(level.isin(*REGION_LEVELS[depth:]), F.col(name)).alias(name)
        for depth, name in enumerate(REGION_LEVELS)
    )
    return (
        exploded.unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy(level, *region_cols)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("buyer_count").alias("buyer_count"),
            total("revenue").alias("revenue"),
        )
        .fillna(0, ["order_count", "buyer_count"])
    )


def get_top_products_by_state(shop: Shop, top_n: int) -> DataFrame:
    """Return each state's ``top_n`` products by revenue, breaking ties by lowest product id."""
    order_states = shop.located_orders.filter("state IS NOT NULL").select(
        "order_id", "state"
    )
    sales = (
        shop.lines_of(order_states)
        .filter("quantity IS NOT NULL")
        .groupBy("state", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(shop.products.filter("currentPrice IS NOT NULL"), "product_id")
        .withColumn("revenue", as_money(line_amount(quantity="units")))
    )
    return top_n_per_group(
        sales, ["state"], [F.desc("revenue"), "product_id"], top_n
    ).select(
        "state",
        "rank_no",
        "product_id",
        F.col("name").alias("product_name"),
        "units",
        "revenue",
    )


def _rank_by_spend(customer_stats: DataFrame) -> DataFrame:
    """Rank each spend as 1 plus the number of customers who spent more, aggregating ties first."""
    counts = (
        customer_stats.dropna(subset=["spend"])
        .groupBy("spend")
        .agg(F.count("*").alias("tied"))
    )
    cumulative = with_window_measures(
        counts, [], [-F.col("spend")], at_least_as_much=running_sum("tied")
    )
    rank = F.col("at_least_as_much") - F.col("tied") + 1
    return cumulative.select("spend", rank.alias("spend_rank"))
