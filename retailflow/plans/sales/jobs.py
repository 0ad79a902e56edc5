"""Sales reports on the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.sales import facts, summaries, totals
from retailflow.schema import SHOP_TABLES
from retailflow.sources.inputs import Inputs

TOP_PRODUCTS = 10


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total at current prices."""
    return totals.order_totals(Inputs(spark, data_dir).shop).select(
        "order_id", "customer_id", "item_count", "unpriced_items", "order_total"
    )


def order_line_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write order line facts with order, customer, location and amount, partitioned by month."""
    draft = Inputs(spark, data_dir).dataset(root, *SHOP_TABLES).draft()
    facts.store_line_facts(draft)
    return draft.publish().read(facts.LINE_FACTS)


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's recency, frequency and spend, with an overall spend rank."""
    return summaries.summarize_customer_value(Inputs(spark, data_dir).shop)


def product_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, units, revenue, buyers and repeat buyers per product."""
    return summaries.summarize_product_purchases(Inputs(spark, data_dir).shop)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by zip, city and state, with a grand total."""
    return summaries.summarize_regional_revenue(Inputs(spark, data_dir).shop)


def top_products_by_state(
    spark: SparkSession, data_dir: str, count: int = TOP_PRODUCTS
) -> DataFrame:
    """List the products with the highest revenue in each state."""
    return summaries.get_top_products_by_state(Inputs(spark, data_dir).shop, count)
