"""Pricing jobs. ``root`` is the dataset directory and defaults to a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.changes.upkeep import apply_change_feeds
from retailflow.plans.pricing import effects, history
from retailflow.schema import LINE_CHANGES, PRICE_HISTORY, PRODUCT_UPDATES, PRODUCTS
from retailflow.sources.inputs import Inputs
from retailflow.workspace import temporary_tables


def price_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply product updates, append actual price changes to the price history, and return it."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root, PRODUCTS).draft()
    draft.create(PRICE_HISTORY)
    apply_change_feeds(draft, product_updates=inputs.read(PRODUCT_UPDATES))
    return draft.publish().read(PRICE_HISTORY)


def price_periods(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the effective period of each product price."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root).draft()
    with temporary_tables(spark):
        periods = history.price_periods(inputs.shop, inputs.read(PRODUCT_UPDATES))
        draft.replace(history.PRICE_PERIODS, periods)
    return draft.publish().read(history.PRICE_PERIODS)


def inserts_at_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each order line insert at both its point-in-time price and the latest price."""
    inputs = Inputs(spark, data_dir)
    feeds = inputs.read(LINE_CHANGES), inputs.read(PRODUCT_UPDATES)
    return effects.inserts_at_price_in_force(inputs.shop, *feeds)


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the units requested in the day before and the day after each price change."""
    inputs = Inputs(spark, data_dir)
    feeds = inputs.read(LINE_CHANGES), inputs.read(PRODUCT_UPDATES)
    return effects.compute_demand_around_price_changes(inputs.shop, *feeds)


def order_totals_repriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which order totals change, and by how much, when product updates are applied."""
    inputs = Inputs(spark, data_dir)
    return effects.find_repriced_orders(inputs.shop, inputs.read(PRODUCT_UPDATES))


def promotion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List past buyers to notify for each product whose price dropped, ranked by loyalty."""
    inputs = Inputs(spark, data_dir)
    return effects.promotion_targets(inputs.shop, inputs.read(PRODUCT_UPDATES))
