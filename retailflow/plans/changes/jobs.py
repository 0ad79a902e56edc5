"""Jobs that apply a change feed to the dataset at ``root``, which defaults to a new directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.changes import lines, products
from retailflow.plans.changes.upkeep import apply_change_feeds
from retailflow.schema import (
    LINE_CHANGES,
    ORDER_LINES,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from retailflow.sources.inputs import Inputs


def merge_line_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the feed of inserts and deletes into the order lines and return the updated table."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root, ORDER_LINES, ORDERS, PRODUCTS).draft()
    apply_change_feeds(draft, line_changes=inputs.read(LINE_CHANGES))
    return draft.publish().read(lines.TRACKED_LINES)


def merge_product_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the product update feed into the products and return the updated table."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root, PRODUCTS).draft()
    apply_change_feeds(draft, product_updates=inputs.read(PRODUCT_UPDATES))
    return draft.publish().read(products.TRACKED_PRODUCTS).fillna({"update_count": 0})


def validate_line_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report whether each line change would be applied, and quarantine the rejected ones."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root, ORDER_LINES, ORDERS, PRODUCTS).draft()
    verdicts = lines.judge_line_changes(draft.shop, inputs.read(LINE_CHANGES))
    verdicts = lines.update_quarantine(draft, verdicts)
    draft.publish()
    return verdicts.select("seq", "op", "order_id", "product_id", "verdict")
