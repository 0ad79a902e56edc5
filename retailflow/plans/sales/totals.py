"""Order totals. Order lines do not store a price, so totals always use current product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.money import line_amount, total
from retailflow.operators import joins
from retailflow.plans.changes.lines import read_lines_for_orders
from retailflow.schema import ORDER_LINES, ORDERS, PRODUCTS, Table
from retailflow.shop import Shop
from retailflow.sources.dataset import Draft, Snapshot
from retailflow.workspace import materialize

ORDER_TOTALS = Table(
    "order_totals",
    {"order_id": "bigint", "item_count": "bigint", "order_total": "decimal(38,2)"},
    ("order_id",),
)


def order_totals(shop: Shop) -> DataFrame:
    """Return every order with its ``item_count``, ``unpriced_items`` and ``order_total``.

    Items are lines with a matching product. Items with a null price or quantity are excluded from
    the total, which is null if no items remain.
    """
    is_unpriced = F.col("currentPrice").isNull() | F.col("quantity").isNull()
    totals = shop.items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count_if(is_unpriced).alias("unpriced_items"),
        total(line_amount()).alias("order_total"),
    )
    return shop.orders.join(totals, "order_id", "left").fillna(
        0, ["item_count", "unpriced_items"]
    )


def refresh_totals(
    draft: Draft, changed_lines: DataFrame, repriced_products: DataFrame
) -> None:
    """Recompute and upsert the totals of orders with a changed line or a repriced product."""
    shop = filter_shop_to_orders(
        draft, get_affected_orders(draft, changed_lines, repriced_products)
    )
    # Spark cannot estimate a patched table's size, so the join would otherwise shuffle the lines.
    prices = materialize(shop.read(PRODUCTS).select("id", "currentPrice"))
    if prices.count() <= joins.MAX_BROADCAST_ROWS:
        prices = F.broadcast(prices)
    draft.upsert(ORDER_TOTALS, order_totals(shop.replace(products=prices)))


def get_affected_orders(
    snapshot: Snapshot, changed_lines: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Return ``order_id`` and ``columns`` for orders with a changed line or any of ``products``."""
    product_lines = snapshot.matching(
        ORDER_LINES, products.selectExpr("id AS product_id")
    )
    order_ids = changed_lines.select("order_id").union(product_lines.select("order_id"))
    orders = snapshot.matching(ORDERS, materialize(order_ids).toDF("id"))
    return materialize(orders.selectExpr("id AS order_id", *columns))


def filter_shop_to_orders(snapshot: Snapshot, orders: DataFrame) -> Shop:
    """Filter the shop to the given orders, their lines and a superset of their products."""
    lines = materialize(read_lines_for_orders(snapshot, orders))
    products = snapshot.covering(PRODUCTS, lines.selectExpr("product_id AS id"))
    return snapshot.shop.replace(orders=orders, order_lines=lines, products=products)
