"""Impact of price changes on orders, demand and past buyers.

Two of these functions need point-in-time (as-of) lookups of a product's state. They union the
lookup timestamps with the product's events and make a single ordered pass. This avoids a range
join, which would pair every lookup for a high-volume product with every one of its events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.cleaning import is_blank
from retailflow.functions.money import as_money, line_amount, total
from retailflow.operators.joins import join_parent, lookup_join
from retailflow.operators.merge import get_latest_per_key
from retailflow.operators.ordered import (
    max_before,
    with_window_measures,
    row_number,
    running_sum,
)
from retailflow.plans.changes.lines import get_requested_inserts
from retailflow.plans.changes.products import compare_products_before_and_after
from retailflow.plans.pricing.history import get_price_changes
from retailflow.shop import Shop
from retailflow.workspace import materialize

RESPONSE_WINDOW = timedelta(hours=24)


def inserts_at_price_in_force(
    shop: Shop, changes: DataFrame, updates: DataFrame
) -> DataFrame:
    """Value each requested line insert for an existing product at its as-of and latest prices.

    The as-of price comes from the update with the highest ``seq`` at or before the insert's ``ts``.
    """
    prices = get_latest_per_key(updates, ["product_id", "ts"], "seq").select(
        "product_id", "ts", F.struct("seq", "price").alias("update")
    )
    inserts = get_requested_inserts(changes).select(
        "product_id", "ts", "seq", "quantity"
    )
    # Price rows have a null ``seq`` here, so they sort before inserts with the same timestamp.
    timeline = materialize(inserts.unionByName(prices, allowMissingColumns=True))
    with_as_of_update = with_window_measures(
        timeline, ["product_id"], ["ts", "seq"], then=max_before("update")
    )

    as_of_price = F.when(F.col("then").isNull(), F.col("old_price")).otherwise(
        F.col("then.price")
    )
    return (
        lookup_join(
            with_as_of_update, _get_old_and_new_prices(shop, updates), "product_id"
        )
        .filter("seq IS NOT NULL")
        .withColumn("price_then", as_of_price)
        .select(
            "seq",
            "product_id",
            "price_then",
            F.col("new_price").alias("price_latest"),
            as_money(line_amount("price_then")).alias("amount_then"),
            as_money(line_amount("new_price")).alias("amount_latest"),
        )
    )


def compute_demand_around_price_changes(
    shop: Shop,
    changes: DataFrame,
    updates: DataFrame,
    window: timedelta = RESPONSE_WINDOW,
) -> DataFrame:
    """Sum requested units in ``[ts - window, ts)`` and ``[ts, ts + window)`` per price change."""
    boundary = F.col("edge")
    cumulative_units = F.col("units_so_far")
    boundaries = (
        get_price_changes(shop, updates)
        .withColumn("edge", F.explode(F.lit([-1, 0, 1])))
        .withColumn("moment", F.col("ts") + F.lit(window) * boundary)
    )
    demand = (
        get_requested_inserts(changes.filter("quantity > 0"))
        .groupBy("product_id", F.col("ts").alias("moment"))
        .agg(F.sum("quantity").alias("units"))
    )
    timeline = materialize(boundaries.unionByName(demand, allowMissingColumns=True))
    # Boundaries sort before demand at the same timestamp, so they sum only strictly earlier demand.
    order_by = ["moment", boundary.isNull(), "seq"]
    running_totals = with_window_measures(
        timeline, ["product_id"], order_by, units_so_far=running_sum("units")
    )

    def sum_units_between(start: int, end: int) -> Column:
        return F.sum(
            F.when(boundary == end, cumulative_units).when(
                boundary == start, -cumulative_units
            )
        )

    return (
        running_totals.filter(boundary.isNotNull())
        .withColumnsRenamed({"oldPrice": "old_price", "newPrice": "new_price"})
        .groupBy("seq", "product_id", "ts", "old_price", "new_price")
        .agg(
            sum_units_between(-1, 0).alias("units_before"),
            sum_units_between(0, 1).alias("units_after"),
        )
    )


def find_repriced_orders(shop: Shop, updates: DataFrame) -> DataFrame:
    """Return orders whose total changes after the updates, as totals always use current prices."""
    old_total = F.col("old_total")
    new_total = F.col("new_total")
    return (
        lookup_join(shop.lines, _get_old_and_new_prices(shop, updates), "product_id")
        .groupBy("order_id")
        .agg(
            total(line_amount("old_price")).alias("old_total"),
            total(line_amount("new_price")).alias("new_total"),
        )
        .filter(~old_total.eqNullSafe(new_total))
        .join(shop.orders, "order_id")
        .select(
            "order_id",
            "customer_id",
            old_total,
            new_total,
            as_money(new_total - old_total).alias("total_change"),
        )
    )


def promotion_targets(shop: Shop, updates: DataFrame) -> DataFrame:
    """Rank past buyers with an email for each product that is cheaper and in stock after updates.

    Buyers rank by most orders of the product, then most recent order, then lowest customer id.
    """
    discounted_products = _get_old_and_new_prices(shop, updates).filter(
        "new_price < old_price AND new_stock > 0"
    )
    customers_with_email = shop.customers.filter(~is_blank(F.col("email"))).select(
        "customer_id", "email"
    )
    candidates = materialize(
        lookup_join(shop.lines, discounted_products, "product_id")
        .transform(join_parent, shop.orders, "order_id")
        .groupBy("product_id", "old_price", "new_price", "customer_id")
        .agg(
            F.count("*").alias("order_count"), F.max("datePlaced").alias("last_ordered")
        )
        .join(customers_with_email, "customer_id")
    )
    last_ordered = F.col("last_ordered")
    order_by = [
        -F.col("order_count"),
        last_ordered.isNull(),
        -F.unix_date(last_ordered),
        "customer_id",
    ]
    return with_window_measures(
        candidates, ["product_id"], order_by, rank_no=row_number()
    ).select(
        "product_id",
        F.col("rank_no").cast("int"),
        "customer_id",
        "email",
        "order_count",
        "last_ordered",
        "old_price",
        "new_price",
    )


def _get_old_and_new_prices(shop: Shop, updates: DataFrame) -> DataFrame:
    return compare_products_before_and_after(shop, updates).select(
        "product_id", F.col("currentPrice").alias("old_price"), "new_price", "new_stock"
    )
