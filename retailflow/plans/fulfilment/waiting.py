"""Order backlog and shipping lead time reports.

Both reports pre-aggregate orders by day before applying a window, so window partition size is
bounded by the number of days, regardless of how many orders a zip or state has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.formatting import format_zip
from retailflow.shop import Shop


def days_to_ship() -> Column:
    """Return calendar days from order to shipment; negative if the ship date is the earlier one."""
    return F.datediff("dateShipped", "datePlaced")


def compute_backlog_by_zip(shop: Shop) -> DataFrame:
    """Count orders placed, shipped and open at end of day, per zip and day with activity.

    Undated orders and those shipped before they were placed are excluded.
    """
    cumulative_window = Window.partitionBy("zip").orderBy("activity_date")
    events = F.posexplode(F.array("datePlaced", "dateShipped")).alias(
        "step", "activity_date"
    )
    net_change = F.col("placed_orders") - F.col("shipped_orders")
    return (
        shop.located_orders.filter("datePlaced IS NOT NULL")
        .filter("dateShipped IS NULL OR dateShipped >= datePlaced")
        .select("zip", events)
        .filter("activity_date IS NOT NULL")
        .groupBy("zip", "activity_date")
        .agg(
            F.count_if(F.col("step") == 0).alias("placed_orders"),
            F.count_if(F.col("step") == 1).alias("shipped_orders"),
        )
        .withColumn("open_orders", F.sum(net_change).over(cumulative_window))
        .withColumn("zip", format_zip())
    )


def shipping_days_by_state(shop: Shop) -> DataFrame:
    """Compute order counts and exact mean, median and p90 lead time per state and order month."""
    group_keys = ["state", "order_month"]
    days = F.col("days")
    order_count = F.col("orders")
    valid_count = F.col("waits")
    histogram = (
        shop.located_orders.filter("datePlaced IS NOT NULL")
        .withColumns(
            {"order_month": F.trunc("datePlaced", "month"), "days": days_to_ship()}
        )
        .groupBy(*group_keys, days)
        .agg(F.count("*").alias("orders"))
        .withColumn("waits", F.when(days >= 0, order_count))
        .withColumn(
            "waits_so_far",
            F.sum(valid_count).over(Window.partitionBy(group_keys).orderBy(days)),
        )
        .withColumn(
            "all_waits", F.sum(valid_count).over(Window.partitionBy(group_keys))
        )
    )

    def count_orders_where(condition: Column) -> Column:
        return F.sum(F.when(condition, order_count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("waits_so_far") * 100 >= F.col("all_waits") * percent, days)
        )

    return histogram.groupBy(group_keys).agg(
        F.sum(order_count).alias("order_count"),
        count_orders_where(days.isNull()).alias("unshipped_count"),
        count_orders_where(days < 0).alias("backwards_count"),
        (F.sum(days * valid_count) / F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
