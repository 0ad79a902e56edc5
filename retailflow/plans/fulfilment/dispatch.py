"""Shipping labels and stock allocation for unshipped orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.formatting import (
    format_full_name,
    format_locality_line,
    format_street_line,
)
from retailflow.operators.joins import lookup_join
from retailflow.operators.ordered import with_window_measures, row_number, running_sum
from retailflow.shop import Shop
from retailflow.workspace import materialize

_IS_UNSHIPPED = "dateShipped IS NULL"


def shipping_labels(shop: Shop) -> DataFrame:
    """Build name and address lines per unshipped order, numbered by zip, customer and order."""
    label_columns = {
        "customer_name": format_full_name(),
        "printed_address_1": format_street_line(),
        "printed_address_2": format_locality_line(),
    }
    order_by = ["zip", "customer_id", "order_id"]
    unshipped_orders = shop.located_orders.filter(_IS_UNSHIPPED).withColumns(
        label_columns
    )
    labels = materialize(unshipped_orders.select(*order_by, *label_columns))
    is_printable = F.concat(*label_columns).isNotNull().alias("printable")
    numbered_labels = with_window_measures(labels, [], order_by, label_no=row_number())
    return numbered_labels.select(
        "order_id", "customer_id", "label_no", *label_columns, is_printable
    )


def allocate_stock(shop: Shop) -> DataFrame:
    """Allocate each product's stock to its unshipped lines in FIFO order, undated orders last.

    Each line draws on the stock left after earlier demand, so one running sum per product suffices.
    An order is ready if no line has a shortfall; orders that are not ready keep their allocation.
    """
    order_date = F.col("datePlaced")
    quantity = F.col("quantity")
    demand = materialize(
        shop.lines.filter(quantity > 0)
        .join(shop.orders.filter(_IS_UNSHIPPED), "order_id")
        .join(shop.products, "product_id")
        .select("order_id", "product_id", quantity, order_date, "availableQuantity")
    )
    order_by = [order_date.isNull(), order_date, "order_id"]
    cumulative_demand = with_window_measures(
        demand, ["product_id"], order_by, wanted_so_far=running_sum(quantity)
    )

    remaining_stock = F.greatest(
        F.col("availableQuantity") - (F.col("wanted_so_far") - quantity), F.lit(0)
    )
    allocated = F.least(quantity, remaining_stock).cast("int")
    shortfall = (quantity - allocated).alias("shortfall")
    allocations = materialize(
        cumulative_demand.select(
            "order_id", "product_id", quantity, allocated.alias("allocated"), shortfall
        )
    )
    readiness = allocations.groupBy("order_id").agg(
        (F.max("shortfall") == 0).alias("order_ready")
    )
    return lookup_join(allocations, readiness, "order_id")
