"""Denormalized order line fact table that analysts can query without joins."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.formatting import format_zip, format_full_name
from retailflow.functions.money import line_amount
from retailflow.schema import ORDER_LINES, Table
from retailflow.shop import Shop
from retailflow.sources.dataset import Draft, Snapshot

LINE_FACTS = Table(
    "order_line_facts",
    {
        **ORDER_LINES.columns,
        "product_name": "string",
        "amount": "decimal(38,2)",
        "date_placed": "date",
        "date_shipped": "date",
        "order_month": "date",
        "customer_id": "bigint",
        "customer_name": "string",
        "zip": "string",
        "city": "string",
        "state": "string",
    },
    ORDER_LINES.key,
)


def build_line_facts(shop: Shop) -> DataFrame:
    """Join each line to its product, order, customer and city. Unmatched keys yield nulls."""
    customers = shop.customers.join(shop.cities, "zip", "left").withColumns(
        {"customer_name": format_full_name(), "zip": format_zip()}
    )
    joined = (
        shop.lines.join(shop.products, "product_id", "left")
        .join(shop.orders.join(customers, "customer_id", "left"), "order_id", "left")
        .withColumns(
            {"amount": line_amount(), "order_month": F.trunc("datePlaced", "month")}
        )
        .withColumnsRenamed(
            {
                "name": "product_name",
                "datePlaced": "date_placed",
                "dateShipped": "date_shipped",
            }
        )
    )
    return LINE_FACTS.conform(joined)


def store_line_facts(
    draft: Draft, months: Collection[date | None] | None = None
) -> None:
    """Write the facts partitioned by month, or overwrite only ``months`` in an existing table.

    Each month is identified by its first day; a ``None`` entry selects the null partition.
    """
    if months is None:
        draft.replace(
            LINE_FACTS, build_line_facts(draft.shop), partition_by="order_month"
        )
    else:
        draft.replace_partitions(LINE_FACTS, build_line_facts(draft.shop), months)


def read_months(snapshot: Snapshot, months: Collection[date | None]) -> DataFrame:
    """Read the facts for the given months, pruning all other partitions."""
    return snapshot.lookup(LINE_FACTS, "order_month", months)
