"""Build, store and refresh the report of each product's buyers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.formatting import (
    format_buyer_label,
    format_full_name,
    text_or_empty,
)
from retailflow.operators.joins import join_parent, lookup_join
from retailflow.operators.merge import REMOVED_COLUMN
from retailflow.operators.nesting import ChildSpec, nest, nest_in_pages
from retailflow.plans.changes.lines import compute_net_line_changes
from retailflow.plans.changes.products import compare_products_before_and_after
from retailflow.schema import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Table
from retailflow.session import run_in_parallel
from retailflow.shop import Shop
from retailflow.sources.dataset import Dataset, Draft, Snapshot, hash_buckets
from retailflow.workspace import materialize, temporary_tables

BUYERS_REPORT = Table(
    "product_buyers",
    {"productID": "bigint", "productName": "string", "customers": "string"},
    ("productID",),
)
REPORT_SOURCES = (PRODUCTS, ORDER_LINES, ORDERS, CUSTOMERS)
BUYER_SEPARATOR = ", "


def build_buyers_report(shop: Shop) -> DataFrame:
    """Return each product with its distinct buyers concatenated in ascending customer id order.

    Buyers with a null first or last name are excluded. Unsold products get an empty string.
    """
    return _select_report_columns(
        nest(shop.products, "customers", _build_buyers_spec(shop))
    )


def build_buyers_report_pages(shop: Shop, page_size: int) -> DataFrame:
    """Build the report with at most ``page_size`` buyers per row, to split oversized lists."""
    pages = nest_in_pages(
        shop.products, "customers", _build_buyers_spec(shop), page_size
    )
    return _select_report_columns(pages, "page", "page_count")


def register_buyers_view(shop: Shop, view_name: str = BUYERS_REPORT.name) -> DataFrame:
    """Create or replace a temp view of the report, sorted by product, and return the report."""
    report = build_buyers_report(shop).orderBy("productID")
    report.createOrReplaceTempView(view_name)
    return report


def build_lazy_report(snapshot: Snapshot) -> DataFrame:
    """Build the report for a snapshot lazily, so no data is read until it is queried."""
    shop = snapshot.shop
    return _select_report_columns(
        nest(shop.products, "customers", replace(_build_buyers_spec(shop), census=None))
    )


def register_live_view(dataset: Dataset, view_name: str = BUYERS_REPORT.name) -> None:
    """Register a report view over the current snapshot, and re-register it on every publish."""

    def register(snapshot: Snapshot) -> None:
        build_lazy_report(snapshot).orderBy("productID").createOrReplaceTempView(
            view_name
        )

    register(dataset.current())
    dataset.listeners.append(register)


def store_report(draft: Draft, buckets: int | None = None) -> None:
    """Write the draft's report, hash-bucketed by ``productID`` for ``lookup_report_rows``."""
    layout = hash_buckets(draft.spark, "productID", buckets)
    with temporary_tables(draft.spark):
        draft.replace(BUYERS_REPORT, build_buyers_report(draft.shop), layout)


def lookup_report_rows(snapshot: Snapshot, product_ids: Collection[int]) -> DataFrame:
    """Return the stored report rows for the given products, reading only their buckets."""
    return snapshot.lookup(BUYERS_REPORT, "productID", product_ids)


def refresh_report(draft: Draft, changed_lines: DataFrame) -> None:
    """Incrementally refresh the stored report for products whose order lines have changed.

    Each buyer list is rebuilt from the remaining lines rather than edited, because a buyer may have
    the same product in another order. Stored product names are preserved. Each table is filtered to
    the keys referenced by the previous one, so only rows for the affected products are joined.
    """
    affected_ids = changed_lines.select("product_id")
    if not (change_count := affected_ids.count()):
        return
    stored_report, lines = run_in_parallel(
        draft.spark,
        lambda: draft.matching(
            BUYERS_REPORT, affected_ids.toDF("productID"), change_count
        ),
        lambda: materialize(
            draft.matching(ORDER_LINES, affected_ids, change_count).drop("quantity")
        ),
    )
    line_count = lines.count()
    orders = draft.matching(ORDERS, lines.selectExpr("order_id AS id"), line_count)
    orders = materialize(orders.select("id", "customer_id"))
    filtered_shop = Shop.of(
        products=stored_report.selectExpr("productID AS id", "productName AS name"),
        order_lines=lines,
        orders=orders,
        customers=draft.covering(
            CUSTOMERS, orders.selectExpr("customer_id AS id"), line_count
        ),
    )
    draft.upsert(BUYERS_REPORT, build_buyers_report(filtered_shop))


def find_stale_products(
    shop: Shop, changes: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return products whose name or buyers in the report of ``shop`` are stale after both feeds."""
    comparison = compare_products_before_and_after(shop, updates).join(
        _compute_buyer_deltas(shop, changes), "product_id", "left"
    )
    is_renamed = ~F.col("name").eqNullSafe(F.col("new_name"))
    return (
        comparison.fillna({"buyers_gained": 0, "buyers_lost": 0})
        .filter(is_renamed | (F.col("buyers_gained") + F.col("buyers_lost") > 0))
        .select(
            F.col("product_id").alias("productID"),
            F.col("name").alias("stored_name"),
            F.col("new_name").alias("live_name"),
            "buyers_gained",
            "buyers_lost",
        )
    )


def _build_buyers_spec(shop: Shop) -> ChildSpec:
    def get_purchases(source: Shop) -> DataFrame:
        # Join names last and format labels afterwards, so most shuffles carry only ids.
        return join_parent(
            source.lines_of(source.orders), _get_named_customers(source), "customer_id"
        )

    return ChildSpec(
        get_purchases(shop),
        "product_id",
        "customer_id",
        format_buyer_label(name=F.col("buyer_name")),
        shop.lines,
        BUYER_SEPARATOR,
        distinct=True,
        rows_of=lambda lines: get_purchases(shop.with_only(lines)),
    )


def _get_named_customers(shop: Shop) -> DataFrame:
    named_customers = shop.customers.filter(
        "firstName IS NOT NULL AND lastName IS NOT NULL"
    )
    return named_customers.select("customer_id", format_full_name().alias("buyer_name"))


def _select_report_columns(products: DataFrame, *pagination_cols: str) -> DataFrame:
    return products.select(
        F.col("product_id").alias("productID"),
        *pagination_cols,
        F.col("name").alias("productName"),
        text_or_empty("customers").alias("customers"),
    )


def _compute_buyer_deltas(shop: Shop, changes: DataFrame) -> DataFrame:
    """Count the buyers added to and removed from the report for each product with changed lines."""
    line_delta = (~F.col(REMOVED_COLUMN)).cast("int") - F.col("was_stored").cast("int")
    changed_lines = materialize(
        compute_net_line_changes(shop, changes).select(
            *ORDER_LINES.key, F.lit(0).alias("stored"), line_delta.alias("live")
        )
    )
    affected_ids = changed_lines.select("product_id").distinct()
    stored_lines = lookup_join(
        shop.lines, affected_ids, "product_id", "left_semi"
    ).select(*ORDER_LINES.key, F.lit(1).alias("stored"), F.lit(1).alias("live"))
    combined = shop.replace(
        order_lines=stored_lines.unionByName(changed_lines),
        customers=_get_named_customers(shop),
    )
    stored, live = F.col("stored"), F.col("live")
    return (
        combined.purchases.groupBy("product_id", "customer_id")
        .agg((F.sum(stored) > 0).alias("stored"), (F.sum(live) > 0).alias("live"))
        .groupBy("product_id")
        .agg(
            F.count_if(live & ~stored).alias("buyers_gained"),
            F.count_if(stored & ~live).alias("buyers_lost"),
        )
    )
