"""Single entry point for applying changes, keeping derived tables in sync with the typed tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from retailflow.plans.buyers.report import BUYERS_REPORT, refresh_report
from retailflow.plans.changes import products
from retailflow.plans.changes.lines import (
    LINES_BY_ORDER,
    TRACKED_LINES,
    copy_lines_by_order,
    merge_line_changes,
)
from retailflow.plans.changes.products import TRACKED_PRODUCTS
from retailflow.plans.documents.refresh import CUSTOMER_COLLECTION, refresh_collection
from retailflow.plans.pricing.history import log_price_changes
from retailflow.plans.sales.totals import ORDER_TOTALS, refresh_totals
from retailflow.schema import CUSTOMERS, ORDER_LINES, ORDERS, PRICE_HISTORY
from retailflow.session import run_in_parallel
from retailflow.sources.dataset import Draft, hash_buckets, range_buckets
from retailflow.workspace import materialize, temporary_tables


class AppliedChanges(NamedTuple):
    """The order lines and the stored customer documents that a batch changed."""

    lines: DataFrame
    documents: DataFrame


def apply_change_feeds(
    draft: Draft,
    line_changes: DataFrame | None = None,
    product_updates: DataFrame | None = None,
) -> AppliedChanges:
    """Apply a batch of line changes, product updates or both.

    The price history, buyers report, order totals, customer documents and line change quarantine
    are updated in the same draft if they exist in the dataset. Applying a batch is idempotent.
    Line changes may arrive out of order; a product update that arrives in a later batch than its
    successor is quarantined.
    """
    spark = draft.spark

    def apply_line_changes() -> DataFrame:
        if line_changes is None:
            return ORDER_LINES.empty(spark)
        changed_lines = merge_line_changes(draft, line_changes)
        if BUYERS_REPORT in draft:
            refresh_report(draft, changed_lines)
        return changed_lines

    with temporary_tables(spark):
        lines, updated_products = run_in_parallel(
            spark, apply_line_changes, partial(_update, draft, product_updates)
        )
        if ORDER_TOTALS in draft:
            refresh_totals(draft, lines, updated_products.filter("repriced"))
        if CUSTOMER_COLLECTION not in draft:
            return AppliedChanges(lines, CUSTOMER_COLLECTION.empty(spark))
        repriced_or_renamed = updated_products.filter("repriced OR renamed")
        return AppliedChanges(
            lines, refresh_collection(draft, lines, repriced_or_renamed)
        )


def partition_for_changes(draft: Draft) -> None:
    """Bucket the typed tables by the change feeds' lookup keys, so a batch reads few files.

    Each table is rewritten once; later calls are no-ops. Stored totals and customer documents are
    rebuilt from complete orders, so if either exists, the lines also get a copy bucketed by order.
    """
    spark = draft.spark
    layouts = [
        (TRACKED_LINES, hash_buckets(spark, "product_id")),
        (TRACKED_PRODUCTS, hash_buckets(spark, "id")),
        (ORDERS, range_buckets(spark, "id")),
        (CUSTOMERS, range_buckets(spark, "id")),
        (CUSTOMER_COLLECTION, range_buckets(spark, "customer_id")),
    ]
    steps = [
        partial(draft.create, table, layout)
        for table, layout in layouts
        if table in draft
    ]
    if (
        ORDER_TOTALS in draft or CUSTOMER_COLLECTION in draft
    ) and LINES_BY_ORDER not in draft:
        steps.append(partial(copy_lines_by_order, draft))
    run_in_parallel(spark, *steps)


def _update(draft: Draft, updates: DataFrame | None) -> DataFrame:
    """Apply product updates and return the updated products."""
    if updates is None:
        return TRACKED_PRODUCTS.extended(repriced="boolean", renamed="boolean").empty(
            draft.spark
        )
    target_products = draft.matching(
        TRACKED_PRODUCTS, updates.selectExpr("product_id AS id")
    )
    matched_updates = materialize(
        products.get_matched_updates(target_products, updates)
    )
    pending_updates = matched_updates.filter(products.IS_PENDING)
    updated_products = products.apply_pending_updates(pending_updates)
    steps = [
        partial(draft.upsert, TRACKED_PRODUCTS, updated_products),
        partial(products.quarantine_late_updates, draft, matched_updates),
    ]
    if PRICE_HISTORY in draft:
        steps.append(partial(log_price_changes, draft, pending_updates))
    run_in_parallel(draft.spark, *steps)
    return updated_products
