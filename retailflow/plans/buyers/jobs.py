"""Buyers report jobs. ``root`` is the dataset directory and defaults to a new one."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.integrity import flag_matches
from retailflow.plans.buyers import report
from retailflow.plans.buyers.report import BUYERS_REPORT, REPORT_SOURCES
from retailflow.plans.changes.lines import DELETE, INSERT
from retailflow.plans.changes.upkeep import apply_change_feeds
from retailflow.plans.loading.screening import write_with_quarantine
from retailflow.schema import LINE_CHANGES, PRODUCT_UPDATES
from retailflow.sources.dataset import Dataset
from retailflow.sources.inputs import Inputs

BUYERS_PER_PAGE = 1000
NUM_LATEST_CHANGES = 20


def product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the buyers report, sorted by product, as the view ``product_buyers``."""
    return report.register_buyers_view(Inputs(spark, data_dir).shop)


def product_buyer_pages(
    spark: SparkSession, data_dir: str, page_size: int = BUYERS_PER_PAGE
) -> DataFrame:
    """Build a paginated buyers report so that a best seller's buyer list cannot overload a task."""
    return report.build_buyers_report_pages(Inputs(spark, data_dir).shop, page_size)


def product_buyers_materialize(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize the report for lookup by product, replacing any previous copy once complete."""
    draft = Inputs(spark, data_dir).dataset(root, *REPORT_SOURCES).draft()
    report.store_report(draft)
    return draft.publish().read(BUYERS_REPORT)


def product_buyers_lookup(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    product_ids: Collection[int] | None = None,
) -> DataFrame:
    """Look up stored report rows by product, defaulting to the products in the latest changes."""
    inputs = Inputs(spark, data_dir)
    if product_ids is None:
        changes = inputs.read(LINE_CHANGES).select("seq", "product_id").distinct()
        latest_changes = changes.orderBy(F.desc("seq")).take(NUM_LATEST_CHANGES)
        product_ids = {row.product_id for row in latest_changes} - {None}
    return report.lookup_report_rows(
        ensure_dataset_with_report(inputs, root).current(), product_ids
    )


def rebuild_and_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the tables and the buyers report from raw extracts, and publish them together."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root).draft(from_scratch=True)
    write_with_quarantine(draft, inputs.delivery())
    report.store_report(draft)
    snapshot = draft.publish()
    report.register_live_view(snapshot.dataset)
    return snapshot.read(BUYERS_REPORT)


def buyers_after_insert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the feed's line inserts and refresh the stored report for affected products only."""
    return _report_after_changes(Inputs(spark, data_dir), root, INSERT)


def buyers_after_delete(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the feed's line deletes and refresh the stored report for affected products only."""
    return _report_after_changes(Inputs(spark, data_dir), root, DELETE)


def stale_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the report rows that would be stale if both feeds were applied without a refresh."""
    inputs = Inputs(spark, data_dir)
    return report.find_stale_products(
        inputs.shop, inputs.read(LINE_CHANGES), inputs.read(PRODUCT_UPDATES)
    )


def ensure_dataset_with_report(inputs: Inputs, root: str | None) -> Dataset:
    """Return the dataset at ``root``, materializing the report first if it is missing."""
    dataset = inputs.dataset(root, *REPORT_SOURCES)
    draft = dataset.draft()
    if BUYERS_REPORT not in draft:
        report.store_report(draft)
        draft.publish()
    return dataset


def _report_after_changes(inputs: Inputs, root: str | None, op: str) -> DataFrame:
    draft = ensure_dataset_with_report(inputs, root).draft()
    applied = apply_change_feeds(
        draft, inputs.read(LINE_CHANGES).filter(F.col("op") == op)
    )
    refreshed_ids = applied.lines.select("product_id").distinct()
    return flag_matches(
        draft.publish().read(BUYERS_REPORT), "productID", refreshed_ids, "refreshed"
    )
