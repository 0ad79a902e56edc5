"""Export jobs. Each writes JSON Lines to ``folder`` (default: a temp path) and reads them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.changes.upkeep import apply_change_feeds
from retailflow.plans.documents import audit, export, full_run, refresh
from retailflow.plans.documents.builders import (
    CUSTOMER_DOCUMENTS,
    PRODUCT_DOCUMENTS,
    PRODUCT_ORDER_DOCUMENTS,
    REGION_DOCUMENTS,
)
from retailflow.schema import CSV_LINES, LINE_CHANGES, PRODUCT_UPDATES, SHOP_TABLES
from retailflow.sources.inputs import Inputs
from retailflow.sources.json_lines import write_json_lines
from retailflow.workspace import new_temp_path

PAGE_SIZE = 250
# All four collections repeat every order line, so uncompressed they are far larger than the tables.
FULL_EXPORT_COMPRESSION = "gzip"


def export_product_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each product with its price and the customers who bought it."""
    return _export_and_read_back(
        PRODUCT_DOCUMENTS.documents(Inputs(spark, data_dir).shop), folder
    )


def export_customer_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each customer with formatted address, orders, totals and items, for the dashboard."""
    return _export_and_read_back(
        CUSTOMER_DOCUMENTS.documents(Inputs(spark, data_dir).shop), folder
    )


def export_region_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each zip with its customers and their full order history, for delivery planning."""
    return _export_and_read_back(
        REGION_DOCUMENTS.documents(Inputs(spark, data_dir).shop), folder
    )


def export_product_order_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each product with all its orders and their customers, for marketing."""
    return _export_and_read_back(
        PRODUCT_ORDER_DOCUMENTS.documents(Inputs(spark, data_dir).shop), folder
    )


def export_product_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Export paginated product documents, to limit document size for best sellers."""
    return _export_and_read_back(
        PRODUCT_DOCUMENTS.pages(Inputs(spark, data_dir).shop, page_size), folder
    )


def export_customer_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Export customer documents paginated by item, to limit document size for large accounts."""
    return _export_and_read_back(
        CUSTOMER_DOCUMENTS.pages(Inputs(spark, data_dir).shop, page_size), folder
    )


def export_product_order_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Export paginated product order documents, to limit document size for best sellers."""
    return _export_and_read_back(
        PRODUCT_ORDER_DOCUMENTS.pages(Inputs(spark, data_dir).shop, page_size), folder
    )


def export_region_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Export region documents paginated by item, since each zip's document grows with sales."""
    return _export_and_read_back(
        REGION_DOCUMENTS.pages(Inputs(spark, data_dir).shop, page_size), folder
    )


def export_all_collections(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    root: str | None = None,
    compression: str = FULL_EXPORT_COMPRESSION,
) -> DataFrame:
    """Export all four collections from one snapshot of the tables, and summarize the files."""
    folder = folder or new_temp_path(spark, "export")
    dataset = Inputs(spark, data_dir).dataset(
        root or f"{folder}/_dataset", *SHOP_TABLES
    )
    return export.export_dataset(
        spark, dataset.root.path, folder, compression=compression
    )


def rebuild_and_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    root: str | None = None,
    compression: str = FULL_EXPORT_COMPRESSION,
) -> DataFrame:
    """Build the typed tables, the stored buyers report and all collections from a CSV delivery.

    The input is a table of raw CSV lines; ``full_run.run_from_folder`` reads the files instead.
    """
    inputs = Inputs(spark, data_dir)
    folder = folder or new_temp_path(spark, "export")
    lines = inputs.read(CSV_LINES)
    dataset = inputs.dataset(root)
    return full_run.run_from_lines(lines, dataset, folder, compression=compression)


def refresh_customer_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply both change feeds, refresh the stored customer documents and return the changed ones.

    The documents are a table in the dataset at ``root``, created if missing, and are published in
    the same version as the lines and products they contain.
    """
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root, *SHOP_TABLES).draft()
    if refresh.CUSTOMER_COLLECTION not in draft:
        refresh.store_collection(draft)
    applied_changes = apply_change_feeds(
        draft, inputs.read(LINE_CHANGES), inputs.read(PRODUCT_UPDATES)
    )
    draft.publish()
    return applied_changes.documents


def read_back_customer_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export, read back and flatten the customer documents, to show the round trip is lossless."""
    folder = folder or new_temp_path(spark, "export")
    write_json_lines(CUSTOMER_DOCUMENTS.documents(Inputs(spark, data_dir).shop), folder)
    documents = audit.read_collection(spark, folder, CUSTOMER_DOCUMENTS)
    return audit.flatten_customer_documents(documents)


def orders_missing_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders missing from at least one collection, with the reason and order total."""
    return audit.find_orders_missing_from_exports(Inputs(spark, data_dir).shop)


def largest_documents(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find each collection's largest documents without building them, to decide on pagination."""
    return audit.largest_documents(Inputs(spark, data_dir).shop, count)


def _export_and_read_back(documents: DataFrame, folder: str | None) -> DataFrame:
    spark = documents.sparkSession
    folder = folder or new_temp_path(spark, "export")
    write_json_lines(documents, folder)
    return export.read_documents(spark, folder, **dict(documents.drop("doc").dtypes))
