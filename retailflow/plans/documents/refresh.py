"""Store the customer documents as a dataset table and refresh it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailflow.operators.joins import having_keys
from retailflow.operators.merge import REMOVED_COLUMN
from retailflow.plans.documents.builders import CUSTOMER_DOCUMENTS
from retailflow.plans.sales.totals import get_affected_orders, filter_shop_to_orders
from retailflow.schema import CUSTOMERS, Table
from retailflow.sources.dataset import Draft
from retailflow.workspace import materialize, temporary_tables

CUSTOMER_COLLECTION = Table(
    "customer_documents", {"customer_id": "bigint", "doc": "string"}, ("customer_id",)
)


def store_collection(draft: Draft) -> None:
    with temporary_tables(draft.spark):
        draft.replace(CUSTOMER_COLLECTION, CUSTOMER_DOCUMENTS.documents(draft.shop))


def refresh_collection(
    draft: Draft, changed_lines: DataFrame, changed_products: DataFrame
) -> DataFrame:
    """Rebuild the documents with a changed line or product; upsert and return any that differ."""
    affected_orders = get_affected_orders(
        draft, changed_lines, changed_products, "customer_id"
    )
    customer_ids = materialize(affected_orders.select("customer_id").distinct())
    customer_count = customer_ids.count()
    orders = materialize(having_keys(draft.shop.orders, customer_ids, customer_count))
    customers = draft.matching(CUSTOMERS, customer_ids.toDF("id"), customer_count)
    rebuilt_documents = CUSTOMER_DOCUMENTS.documents(
        filter_shop_to_orders(draft, orders).replace(customers=customers)
    )
    stored_documents = draft.matching(CUSTOMER_COLLECTION, customer_ids, customer_count)
    changed_documents = rebuilt_documents.join(
        stored_documents, stored_documents.columns, "left_anti"
    )
    return draft.upsert(CUSTOMER_COLLECTION, changed_documents).drop(REMOVED_COLUMN)
