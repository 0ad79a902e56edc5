"""Audit exports for content, completeness and document size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.integrity import flag_matches
from retailflow.operators.joins import union_all
from retailflow.operators.ordered import top_n_per_group
from retailflow.plans.documents.builders import (
    CUSTOMER_DOCUMENTS,
    PRODUCT_DOCUMENTS,
    PRODUCT_ORDER_DOCUMENTS,
    REGION_DOCUMENTS,
    Collection,
)
from retailflow.plans.sales.totals import order_totals
from retailflow.shop import Shop
from retailflow.sources.json_lines import read_json_lines


def read_collection(
    spark: SparkSession, folder: str, collection: Collection
) -> DataFrame:
    """Read an exported collection as nested rows. Fail on any line that is not a valid document."""
    documents = read_json_lines(spark, folder, collection.schema)
    has_required_fields = (
        documents[0].isNotNull() & documents[collection.array].isNotNull()
    )
    error_message = f"a document in {folder} lacks its id or its {collection.array}"
    return documents.filter(F.assert_true(has_required_fields, error_message).isNull())


def flatten_customer_documents(documents: DataFrame) -> DataFrame:
    """Flatten to one row per item. Empty orders and customers without orders keep one row each."""
    return (
        documents.withColumn("order", F.explode_outer("orders"))
        .withColumn("item", F.explode_outer("order.items"))
        .select(
            "customer_id",
            "customer_name",
            "printed_address_1",
            "printed_address_2",
            "order.order_id",
            "order.order_date",
            "order.shipping_date",
            "order.order_total",
            F.col("item.ProductID").alias("product_id"),
            F.col("item.Quantity").alias("quantity"),
            F.col("item.ProductName").alias("product_name"),
        )
    )


def find_orders_missing_from_exports(shop: Shop) -> DataFrame:
    """Return orders missing from at least one collection, with the first matching ``reason``.

    ``no_customer`` orders appear in no collection, ``no_zip`` orders only in the product documents,
    and ``no_items`` orders only in the customer and region documents.
    """
    customers = flag_matches(
        shop.customers, "zip", shop.cities.select("zip"), "has_zip"
    )
    reason = (
        F.when(F.col("has_zip").isNull(), "no_customer")
        .when(~F.col("has_zip"), "no_zip")
        .when(F.col("item_count") == 0, "no_items")
    )
    return (
        order_totals(shop)
        .join(customers, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            reason.alias("reason"),
            "item_count",
            "order_total",
        )
        .filter("reason IS NOT NULL")
    )


def largest_documents(shop: Shop, count: int) -> DataFrame:
    """Return the top ``count`` documents per collection by ``nested_objects``, at any depth.

    Only counts are shuffled and no document is built, so this works even where an export would
    fail, and shows in advance whether pagination is needed. An object takes about 100 bytes.
    """
    item_counts = shop.items.groupBy("order_id").count()
    orders = shop.orders.join(item_counts, "order_id", "left")
    objects_per_customer = orders.groupBy("customer_id").agg(
        F.expr("sum(1 + ifnull(count, 0)) AS objects")
    )
    customers = shop.located_customers.join(
        objects_per_customer, "customer_id", "left"
    ).fillna({"objects": 0})
    items_shop = shop.replace(order_lines=shop.items)
    counts_by_collection = {
        PRODUCT_DOCUMENTS: items_shop.purchases.selectExpr("product_id", "1"),
        CUSTOMER_DOCUMENTS: customers.selectExpr("customer_id", "objects"),
        REGION_DOCUMENTS: customers.selectExpr("bigint(zip)", "1 + objects"),
        # Each entry counts as two objects: an order and its nested customer.
        PRODUCT_ORDER_DOCUMENTS: items_shop.lines_of(shop.located_orders).selectExpr(
            "product_id", "2"
        ),
    }
    sizes = (
        union_all(
            df.toDF("document_key", "objects").withColumn(
                "collection_name", F.lit(collection.name)
            )
            for collection, df in counts_by_collection.items()
        )
        .groupBy("collection_name", "document_key")
        .agg(F.sum("objects").alias("nested_objects"))
        .filter("nested_objects > 0")
    )
    order_by = [F.desc("nested_objects"), "document_key"]
    top_documents = top_n_per_group(sizes, ["collection_name"], order_by, count)
    return top_documents.select(
        "collection_name", "rank_no", "document_key", "nested_objects"
    )
