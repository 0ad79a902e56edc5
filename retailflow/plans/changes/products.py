"""Apply CDC updates to products. Each update is a full row image, and the highest ``seq`` wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import anti_join_keys, lookup_join
from retailflow.operators.merge import get_latest_per_key
from retailflow.schema import PRODUCT_UPDATES, PRODUCTS, Table
from retailflow.session import run_in_parallel
from retailflow.shop import Shop
from retailflow.sources.dataset import Draft, range_buckets
from retailflow.workspace import materialize

# Tracks each product's last applied ``seq`` and update count; both are null until its first update.
TRACKED_PRODUCTS = PRODUCTS.extended(last_seq="bigint", update_count="bigint")
# Every update received for an existing product, used to distinguish late arrivals from duplicates.
SEEN_UPDATES = Table("seen_product_updates", {"seq": "bigint"}, PRODUCT_UPDATES.key)
LATE_UPDATES = Table(
    "quarantine_product_updates",
    {**PRODUCT_UPDATES.columns, "last_seq": "bigint", "reason": "string"},
    PRODUCT_UPDATES.key,
)
IS_PENDING = "last_seq IS NULL OR seq > last_seq"

# Maps each product column to its source column in the update feed.
_UPDATE_COLUMN_MAP = {
    "name": "name",
    "currentPrice": "price",
    "availableQuantity": "stock",
}


def get_matched_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that match an existing product, deduplicated by ``seq``.

    Each row also includes the product's pre-update values: ``old_name``, ``currentPrice``,
    ``last_seq`` and ``update_count``.
    """
    previous_state = TRACKED_PRODUCTS.conform(products).selectExpr(
        "id AS product_id",
        "name AS old_name",
        "currentPrice",
        "last_seq",
        "update_count",
    )
    return lookup_join(updates.dropDuplicates(["seq"]), previous_state, "product_id")


def quarantine_late_updates(draft: Draft, known: DataFrame) -> None:
    """Quarantine updates that first arrive after a newer one has been applied to their product.

    The product row is correct without them, but they can no longer be added to the price history.
    """
    draft.create(SEEN_UPDATES, range_buckets(draft.spark, "seq"))
    seen_seqs = materialize(draft.matching(SEEN_UPDATES, known.select("seq")))
    unseen = anti_join_keys(known, seen_seqs, seen_seqs.count())
    late = unseen.filter("seq < last_seq").withColumn(
        "reason", F.lit("arrived_after_later_update")
    )
    run_in_parallel(
        draft.spark,
        lambda: draft.append(LATE_UPDATES, late),
        lambda: draft.append(SEEN_UPDATES, unseen),
    )


def compare_products_before_and_after(shop: Shop, updates: DataFrame) -> DataFrame:
    """Return every product with its post-update ``new_name``, ``new_price`` and ``new_stock``."""
    latest = get_latest_per_key(updates, ["product_id"], "seq").select(
        "product_id",
        "seq",
        *(
            F.col(source).alias(f"new_{source}")
            for source in _UPDATE_COLUMN_MAP.values()
        ),
    )
    has_no_update = F.col("seq").isNull()
    new_values = {
        f"new_{source}": F.when(has_no_update, F.col(target)).otherwise(
            F.col(f"new_{source}")
        )
        for target, source in _UPDATE_COLUMN_MAP.items()
    }
    return (
        shop.products.join(latest, "product_id", "left")
        .withColumns(new_values)
        .drop("seq")
    )


def apply_pending_updates(pending_updates: DataFrame) -> DataFrame:
    """Return product rows after their pending updates, with ``repriced`` and ``renamed`` flags."""
    latest = {
        target: F.max_by(source, "seq") for target, source in _UPDATE_COLUMN_MAP.items()
    }
    return pending_updates.groupBy(F.col("product_id").alias("id")).agg(
        *(value.alias(target) for target, value in latest.items()),
        F.max("seq").alias("last_seq"),
        (F.count("*") + F.coalesce(F.max("update_count"), F.lit(0))).alias(
            "update_count"
        ),
        F.max_by(F.expr("NOT price <=> currentPrice"), "seq").alias("repriced"),
        F.max_by(F.expr("NOT name <=> old_name"), "seq").alias("renamed"),
    )
