"""Streaming ingestion that cleans and loads extract rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.integrity import any_null, flag_matches
from retailflow.operators.merge import add_to_totals, find_new_rows
from retailflow.plans.changes.lines import TRACKED_LINES, upsert_lines
from retailflow.plans.loading.tables import (
    aggregate_order_lines,
    to_typed_rows,
    with_original,
)
from retailflow.schema import (
    ORDER_EXTRACT,
    ORDER_LINES,
    ORDERS,
    UNIT_EXTRACT,
    Extract,
    Table,
)
from retailflow.session import run_in_parallel
from retailflow.sources.dataset import Dataset, Draft, range_buckets
from retailflow.streaming.runner import AVAILABLE_NOW, Trigger, start_dataset_stream
from retailflow.workspace import materialize

# Unlike the orders table, this keeps every distinct row per id, and orders of unknown customers.
ARRIVED_ORDERS = Table(
    "arrived_orders", {**ORDERS.columns, "is_orphan": "boolean"}, tuple(ORDERS.columns)
)


def ingest_units(
    dataset: Dataset, raw_units: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Add incoming units to the order line quantities; quarantine rows with a missing key."""

    def upsert_quantities(draft: Draft, units_df: DataFrame) -> None:
        incoming_df = materialize(
            aggregate_order_lines(to_typed_rows(units_df, UNIT_EXTRACT))
        )
        draft.create(TRACKED_LINES, range_buckets(draft.spark, "order_id"))
        existing_df = draft.matching(ORDER_LINES, incoming_df.select(*ORDER_LINES.key))
        upsert_lines(draft, add_to_totals(incoming_df, existing_df, ORDER_LINES.key))

    def apply_batch(draft: Draft, units_df: DataFrame) -> None:
        run_in_parallel(
            draft.spark,
            lambda: upsert_quantities(draft, units_df),
            lambda: _quarantine_missing_keys(draft, units_df, UNIT_EXTRACT),
        )

    return start_dataset_stream(
        dataset, "ingest_units", raw_units, apply_batch, trigger
    )


def ingest_orders(
    dataset: Dataset,
    raw_orders: DataFrame,
    customer_ids: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean, deduplicate and append incoming order rows; quarantine those without an id.

    An order is flagged ``is_orphan`` if it references a customer missing from ``customer_ids``,
    which must be a single column of distinct values.
    """

    def apply_batch(draft: Draft, orders_df: DataFrame) -> None:
        valid_df = to_typed_rows(orders_df, ORDER_EXTRACT).dropna(subset=["id"])
        draft.create(ARRIVED_ORDERS, range_buckets(draft.spark, "id"))
        existing_df = draft.matching(ARRIVED_ORDERS, valid_df.select("id"))
        new_df = find_new_rows(valid_df, existing_df, ARRIVED_ORDERS.key)
        flagged_df = flag_matches(new_df, "customer_id", customer_ids, "known")
        is_orphan = F.col("customer_id").isNotNull() & ~F.col("known")
        run_in_parallel(
            draft.spark,
            lambda: draft.append(
                ARRIVED_ORDERS, flagged_df.withColumn("is_orphan", is_orphan)
            ),
            lambda: _quarantine_missing_keys(draft, orders_df, ORDER_EXTRACT),
        )

    return start_dataset_stream(
        dataset, "ingest_orders", raw_orders, apply_batch, trigger
    )


def _quarantine_missing_keys(draft: Draft, raw_df: DataFrame, extract: Extract) -> None:
    typed_df = to_typed_rows(with_original(raw_df, extract), extract)
    missing_key_df = typed_df.filter(any_null(extract.target.key))
    draft.append(
        extract.quarantine,
        missing_key_df.selectExpr("original.*", "'missing_key' AS outcome"),
    )
