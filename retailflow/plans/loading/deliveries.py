"""Incrementally load a delivery into existing tables.

Rejected rows are appended to the extract's quarantine table and tagged with ``delivery``, a
fingerprint of the delivery's rows. Replaying a delivery does not quarantine its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.integrity import flag_matches, find_duplicate_keys
from retailflow.plans.loading.tables import to_typed_rows, with_original
from retailflow.schema import (
    CUSTOMER_EXTRACT,
    CUSTOMERS,
    ORDER_EXTRACT,
    ORDERS,
    Extract,
    Table,
)
from retailflow.session import run_in_parallel
from retailflow.sources.dataset import Draft
from retailflow.workspace import materialize, temporary_tables

# The extract has no phone numbers, so an upsert neither compares nor updates them.
_CUSTOMER_EXTRACT_COLUMNS = [name for name in CUSTOMERS.columns if name != "phone"]


def get_quarantine_table(extract: Extract) -> Table:
    """Return the extract's quarantine table with a ``delivery`` column, null for full refreshes."""
    return extract.quarantine.extended(delivery="string")


def append_orders(
    draft: Draft, raw_orders: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    """Append and return the orders that satisfy the primary key and customer foreign key.

    ``customer_ids`` is a single-column DataFrame of the ids that orders may reference. Invalid
    rows are quarantined as ``missing_key``, ``existing_key``, ``repeated_key`` or ``orphan``.
    """
    rows = to_typed_rows(with_original(raw_orders, ORDER_EXTRACT), ORDER_EXTRACT)
    flagged = flag_matches(rows, "id", draft.read(ORDERS).select("id"), "stored")
    flagged = flag_matches(
        flagged, "id", find_duplicate_keys(rows, "id").select("id"), "repeated"
    )
    flagged = flag_matches(flagged, "customer_id", customer_ids.distinct(), "known")
    outcome = (
        F.when(F.col("id").isNull(), "missing_key")
        .when(F.col("stored"), "existing_key")
        .when(F.col("repeated"), "repeated_key")
        .when(F.col("customer_id").isNotNull() & ~F.col("known"), "orphan")
    )
    with temporary_tables(draft.spark):
        original = F.when(outcome.isNotNull(), F.col("original")).alias("original")
        validated = materialize(
            flagged.select(*ORDERS.columns, original, outcome.alias("outcome"))
        )
        rejected = validated.filter("outcome IS NOT NULL").select(
            "original.*", "outcome"
        )
        appended, _ = run_in_parallel(
            draft.spark,
            lambda: draft.append(ORDERS, validated.filter("outcome IS NULL")),
            lambda: _quarantine_rows(draft, ORDER_EXTRACT, raw_orders, rejected),
        )
    return appended


def upsert_customers(draft: Draft, raw_customers: DataFrame) -> DataFrame:
    """Insert new customers and update changed ones by id. No rows are deleted.

    Rows without an id (``missing_key``) and all rows of an id with conflicting values
    (``conflicting_rows``) are quarantined. Returns each written row's ``id`` and ``change_kind``.
    """
    rows = to_typed_rows(
        with_original(raw_customers, CUSTOMER_EXTRACT), CUSTOMER_EXTRACT
    )
    existing = draft.read(CUSTOMERS)
    with temporary_tables(draft.spark):
        deduplicated = materialize(rows.select(_CUSTOMER_EXTRACT_COLUMNS).distinct())
        conflicting_ids = find_duplicate_keys(deduplicated, "id").select("id")
        consistent = flag_matches(
            deduplicated, "id", conflicting_ids, "conflicts"
        ).filter("NOT conflicts")
        changed = _get_changed_customers(existing, consistent.dropna(subset=["id"]))

        outcome = F.when(F.col("id").isNull(), "missing_key").otherwise(
            "conflicting_rows"
        )
        rejected = (
            flag_matches(rows, "id", conflicting_ids, "conflicts")
            .filter("id IS NULL OR conflicts")
            .select("original.*", outcome.alias("outcome"))
        )
        upserted, _ = run_in_parallel(
            draft.spark,
            lambda: draft.upsert(CUSTOMERS, changed),
            lambda: _quarantine_rows(draft, CUSTOMER_EXTRACT, raw_customers, rejected),
        )
    change_kind = (
        F.when(F.col("known"), "updated").otherwise("inserted").alias("change_kind")
    )
    return flag_matches(upserted, "id", existing.select("id"), "known").select(
        "id", change_kind
    )


def _quarantine_rows(
    draft: Draft, extract: Extract, raw: DataFrame, rejected: DataFrame
) -> None:
    row_hash = F.xxhash64(F.to_json(F.struct(*extract.names))).cast("decimal(38,0)")
    fingerprint = f"{int(raw.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"
    if (idempotency_key := f"{extract.kind}:delivery:{fingerprint}") not in draft.marks:
        draft.append(
            get_quarantine_table(extract),
            rejected.withColumn("delivery", F.lit(fingerprint)),
        )
        draft.marks[idempotency_key] = draft.version


def _get_changed_customers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    values = F.struct(*_CUSTOMER_EXTRACT_COLUMNS)
    before = existing.select("id", "phone", values.alias("before"))
    return incoming.join(before, "id", "left").filter(
        ~values.eqNullSafe(F.col("before"))
    )
