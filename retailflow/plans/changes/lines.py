"""Validate and merge CDC inserts and deletes for order lines.

Changes are applied in ``seq`` order. An insert adds a missing line whose order and product exist,
a delete removes an existing line, and anything else is a no-op. A line's final state is therefore
the first insert after its last delete, which two aggregations find without replaying its history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.integrity import flag_ids
from retailflow.operators.joins import lookup_join
from retailflow.operators.merge import REMOVED_COLUMN, find_new_rows
from retailflow.operators.ordered import with_window_measures, lag
from retailflow.schema import LINE_CHANGES, ORDER_LINES, ORDERS, PRODUCTS, Table
from retailflow.session import run_in_parallel
from retailflow.shop import Shop
from retailflow.sources.dataset import Draft, Snapshot, range_buckets
from retailflow.workspace import materialize

INSERT, DELETE = "insert", "delete"

# ``inserted_seq`` is the change that inserted a line; it is null for lines from the initial load.
TRACKED_LINES = ORDER_LINES.extended(inserted_seq="bigint")
# Changes look up lines by product and totals look them up by order; one layout cannot serve both.
LINES_BY_ORDER = Table("order_lines_by_order", ORDER_LINES.columns, ORDER_LINES.key)
# ``met_loaded`` means the line was unchanged since the initial load when the change arrived.
LINE_CHANGE_LOG = Table(
    "line_change_log",
    {**LINE_CHANGES.columns, "met_loaded": "boolean"},
    (*ORDER_LINES.key, "seq"),
)
QUARANTINED_LINE_CHANGES = Table(
    "quarantine_line_changes",
    {**LINE_CHANGES.columns, "verdict": "string"},
    LINE_CHANGES.key,
)

_LINE_KEY = list(ORDER_LINES.key)
_MIN_SEQ = -(2**63)


def get_requested_inserts(changes: DataFrame) -> DataFrame:
    """Return all inserts deduplicated by ``seq``, whether or not they can be applied."""
    return changes.filter(F.col("op") == INSERT).dropDuplicates(["seq"])


def compute_net_line_changes(shop: Shop, changes: DataFrame) -> DataFrame:
    """Compute the net change to each line, as a patch for ``apply_patch`` or ``upsert``.

    The result has the ``TRACKED_LINES`` columns plus the ``was_stored`` and ``removed`` flags.
    Changes already reflected in the stored lines produce no rows.
    """
    stored_seq = F.col("stored_seq")
    inserted_seq = F.col("inserted_seq")
    deleted_seq = F.col("deleted_seq")
    is_superseded = (deleted_seq >= stored_seq) | (inserted_seq < stored_seq)
    is_new = stored_seq.isNull() & inserted_seq.isNotNull()
    return (
        _get_last_delete_and_next_insert(shop, changes)
        .join(_get_stored_lines(shop, changes), _LINE_KEY, "left")
        .filter(is_superseded | is_new)
        .select(
            *TRACKED_LINES.columns,
            stored_seq.isNotNull().alias("was_stored"),
            inserted_seq.isNull().alias(REMOVED_COLUMN),
        )
    )


def merge_line_changes(draft: Draft, changes: DataFrame) -> DataFrame:
    """Apply changes to the stored order lines, and return the lines written or removed.

    Changes are also appended to a log. Affected lines are recomputed from their full history, so
    the result is independent of late arrivals, duplicates and batch boundaries. If the dataset has
    ``QUARANTINED_LINE_CHANGES``, verdicts are recomputed too, because a late-arriving change can
    cause or reverse a rejection.
    """
    draft.create(LINE_CHANGE_LOG, range_buckets(draft.spark, "order_id"))
    read_matching = partial(draft.matching, at_most=changes.count())

    def read_referenced_ids(table: Table, foreign_key: str) -> DataFrame:
        return read_matching(table, changes.selectExpr(f"{foreign_key} AS id")).select(
            "id"
        )

    # Materialize these lookups: the steps below reuse them, and each one scans a large table.
    change_log, lines, orders, products = run_in_parallel(
        draft.spark,
        lambda: materialize(read_matching(LINE_CHANGE_LOG, changes.select(_LINE_KEY))),
        lambda: materialize(read_matching(TRACKED_LINES, changes.select(_LINE_KEY))),
        lambda: materialize(read_referenced_ids(ORDERS, "order_id")),
        lambda: materialize(read_referenced_ids(PRODUCTS, "product_id")),
    )
    shop = Shop.of(order_lines=lines, orders=orders, products=products)
    well_formed = changes.filter(F.col("op").isin(INSERT, DELETE)).dropna(
        subset=_LINE_KEY
    )
    history = change_log.drop("met_loaded")
    unmodified = lines.filter("inserted_seq IS NULL").selectExpr(
        *_LINE_KEY, "true AS met_loaded"
    )
    new_entries = lookup_join(
        find_new_rows(well_formed, change_log, ["seq"]), unmodified, _LINE_KEY, "left"
    )

    def revalidate_changes() -> None:
        if QUARANTINED_LINE_CHANGES in draft:
            initial_lines = (
                change_log.filter("met_loaded")
                .select(unmodified.columns)
                .union(unmodified)
            )
            initial_shop = shop.replace(order_lines=initial_lines.distinct())
            update_quarantine(
                draft, judge_line_changes(initial_shop, changes.unionByName(history))
            )

    patch, *_ = run_in_parallel(
        draft.spark,
        lambda: upsert_lines(
            draft, compute_net_line_changes(shop, well_formed.unionByName(history))
        ),
        lambda: draft.append(LINE_CHANGE_LOG, new_entries),
        revalidate_changes,
    )
    return patch


def upsert_lines(draft: Draft, lines: DataFrame) -> DataFrame:
    """Upsert into the order lines table, and into ``LINES_BY_ORDER`` if the dataset has it."""
    patch = draft.upsert(TRACKED_LINES, lines)
    if LINES_BY_ORDER in draft:
        draft.upsert(LINES_BY_ORDER, patch)
    return patch


def copy_lines_by_order(draft: Draft) -> None:
    """Write a copy of the order lines, bucketed by ``order_id`` for ``read_lines_for_orders``."""
    draft.replace(
        LINES_BY_ORDER, draft.read(ORDER_LINES), range_buckets(draft.spark, "order_id")
    )


def read_lines_for_orders(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Read the lines of the given orders, with partition pruning if ``LINES_BY_ORDER`` exists."""
    table = LINES_BY_ORDER if LINES_BY_ORDER in snapshot else ORDER_LINES
    return snapshot.matching(table, orders.select("order_id"))


def update_quarantine(draft: Draft, verdicts: DataFrame) -> DataFrame:
    """Sync the quarantine table with ``verdicts`` and return them. Other rows are unchanged."""
    verdicts = materialize(verdicts)
    draft.create(QUARANTINED_LINE_CHANGES, range_buckets(draft.spark, "seq"))
    quarantined = draft.matching(QUARANTINED_LINE_CHANGES, verdicts.select("seq"))
    comparison = verdicts.join(
        quarantined.selectExpr("seq", "verdict AS earlier"), "seq", "left"
    )
    changed = comparison.filter("verdict <> coalesce(earlier, 'applied')")
    draft.upsert(
        QUARANTINED_LINE_CHANGES,
        changed.withColumn(REMOVED_COLUMN, F.col("verdict") == "applied"),
    )
    return verdicts


def judge_line_changes(shop: Shop, changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add a ``verdict``: ``applied``, or the first rejection reason.

    The reasons are ``unknown_op``, ``missing_key``, ``unknown_order``, ``unknown_product``,
    ``duplicate`` (the line already exists) and ``no_such_line``.
    """
    is_insert = F.col("op") == INSERT
    flagged = _flag_foreign_keys(shop, changes.distinct())
    rejection_reason = (
        F.when(~F.col("op").isin(INSERT, DELETE), "unknown_op")
        .when(F.col("order_id").isNull() | F.col("product_id").isNull(), "missing_key")
        .when(is_insert & ~F.col("has_order"), "unknown_order")
        .when(is_insert & ~F.col("has_product"), "unknown_product")
    )
    checked = materialize(
        flagged.select(*changes.columns, rejection_reason.alias("verdict"))
    )

    # Applied or not, a valid insert leaves its line present and a valid delete leaves it absent.
    valid = checked.filter("verdict IS NULL")
    valid = with_window_measures(
        valid, _LINE_KEY, ["seq"], follows_insert=lag(is_insert)
    )
    # Join after the window to reuse its shuffle on the line key.
    valid = valid.join(_get_stored_lines(shop, changes), _LINE_KEY, "left")
    line_exists = F.coalesce("follows_insert", F.isnotnull("stored_seq"))
    verdict = (
        F.when(is_insert != line_exists, "applied")
        .when(is_insert, "duplicate")
        .otherwise("no_such_line")
    )
    invalid = checked.filter("verdict IS NOT NULL")
    return invalid.unionByName(valid.select(*changes.columns, verdict.alias("verdict")))


def _flag_foreign_keys(shop: Shop, changes: DataFrame) -> DataFrame:
    flagged = flag_ids(changes, "order_id", shop.orders.select("order_id"), "has_order")
    return flag_ids(
        flagged, "product_id", shop.products.select("product_id"), "has_product"
    )


def _get_stored_lines(shop: Shop, changes: DataFrame) -> DataFrame:
    """Return the stored lines referenced by ``changes``, with their insert's ``stored_seq``."""
    matched = TRACKED_LINES.conform(shop.lines).join(
        changes.select(_LINE_KEY).distinct(), _LINE_KEY, "semi"
    )
    stored_seq = F.coalesce("inserted_seq", F.lit(_MIN_SEQ))
    return matched.select(*_LINE_KEY, stored_seq.alias("stored_seq"))


def _get_last_delete_and_next_insert(shop: Shop, changes: DataFrame) -> DataFrame:
    deletes = changes.filter(F.col("op") == DELETE).dropna(subset=_LINE_KEY)
    inserts = _flag_foreign_keys(shop, changes.filter(F.col("op") == INSERT))
    inserts = inserts.filter("has_order AND has_product").select(changes.columns)
    last_deletes = deletes.groupBy(_LINE_KEY).agg(F.max("seq").alias("deleted_seq"))
    seq = F.col("seq")
    deleted_seq = F.col("deleted_seq")
    seq_after_delete = F.when(deleted_seq.isNull() | (seq > deleted_seq), seq)
    return (
        lookup_join(inserts.unionByName(deletes), last_deletes, _LINE_KEY, "left")
        .groupBy(_LINE_KEY)
        .agg(
            F.max(deleted_seq).alias("deleted_seq"),
            F.min(seq_after_delete).alias("inserted_seq"),
            F.min_by("quantity", seq_after_delete).alias("quantity"),
        )
    )
