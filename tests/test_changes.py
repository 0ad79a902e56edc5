"""Test that change feeds match a row-by-row replay regardless of batching, and are idempotent."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

import pytest

from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.plans.buyers.jobs import (
    buyers_after_delete,
    buyers_after_insert,
    ensure_dataset_with_report,
)
from retailflow.plans.buyers.report import BUYERS_REPORT, register_live_view
from retailflow.plans.changes import jobs, lines
from retailflow.plans.changes.products import LATE_UPDATES
from retailflow.plans.changes.upkeep import apply_change_feeds
from retailflow.plans.pricing.jobs import price_history
from retailflow.plans.sales.totals import ORDER_TOTALS, order_totals
from retailflow.schema import (
    LINE_CHANGES,
    ORDER_LINES,
    ORDERS,
    PRICE_HISTORY,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from retailflow.sources.inputs import Inputs
from tests.building import make_table_df, write_inputs
from tests.comparison import assert_matches_sql, rows_of

NOON = datetime(2025, 1, 1, 12)


@pytest.fixture(scope="module")
def histories(tmp_path_factory):
    """Write and replay every four-change sequence for existing and missing lines and orders."""
    cases = list(
        product([True, False], [True, False], product(["insert", "delete"], repeat=4))
    )
    line_states = {
        (order_id, 1): (9, None) for order_id, case in enumerate(cases) if case[0]
    }
    known_order_ids = {order_id for order_id, case in enumerate(cases) if case[1]}
    changes = sorted(
        (step * 1000 + order_id, op, order_id, 1, step, NOON)
        for order_id, case in enumerate(cases)
        for step, op in enumerate(case[2])
    )
    data_dir = write_inputs(
        tmp_path_factory.mktemp("histories"),
        products=[(1, None, None, None)],
        orders=[(order_id, None, None, None) for order_id in known_order_ids],
        order_lines=[
            (*line_key, quantity) for line_key, (quantity, _) in line_states.items()
        ],
        line_changes=changes,
    )
    applied_seqs = set()
    for seq, op, order_id, product_id, quantity, _ in changes:
        if (
            op == "insert"
            and order_id in known_order_ids
            and (order_id, product_id) not in line_states
        ):
            line_states[order_id, product_id] = quantity, seq
            applied_seqs.add(seq)
        elif op == "delete" and line_states.pop((order_id, product_id), None):
            applied_seqs.add(seq)
    return (
        data_dir,
        changes,
        applied_seqs,
        sorted((*line_key, *state) for line_key, state in line_states.items()),
    )


def test_verdicts_match_replay(spark, histories):
    data_dir, _, applied_seqs, _ = histories
    verdicts = jobs.validate_line_changes(spark, data_dir).collect()
    assert {row.seq for row in verdicts if row.verdict == "applied"} == applied_seqs


@pytest.mark.parametrize(
    "batches", [[{0, 1, 2, 3}], [{3}, {0, 2}, {1, 3}], [{1}, {2, 3}, {0}]]
)
def test_lines_and_verdicts_match_replay_regardless_of_batching(
    spark, histories, tmp_path, batches
):
    data_dir, changes, applied_seqs, final_lines = histories
    dataset = Inputs(spark, data_dir).dataset(
        str(tmp_path), ORDERS, PRODUCTS, ORDER_LINES
    )
    for steps in batches:
        draft = dataset.draft()
        draft.create(lines.QUARANTINED_LINE_CHANGES)
        batch = [change for change in changes if change[0] // 1000 in steps]
        lines.merge_line_changes(draft, make_table_df(spark, LINE_CHANGES, batch))
        draft.publish()
    assert sorted(dataset.current().read(lines.TRACKED_LINES).collect()) == final_lines
    quarantined = dataset.current().read(lines.QUARANTINED_LINE_CHANGES).collect()
    assert sorted(row.seq for row in quarantined) == [
        seq for seq, *_ in changes if seq not in applied_seqs
    ]


def test_overlapping_batches_keep_derived_tables_in_sync(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    draft = ensure_dataset_with_report(inputs, str(tmp_path)).draft()
    draft.replace(ORDER_TOTALS, order_totals(draft.shop))
    draft.create(PRICE_HISTORY)
    updates_df = inputs.read(PRODUCT_UPDATES)
    apply_change_feeds(draft, product_updates=updates_df.filter("seq < 1e11"))
    apply_change_feeds(draft, inputs.read(LINE_CHANGES), updates_df)
    for table, query_name in [
        (BUYERS_REPORT, "buyers_stream"),
        (ORDER_TOTALS, "order_totals_stream"),
        (PRICE_HISTORY, "price_history"),
    ]:
        assert_matches_sql(
            draft.read(table), get_equivalent_sql(query_name), awkward_dir
        )


def test_update_without_timestamp_is_logged_at_current_time(spark, dataset):
    draft = dataset.draft()
    draft.replace(PRODUCTS, make_table_df(spark, PRODUCTS, [(1, "Mug", Decimal(4), 0)]))
    draft.create(PRICE_HISTORY)
    null_timestamp_df = make_table_df(
        spark, PRODUCT_UPDATES, [(1, 1, "Mug", Decimal(5), 0, None)]
    )
    apply_change_feeds(draft, product_updates=null_timestamp_df)
    logged_at = draft.read(PRICE_HISTORY).first().ts.replace(tzinfo=timezone.utc)
    assert (
        timedelta(0) <= datetime.now(timezone.utc) - logged_at < timedelta(minutes=10)
    )


def test_late_update_is_quarantined_once_and_duplicates_are_ignored(spark, dataset):
    draft = dataset.draft()
    draft.replace(PRODUCTS, make_table_df(spark, PRODUCTS, [(1, "Mug", Decimal(9), 0)]))
    draft.create(PRICE_HISTORY)
    for batch in [1, 3], [1, 2, 4], [2, 3]:
        updates = [(seq, 1, "Mug", Decimal(seq), 0, NOON) for seq in batch]
        apply_change_feeds(
            draft, product_updates=make_table_df(spark, PRODUCT_UPDATES, updates)
        )
    late_updates_df = draft.read(LATE_UPDATES).select(
        "seq", "price", "last_seq", "reason"
    )
    assert late_updates_df.collect() == [(2, 2, 3, "arrived_after_later_update")]
    history_df = draft.read(PRICE_HISTORY).select("id", "oldPrice", "newPrice")
    assert sorted(history_df.collect()) == [(1, 9, 1), (2, 1, 3), (3, 3, 4)]


def test_live_view_reflects_only_published_changes(spark, awkward_dir, tmp_path):
    dataset = ensure_dataset_with_report(Inputs(spark, awkward_dir), str(tmp_path))
    register_live_view(dataset, "live_buyers")
    rows_before = rows_of(spark.table("live_buyers"))
    draft = dataset.draft()
    inserts = [
        (order_id, "insert", order_id, 29, 1, NOON) for order_id in range(251, 260)
    ]
    apply_change_feeds(draft, make_table_df(spark, LINE_CHANGES, inserts))
    assert rows_of(spark.table("live_buyers")) == rows_before
    published_df = draft.publish().read(BUYERS_REPORT)
    assert rows_of(spark.table("live_buyers")) == rows_of(published_df) != rows_before


def test_rejected_changes_are_quarantined(spark, awkward_dir, dataset):
    verdicts = jobs.validate_line_changes(
        spark, awkward_dir, dataset.root.path
    ).collect()
    quarantined = dataset.current().read(lines.QUARANTINED_LINE_CHANGES).collect()
    assert len({row.verdict for row in verdicts}) == 7
    assert sorted((row.seq, row.verdict) for row in quarantined) == sorted(
        (row.seq, row.verdict) for row in verdicts if row.verdict != "applied"
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.merge_line_changes,
        jobs.merge_product_updates,
        price_history,
        buyers_after_insert,
        buyers_after_delete,
    ],
)
def test_reapplying_feed_creates_no_new_version(spark, awkward_dir, dataset, job):
    job(spark, awkward_dir, dataset.root.path)
    version = dataset.current().version
    job(spark, awkward_dir, dataset.root.path)
    assert dataset.current().version == version
