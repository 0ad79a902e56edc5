"""Test that jobs avoid unnecessary scans, shuffles and rewrites."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from retailflow.catalog import get_all_jobs
from retailflow.operators import joins
from retailflow.plans.buyers.jobs import ensure_dataset_with_report
from retailflow.plans.buyers.report import (
    BUYERS_REPORT,
    lookup_report_rows,
    store_report,
)
from retailflow.plans.changes.lines import QUARANTINED_LINE_CHANGES
from retailflow.plans.changes.upkeep import apply_change_feeds, partition_for_changes
from retailflow.plans.sales.totals import ORDER_TOTALS, order_totals
from retailflow.schema import (
    CUSTOMERS,
    LINE_CHANGES,
    ORDER_LINES,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from retailflow.sources.dataset import Snapshot
from retailflow.sources.inputs import Inputs
from tests.building import make_table_df
from tests.comparison import get_final_plan


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_csv_extracts", 0),
        ("check_domains", 0),
        ("profile_extracts", 2),
        ("approx_hot_products", 2),
        ("order_totals", 4),
        ("product_buyers", 7),
    ],
)
def test_shuffle_count_with_auto_broadcast_disabled(
    spark, configure, awkward_dir, name, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(get_all_jobs()[name](spark, awkward_dir))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Broadcast|Cartesian", plan)


def test_scans_prune_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(get_all_jobs()["product_buyers"](spark, awkward_dir))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(re.findall(r"(\w+):", scan) for scan in scans) == [
        ["id", "customer_id"],
        ["id", "firstName", "lastName"],
        ["id", "name"],
        ["order_id", "product_id"],
    ]


def test_lookup_prunes_files_and_refresh_writes_only_changed_products(
    spark, awkward_dir, tmp_path
):
    draft = ensure_dataset_with_report(
        Inputs(spark, awkward_dir), str(tmp_path)
    ).draft()
    stored_files = set(draft.read(BUYERS_REPORT).inputFiles())
    lookup_df = lookup_report_rows(draft, [2])
    assert len(lookup_df.inputFiles()) * 10 <= len(stored_files)
    assert "EqualTo(productID,2)" in get_final_plan(lookup_df)

    insert = (1, "insert", 251, 29, 1, datetime(2025, 1, 1))
    apply_change_feeds(draft, make_table_df(spark, LINE_CHANGES, [insert]))
    new_files = set(draft.read(BUYERS_REPORT).inputFiles()) - stored_files
    assert [row.productID for row in spark.read.parquet(*new_files).collect()] == [29]


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def track_opened_folders(monkeypatch) -> set[str]:
    opened, scan = set(), Snapshot._scan
    monkeypatch.setattr(
        Snapshot, "_scan", lambda *args: opened.update(args[2]) or scan(*args)
    )
    return opened


def test_single_line_change_limits_shuffle_and_scans_on_large_dataset(
    spark, dataset, configure, monkeypatch
):
    ids_df = spark.range(0, 2_000_000, 10)
    draft = dataset.draft()
    draft.replace(
        CUSTOMERS, ids_df.selectExpr("id", "'Al' AS firstName", "'Ng' AS lastName")
    )
    draft.replace(ORDERS, ids_df.selectExpr("id", "id AS customer_id"))
    draft.replace(
        ORDER_LINES, ids_df.selectExpr("id AS order_id", "id DIV 20 AS product_id")
    )
    draft.replace(PRODUCTS, spark.range(100_000))
    partition_for_changes(draft)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    start_bytes = get_shuffle_write_bytes(spark)
    store_report(draft)
    post_build_bytes = get_shuffle_write_bytes(spark)

    opened = track_opened_folders(monkeypatch)
    apply_change_feeds(
        draft, make_table_df(spark, LINE_CHANGES, [(1, "insert", 50, 0, 1, None)])
    )
    assert (
        get_shuffle_write_bytes(spark) - post_build_bytes
        < 5_000
        < (post_build_bytes - start_bytes) / 1000
    )
    # One of the 16 partition folders in each of five tables, plus three written by the batch.
    assert len(opened) == 8
    assert (
        lookup_report_rows(draft, [0]).first().customers
        == "0 Al Ng, 10 Al Ng, 50 Al Ng"
    )


def test_line_and_price_changes_update_totals_without_full_scan(
    spark, dataset, monkeypatch
):
    ids_df = spark.range(0, 4_000_000, 1000)
    draft = dataset.draft()
    product_expr = "explode(array(id DIV 1000, id DIV 1000 + 1)) AS product_id"
    draft.replace(ORDERS, ids_df)
    draft.replace(
        ORDER_LINES, ids_df.selectExpr("id AS order_id", product_expr, "1 AS quantity")
    )
    draft.replace(PRODUCTS, spark.range(4001).selectExpr("id", "2 AS currentPrice"))
    draft.replace(ORDER_TOTALS, order_totals(draft.shop))
    partition_for_changes(draft)
    initial_parts = {
        part for name in draft._tables for part in draft._tables[name].parts
    }

    opened = track_opened_folders(monkeypatch)
    apply_change_feeds(
        draft,
        make_table_df(spark, LINE_CHANGES, [(1, "insert", 5000, 0, 3, None)]),
        make_table_df(spark, PRODUCT_UPDATES, [(1, 0, "Mug", Decimal(10), 0, None)]),
    )
    # One partition folder from each order lines layout: by product and by order.
    assert sum("order_lines" in folder for folder in opened & initial_parts) == 2
    changed_totals = draft.read(ORDER_TOTALS).filter("order_total <> 4")
    assert sorted(changed_totals.collect()) == [(0, 2, 12), (5000, 3, 34)]


@pytest.fixture
def large_shop(spark, dataset, configure, monkeypatch):
    """Return a draft with two orders per product, and cap broadcasts at 100 keys."""
    ids_df = spark.range(200_000)
    draft = dataset.draft()
    lines = ids_df.selectExpr(
        "id AS order_id", "id DIV 2 AS product_id", "1 AS quantity"
    )
    draft.replace(
        CUSTOMERS, ids_df.selectExpr("id", "'Al' AS firstName", "'Ng' AS lastName")
    )
    draft.replace(ORDERS, ids_df.selectExpr("id", "id AS customer_id"))
    draft.replace(ORDER_LINES, lines)
    draft.replace(PRODUCTS, spark.range(100_000).selectExpr("id", "2 AS currentPrice"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    return draft


def make_line_inserts(spark, order_ids):
    """Build one order line insert per order, using the order ID as the product ID."""
    return make_table_df(
        spark, LINE_CHANGES, [(n, "insert", n, n, 1, None) for n in order_ids]
    )


def test_batches_over_broadcast_limit_avoid_full_shuffle(spark, large_shop):
    large_shop.create(QUARANTINED_LINE_CHANGES)
    start_bytes = get_shuffle_write_bytes(spark)
    store_report(large_shop)
    post_build_bytes = get_shuffle_write_bytes(spark)
    for order_ids in range(150), range(150, 300):
        apply_change_feeds(large_shop, make_line_inserts(spark, order_ids))
    assert (
        get_shuffle_write_bytes(spark) - post_build_bytes
        < (post_build_bytes - start_bytes) / 5
    )
    assert (
        lookup_report_rows(large_shop, [200]).first().customers
        == "200 Al Ng, 400 Al Ng, 401 Al Ng"
    )
    quarantined_df = large_shop.read(QUARANTINED_LINE_CHANGES).select("seq", "verdict")
    assert quarantined_df.collect() == [(0, "duplicate")]


def test_bulk_changes_update_totals_without_shuffling_unaffected_rows(
    spark, large_shop
):
    start_bytes = get_shuffle_write_bytes(spark)
    large_shop.replace(ORDER_TOTALS, order_totals(large_shop.shop))
    post_build_bytes = get_shuffle_write_bytes(spark)
    updates = [(n, n, "Mug", Decimal(10), 0, None) for n in range(1000, 1150)]
    inserts = make_line_inserts(spark, range(1, 151))
    apply_change_feeds(
        large_shop, inserts, make_table_df(spark, PRODUCT_UPDATES, updates)
    )
    assert (
        get_shuffle_write_bytes(spark) - post_build_bytes
        < (post_build_bytes - start_bytes) / 5
    )
    totals = large_shop.read(ORDER_TOTALS).groupBy("order_total").count()
    assert dict(totals.collect()) == {2: 199_550, 4: 150, 10: 300}
