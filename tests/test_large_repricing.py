"""Tests that a price change affecting most orders shuffles per-order sums, not order lines."""

from retailflow.operators import joins
from retailflow.plans.sales.totals import ORDER_TOTALS, order_totals, refresh_totals
from retailflow.schema import ORDER_LINES, ORDERS, PRODUCTS
from tests.test_plans import get_shuffle_write_bytes


def test_repricing_best_seller_shuffles_less_than_full_rebuild(
    spark, dataset, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    draft = dataset.draft()
    line_exprs = ("id DIV 20 AS order_id", "id % 20 AS product_id")
    draft.replace(ORDERS, spark.range(10_000))
    draft.replace(
        ORDER_LINES, spark.range(200_000).selectExpr(*line_exprs, "1 AS quantity")
    )
    draft.replace(PRODUCTS, spark.range(20).selectExpr("id", "2 AS currentPrice"))
    start_bytes = get_shuffle_write_bytes(spark)
    draft.replace(ORDER_TOTALS, order_totals(draft.shop))
    bytes_after_build = get_shuffle_write_bytes(spark)

    repriced = draft.upsert(
        PRODUCTS, spark.range(1).selectExpr("id", "5 AS currentPrice")
    )
    refresh_totals(draft, ORDER_LINES.empty(spark), repriced)
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_build
        < (bytes_after_build - start_bytes) / 4
    )
    totals_df = draft.read(ORDER_TOTALS).groupBy("item_count", "order_total").count()
    assert totals_df.collect() == [(20, 43, 10_000)]
