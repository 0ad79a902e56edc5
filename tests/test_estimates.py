"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.plans.estimates import jobs, sketches
from retailflow.sources.inputs import Inputs
from tests.building import write_inputs
from tests.comparison import run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, sample_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def test_buyer_estimates_are_within_tolerance(spark, data_dir):
    summary_sql = get_equivalent_sql("product_purchase_summary")
    exact_counts = dict(
        run_sql(f"SELECT product_id, buyer_count FROM ({summary_sql})", data_dir)
    )
    estimates = dict(jobs.approx_buyers_per_product(spark, data_dir).collect())
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_merged_sketches_match_full_recompute(spark, awkward_dir):
    shop = Inputs(spark, awkward_dir).shop
    earlier_df, later_df = (
        sketches.buyer_sketches(shop.replace(orders=shop.orders.filter(predicate)))
        for predicate in ("order_id < 700", "order_id >= 600")
    )
    merged_df = sketches.estimate_buyers(shop, earlier_df.union(later_df))
    recomputed_df = sketches.estimate_buyers(shop, sketches.buyer_sketches(shop))
    assert dict(merged_df.collect()) == dict(recomputed_df.collect())


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    totals = dict(
        run_sql(
            f"""
            SELECT state, list(order_total ORDER BY order_total)
            FROM ({get_equivalent_sql("order_totals")})
            JOIN ({get_equivalent_sql("located_orders")}) USING (order_id)
            WHERE order_total IS NOT NULL GROUP BY state
            """,
            data_dir,
        )
    )
    rows = jobs.approx_order_total_quantiles(spark, data_dir).collect()
    assert {row.state: row.order_count for row in rows} == {
        s: len(t) for s, t in totals.items()
    }
    for row in rows:
        values = totals[row.state]
        tolerance = 0.005 * row.order_count + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * row.order_count
                <= max_rank + tolerance
            )


def test_quantiles_preserve_totals_beyond_double_precision(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        cities=[(Decimal(1), None, None)],
        customers=[(1, *[None] * 7, Decimal(1))],
        products=[(product_id, None, Decimal("9999.99"), 0) for product_id in range(5)],
        orders=[(1, None, None, 1)],
        order_lines=[(1, product_id, 2**31 - 1) for product_id in range(5)],
    )
    total = Decimal("107374074975817.65")
    assert jobs.approx_order_total_quantiles(spark, data_dir).collect() == [
        (None, 1, *[total] * 3)
    ]


def check_heavy_hitters(rows, units: Counter):
    total = units.total()
    assert {row.total_units for row in rows} == {total}
    estimates = {row.product_id: row.unit_estimate for row in rows}
    assert {
        product for product, count in units.items() if count >= 0.001 * total
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert units[product] >= 0.0005 * total >= abs(estimate - units[product])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "if(id % 1000 < 40, id % 1000, if(id % 2500 < 90, id % 2500, id))"
    units_df = spark.range(0, 400_000, 1, 20).selectExpr(
        f"{product_expr} AS product_id"
    )
    exact_counts = Counter(dict(units_df.groupBy("product_id").count().collect()))
    assert len(exact_counts) > 20 * sketches.MAX_TRACKED_PRODUCTS
    check_heavy_hitters(sketches.find_heavy_hitters(units_df).collect(), exact_counts)
