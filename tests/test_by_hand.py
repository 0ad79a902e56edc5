"""Test reports against hand-computed results on a small synthetic shop dataset."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from retailflow.catalog import get_all_jobs
from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.operators.cooccurrence import MAX_NARROW_WIDTH
from retailflow.session import run_in_parallel
from tests.building import write_inputs
from tests.comparison import assert_matches_sql, rows_of

may = partial(date, 2024, 5)
january = partial(datetime, 2025, 1)
BOSTON, WACO = Decimal(2134), Decimal(76701)

TABLES = {
    "cities": [(BOSTON, "Boston", "MA"), (WACO, "Waco", "TX")],
    "customers": [
        (1, "Ana", "Ruiz", "ana@example.com", "1 Elm St", "4B", None, None, WACO),
        (2, "Ben", "Cho", "ben@example.com", "2 Oak St", " ", None, None, BOSTON),
        (3, "Cy", None, " ", "3 Ash St", None, None, None, BOSTON),
    ],
    "products": [(1, "Mug", Decimal(4), 5), (2, "Lid", None, -1)],
    "orders": [
        (10, may(1), may(4), 2),
        (11, may(4), None, 2),
        (12, may(2), None, 1),
        (13, None, None, 3),
        (14, may(9), may(8), 2),
        (15, may(4), may(4), 3),
    ],
    "order_lines": [
        (10, 1, 1),
        (11, 1, 3),
        (12, 1, 3),
        (13, 1, 1),
        (13, 2, 2),
        (99, 2, 0),
    ],
    "product_updates": [
        (1, 1, "Mug", Decimal(5), 5, january(2)),
        (2, 1, "Mug", Decimal(5), 4, january(3)),
        (3, 1, "Cup", Decimal(3), 4, january(5)),
        (4, 2, "Lid", Decimal(1), 9, january(5)),
    ],
    "line_changes": [
        (1, "insert", 14, 1, 2, january(1)),
        (2, "insert", 15, 1, 7, january(2)),
        (3, "insert", 10, 1, 1, january(3)),
        (4, "delete", 12, 1, None, january(4)),
        (5, "insert", 12, 2, 1, january(4)),
    ],
}
EXPECTED = {
    "allocate_stock": [
        (12, 1, 3, 3, 0, True),
        (11, 1, 3, 2, 1, False),
        (13, 1, 1, 0, 1, False),
        (13, 2, 2, 0, 2, False),
    ],
    "shipping_labels": [
        (11, 2, 1, "Ben Cho", "2 Oak St", "Boston, MA   02134", True),
        (13, 3, 2, None, "3 Ash St", "Boston, MA   02134", False),
        (12, 1, 3, "Ana Ruiz", "1 Elm St #4B", "Waco, TX   76701", True),
    ],
    "delivery_backlog_by_zip": [
        ("02134", may(1), 1, 0, 1),
        ("02134", may(4), 2, 2, 1),
        ("76701", may(2), 1, 0, 1),
    ],
    "shipping_days_by_state": [
        ("MA", may(1), 4, 1, 1, 1.5, 0, 3),
        ("TX", may(1), 1, 1, 0, None, None, None),
    ],
    "price_periods": [
        (1, 1, 4, None, january(2)),
        (1, 2, 5, january(2), january(5)),
        (1, 3, 3, january(5), None),
        (2, 1, None, None, january(5)),
        (2, 2, 1, january(5), None),
    ],
    "inserts_at_price_in_force": [
        (1, 1, 4, 3, 8, 6),
        (2, 1, 5, 3, 35, 21),
        (3, 1, 5, 3, 5, 3),
        (5, 2, None, 1, None, 1),
    ],
    "price_change_response": [
        (1, 1, january(2), 4, 5, 2, 7),
        (3, 1, january(5), 5, 3, 0, 0),
    ],
    "promotion_targets": [
        (1, 1, 2, "ben@example.com", 2, may(4), 4, 3),
        (1, 2, 1, "ana@example.com", 1, may(2), 4, 3),
    ],
    "stale_report_audit": [(1, "Mug", "Cup", 0, 1), (2, "Lid", "Lid", 1, 0)],
    "revenue_by_region": [
        ("zip", "MA", "Boston", "02134", 5, 2, 20),
        ("zip", "TX", "Waco", "76701", 1, 1, 12),
        ("city", "MA", "Boston", None, 5, 2, 20),
        ("city", "TX", "Waco", None, 1, 1, 12),
        ("state", "MA", None, None, 5, 2, 20),
        ("state", "TX", None, None, 1, 1, 12),
        ("all", None, None, None, 6, 3, 32),
    ],
    "largest_documents": [
        ("prod", 1, 1, 4),
        ("prod", 2, 2, 1),
        ("cust", 1, 2, 5),
        ("cust", 2, 3, 4),
        ("cust", 3, 1, 2),
        ("custom1", 1, 2134, 11),
        ("custom1", 2, 76701, 3),
        ("custom2", 1, 1, 8),
        ("custom2", 2, 2, 2),
    ],
    "audit_shop_tables": [
        ("orphan", "order_lines.order_id", 1),
        ("no_units", "order_lines.quantity", 1),
        ("no_price", "products.currentPrice", 1),
        ("negative_stock", "products.availableQuantity", 1),
        ("undated", "orders.datePlaced", 1),
        ("shipped_before_placed", "orders.dateShipped", 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, tmp_path, name):
    result_df = get_all_jobs()[name](spark, write_inputs(tmp_path, **TABLES))
    assert rows_of(result_df) == Counter(EXPECTED[name])


def test_basket_jobs_handle_orders_too_wide_for_pair_expansion(spark, tmp_path):
    """Ten customers each order products 1 to 3, and the first two also order hundreds of others."""
    extra_products = range(100, 110 + MAX_NARROW_WIDTH)
    baskets = {
        order: [1, 2, 3, *(extra_products if order < 2 else [])] for order in range(10)
    }
    data_dir = write_inputs(
        tmp_path,
        customers=[(order, *[None] * 8) for order in baskets],
        products=[(product, None, None, None) for product in baskets[0]],
        orders=[(order, may(1), None, order) for order in baskets],
        order_lines=[
            (order, product, 1) for order in baskets for product in baskets[order]
        ],
    )
    jobs_with_sql = ["bought_together", "product_copurchase_rank"]
    job_names = [*jobs_with_sql, "frequent_product_sets", "recommend_products"]
    job_calls = (partial(get_all_jobs()[name], spark, data_dir) for name in job_names)
    *result_dfs, itemsets_df, recommendations_df = run_in_parallel(spark, *job_calls)
    for name, result_df in zip(jobs_with_sql, result_dfs, strict=True):
        assert_matches_sql(result_df, get_equivalent_sql(name), data_dir)
    assert {row[:3]: row.order_count for row in itemsets_df.collect()} == dict.fromkeys(
        [(1, 2, None), (1, 3, None), (2, 3, None), (1, 2, 3)], 10
    )
    # The best sellers are products 1 to 3 and the first seven extra products.
    assert rows_of(
        recommendations_df.filter("score > 0").select("customer_id", "product_id")
    ) == Counter(
        (customer, product)
        for customer in range(2, 10)
        for product in extra_products[7:17]
    )
