"""Tests that the buyers report joins on IDs and shuffles names only to build per-product lists."""

from retailflow.plans.buyers.report import build_buyers_report
from retailflow.shop import Shop
from tests.test_plans import get_shuffle_write_bytes


def test_customer_names_are_not_shuffled_with_orders(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    row_count, name_bytes = 10_000, 256
    ids_df = spark.range(row_count)
    name_exprs = (
        "sha2(string(id), 512) AS firstName",
        "sha2(string(-id), 512) AS lastName",
    )
    shop = Shop.of(
        customers=ids_df.selectExpr("id", *name_exprs).localCheckpoint(),
        orders=ids_df.selectExpr("id", "id AS customer_id").localCheckpoint(),
        order_lines=ids_df.selectExpr(
            "id AS order_id", "id AS product_id"
        ).localCheckpoint(),
        products=ids_df.selectExpr("id", "'Mug' AS name"),
    )
    start_bytes = get_shuffle_write_bytes(spark)
    report = build_buyers_report(shop).collect()
    # Names are shuffled twice: to join customers to their order lines, then to group by product.
    assert get_shuffle_write_bytes(spark) - start_bytes < 3 * row_count * name_bytes
    labels = {
        row.customer_id: " ".join(map(str, row)) for row in shop.customers.collect()
    }
    assert {row.productID: row.customers for row in report} == labels
