"""Distinct counts, quantiles and heavy hitters from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_join
from retailflow.plans.sales.totals import order_totals
from retailflow.schema import Table
from retailflow.session import get_parallelism
from retailflow.shop import Shop
from retailflow.workspace import materialize

BUYER_SKETCHES = Table(
    "buyer_sketches", {"product_id": "bigint", "order_year": "int", "buyers": "binary"}
)

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
BUYER_SKETCH_LG_K = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Minimum share of all units for a product to count as a heavy hitter.
HEAVY_HITTER_THRESHOLD = 0.001
# A frequent-items sketch that tracks this many products undercounts by at most 0.025% of all units.
MAX_TRACKED_PRODUCTS = 12_000
UNDERCOUNT_FRACTION = 0.00025


def buyer_sketches(shop: Shop) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per product and order year (null for undated orders).

    Sketches of later orders can be appended to stored ones, since merging deduplicates buyers.
    """
    return shop.purchases.groupBy(
        "product_id", F.year("datePlaced").alias("order_year")
    ).agg(F.hll_sketch_agg("customer_id", BUYER_SKETCH_LG_K).alias("buyers"))


def estimate_buyers(shop: Shop, sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct buyer count by merging any subset of its sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate")
    buyer_counts = sketches.groupBy("product_id").agg(estimate)
    return (
        shop.products.select("product_id")
        .join(buyer_counts, "product_id", "left")
        .fillna(0)
    )


def estimate_order_total_quantiles(shop: Shop) -> DataFrame:
    """Compute the exact count and approximate quantiles of non-null order totals per state."""
    priced_orders = order_totals(shop).filter("order_total IS NOT NULL")
    # Wrap the state in a struct to make the join key null-safe.
    totals = materialize(
        priced_orders.join(shop.located_customers, "customer_id").select(
            F.struct("state").alias("place"), "order_total"
        )
    )
    # The sketch stores doubles, so a second pass recovers the exact decimal for each estimate.
    total_as_double = F.col("order_total").cast("double")
    quantiles = F.percentile_approx(
        total_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = totals.groupBy("place").agg(quantiles.alias("estimates"))
    decimal_quantiles = (
        F.min(
            F.when(total_as_double == F.col("estimates")[index], F.col("order_total"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    by_state = lookup_join(totals, estimates, "place").groupBy(
        F.col("place.state").alias("state")
    )
    return by_state.agg(F.count("*").alias("order_count"), *decimal_quantiles)


def find_heavy_hitters(units: DataFrame) -> DataFrame:
    """Find products with a unit share of about ``HEAVY_HITTER_THRESHOLD`` or more, in one pass.

    Only sketches are shuffled, never product rows. They are merged in two stages, so no task has to
    merge one from every input split. Products just below the threshold may also be returned.
    """
    merge_bucket = F.pmod(
        F.spark_partition_id(), F.lit(get_parallelism(units.sparkSession))
    )
    min_share = HEAVY_HITTER_THRESHOLD - UNDERCOUNT_FRACTION
    max_tracked = F.lit(MAX_TRACKED_PRODUCTS)
    max_heavy_hitters = F.lit(int(1 / min_share) + 1)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_heavy_hitters)
    return (
        units.select("product_id", merge_bucket.alias("lane"))
        .groupBy("lane")
        .agg(partial_sketch.alias("sketch"), F.count("product_id").alias("units"))
        # Group by a constant: a global aggregation would fail in tasks with no sketch to merge.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("units").alias("total_units"))
        .select(F.inline(top_k).alias("product_id", "unit_estimate"), "total_units")
        .filter("product_id IS NOT NULL")
        .filter(F.col("unit_estimate") >= F.col("total_units") * min_share)
    )
