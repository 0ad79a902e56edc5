"""Jobs that compute approximate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.estimates import sketches
from retailflow.plans.loading.tables import to_typed_rows
from retailflow.schema import UNIT_EXTRACT
from retailflow.sources.inputs import Inputs


def approx_buyers_per_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store buyer sketches per product and year, and merge them into each product's buyer count."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root).draft()
    draft.replace(sketches.BUYER_SKETCHES, sketches.buyer_sketches(inputs.shop))
    return sketches.estimate_buyers(
        inputs.shop, draft.publish().read(sketches.BUYER_SKETCHES)
    )


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per state."""
    return sketches.estimate_order_total_quantiles(Inputs(spark, data_dir).shop)


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products in an extract of sold units before loading it."""
    units = to_typed_rows(Inputs(spark, data_dir).raw(UNIT_EXTRACT), UNIT_EXTRACT)
    return sketches.find_heavy_hitters(units)
