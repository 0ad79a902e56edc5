"""Fulfilment reports on the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.fulfilment import dispatch, waiting
from retailflow.sources.inputs import Inputs


def shipping_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build name and address lines for every unshipped order, numbered in zip order."""
    return dispatch.shipping_labels(Inputs(spark, data_dir).shop)


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each product's stock to unshipped orders, oldest first, and flag which can ship."""
    return dispatch.allocate_stock(Inputs(spark, data_dir).shop)


def delivery_backlog_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the backlog of unshipped orders per zip over time."""
    return waiting.compute_backlog_by_zip(Inputs(spark, data_dir).shop)


def shipping_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from order to shipment per state and month."""
    return waiting.shipping_days_by_state(Inputs(spark, data_dir).shop)
