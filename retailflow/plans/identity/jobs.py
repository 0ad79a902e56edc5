"""Jobs that detect duplicate customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.identity import matching
from retailflow.sources.inputs import Inputs


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the same zip whose names are within an edit distance of one."""
    return matching.find_near_duplicates(Inputs(spark, data_dir).shop)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records transitively linked by matching email, or by name and birthdate."""
    return matching.resolve_identity_groups(Inputs(spark, data_dir).shop)
