"""Read-only jobs that validate and profile a delivery or the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.quality import audit, constraints, profile
from retailflow.schema import (
    CUSTOMER_EXTRACT,
    EXTRACTS_WITH_IDS,
    ORDER_EXTRACT,
    PRODUCT_UPDATES,
)
from retailflow.sources.inputs import Inputs


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every extract value that violates its declared type or length."""
    return constraints.find_domain_violations(Inputs(spark, data_dir).delivery())


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extract rows that are missing a required id."""
    return constraints.find_required_value_violations(
        Inputs(spark, data_dir).delivery()
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids and zips that would be duplicate primary keys after loading."""
    return constraints.find_primary_key_violations(
        Inputs(spark, data_dir).delivery(*EXTRACTS_WITH_IDS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys that reference missing customers, orders, products or zips."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.read(PRODUCT_UPDATES)
    return constraints.find_foreign_key_violations(
        inputs.delivery(), inputs.shop, updates
    )


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, blank, padded and distinct values of every extract column."""
    return profile.profile_columns(Inputs(spark, data_dir).delivery())


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats in the extracts and how many values would load as null."""
    return profile.profile_date_formats(
        Inputs(spark, data_dir).delivery(CUSTOMER_EXTRACT, ORDER_EXTRACT)
    )


def audit_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the typed tables that violate a constraint or plausibility rule."""
    return audit.audit_tables(Inputs(spark, data_dir).shop)
