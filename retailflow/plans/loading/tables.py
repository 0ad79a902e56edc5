"""Clean and parse staged extracts into typed rows, without validating primary or foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.cleaning import clean_field, parse_field
from retailflow.functions.formatting import row_text
from retailflow.operators.identifiers import assign_ids
from retailflow.operators.integrity import (
    flag_matches,
    find_duplicate_keys,
    count_rows_per_key,
)
from retailflow.schema import CITIES, ORDER_LINES, Domain, Extract


def clean_fields(raw: DataFrame, extract: Extract) -> DataFrame:
    """Clean every extract field in the staged rows, leaving other columns unchanged."""
    return raw.withColumns({field.name: clean_field(field) for field in extract.fields})


def parse_fields(
    cleaned: DataFrame, extract: Extract, *extra_columns: Column | str
) -> DataFrame:
    """Parse cleaned fields into their typed target columns, followed by ``extra_columns``."""
    return cleaned.select(
        *(parse_field(field).alias(field.target) for field in extract.fields),
        *extra_columns,
    )


def to_typed_rows(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return one typed row per staged row, with unparseable values set to null.

    Strings are never truncated. Columns that are not extract fields are passed through.
    """
    # Spark inlines an id's full expression in the filters it infers from joins, so keep it short.
    non_id_fields = (field for field in extract.fields if field.domain is not Domain.ID)
    cleaned = raw.withColumns(
        {field.name: clean_field(field) for field in non_id_fields}
    )
    return parse_fields(
        cleaned, extract, *(name for name in raw.columns if name not in extract.names)
    )


def with_original(raw: DataFrame, extract: Extract) -> DataFrame:
    """Add an ``original`` struct that preserves the raw row for the quarantine table."""
    return raw.withColumn("original", F.struct(*extract.names))


def get_distinct_cities(customers: DataFrame) -> DataFrame:
    """Return the distinct cities in typed customer rows, one row per zip and spelling."""
    return CITIES.conform(customers).dropna(subset=["zip"]).distinct()


def aggregate_order_lines(units: DataFrame) -> DataFrame:
    """Aggregate typed unit rows into order lines, dropping units without an order or product id."""
    unit_counts = count_rows_per_key(units, ORDER_LINES.key)
    return ORDER_LINES.conform(unit_counts.withColumnRenamed("row_count", "quantity"))


def get_cities_ignoring_case(customers: DataFrame) -> DataFrame:
    """Deduplicate cities like ``get_distinct_cities``, but ignore case and trailing spaces.

    Each row has a representative spelling, the number of spellings, and a flag indicating whether
    its zip still appears in another row.
    """
    normalized_keys = (
        F.lower(F.rtrim(name)).alias(f"{name}_key") for name in ("city", "state")
    )
    deduplicated = (
        get_distinct_cities(customers)
        .groupBy("zip", *normalized_keys)
        .agg(
            F.min(F.struct("city", "state")).alias("shown"),
            F.count("*").alias("spelling_count"),
        )
    )
    conflicting_zips = find_duplicate_keys(deduplicated, "zip").select("zip")
    return flag_matches(
        deduplicated, "zip", conflicting_zips, "still_conflicts"
    ).select(
        "zip", "city_key", "state_key", "shown.*", "spelling_count", "still_conflicts"
    )


def lacks_id(extract: Extract) -> Column:
    """Return the ``is_generated`` flag, true when a cleaned row has no id and needs a new one."""
    return F.isnull(extract.names[0]).alias("is_generated")


def fill_missing_ids(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return each row's source or generated ``id``, with other fields serialized as ``details``.

    New ids are assigned in ``details`` order. Rows whose id is present but unparseable are dropped.
    """
    details = row_text(extract.names[1:]).alias("details")
    rows = parse_fields(clean_fields(raw, extract), extract, lacks_id(extract), details)
    rows = rows.select("id", "is_generated", "details")
    return assign_ids(rows, "id", ["details"], missing=F.col("is_generated")).dropna(
        subset=["id"]
    )
