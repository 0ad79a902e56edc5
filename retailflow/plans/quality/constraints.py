"""Validate extracts against the typed tables' constraints before loading."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.cleaning import breaks_domain
from retailflow.functions.formatting import row_text
from retailflow.functions.json_text import record
from retailflow.operators.integrity import (
    find_orphan_keys,
    find_missing_values,
    find_duplicate_keys,
)
from retailflow.operators.joins import union_all
from retailflow.plans.loading.tables import (
    clean_fields,
    get_distinct_cities,
    parse_fields,
    to_typed_rows,
)
from retailflow.schema import (
    CITIES,
    CUSTOMERS,
    EXTRACTS,
    EXTRACTS_WITH_IDS,
    FOREIGN_KEYS,
    Delivery,
    Extract,
    Field,
    Table,
)
from retailflow.shop import Shop


def check_each_extract(
    delivery: Delivery, check: Callable[[DataFrame, Extract], DataFrame]
) -> DataFrame:
    """Run a check on every extract and union the results, prepending a ``source_table`` column."""
    return union_all(
        check(raw_df, extract).select(
            F.lit(extract.staged.name).alias("source_table"), "*"
        )
        for extract, raw_df in delivery.items()
    )


def describe_invalid_value(field: Field, **overrides: Column | str) -> Column:
    """Build the error struct for an invalid value. ``overrides`` add or replace struct fields."""
    defaults = {
        "column_name": F.lit(field.name),
        "bad_value": field.name,
        "problem": F.lit(field.domain.value),
    }
    return record(**defaults | overrides)


def parse_with_errors(
    raw_df: DataFrame, extract: Extract, *passthrough_cols: str
) -> DataFrame:
    """Return typed rows with ``passthrough_cols`` and ``faults``, which is null for valid rows."""
    flags = {f"{field.name}_unfit": field for field in extract.fields}
    checks = (breaks_domain(field).alias(flag) for flag, field in flags.items())
    text = F.struct(*extract.names).alias("text")
    errors = (
        F.when(
            F.col(flag), describe_invalid_value(field, bad_value=f"text.{field.name}")
        )
        for flag, field in flags.items()
    )
    errors_or_null = F.when(F.expr(" OR ".join(flags)), F.array(*errors))
    parsed = parse_fields(
        clean_fields(raw_df, extract), extract, *passthrough_cols, text, *checks
    )
    return parsed.withColumn("faults", errors_or_null).drop("text", *flags)


def explode_errors(validated: Delivery) -> DataFrame:
    """Return one row per validation error in the output of ``parse_with_errors``."""

    def explode_extract_errors(df: DataFrame, _: Extract) -> DataFrame:
        # For a plain column, Spark would infer a filter that re-evaluates every check.
        return df.select(F.inline(F.array_compact("faults")))

    return check_each_extract(validated, explode_extract_errors)


def find_domain_violations(delivery: Delivery) -> DataFrame:
    """Return one row per value that violates its type or length constraint, in a single pass."""
    return explode_errors(
        {
            extract: parse_with_errors(raw_df, extract)
            for extract, raw_df in delivery.items()
        }
    )


def find_required_value_violations(delivery: Delivery) -> DataFrame:
    """Return the distinct rows missing a required id, per column, with occurrence counts."""

    def check_required(raw_df: DataFrame, extract: Extract) -> DataFrame:
        required_cols = (field.name for field in extract.fields if field.required)
        return (
            find_missing_values(clean_fields(raw_df, extract), *required_cols)
            .groupBy("column_name", row_text(extract.names).alias("row_text"))
            .agg(F.count("*").alias("row_count"))
        )

    return check_each_extract(delivery, check_required)


def find_primary_key_violations(delivery: Delivery) -> DataFrame:
    """Find duplicate ids, and zips that map to multiple cities or states."""
    tables = {
        extract.target.name: to_typed_rows(delivery[extract], extract)
        for extract in EXTRACTS_WITH_IDS
    }
    cities = get_distinct_cities(tables[CUSTOMERS.name])
    tables[CITIES.name] = cities.select(F.col("zip").cast("bigint").alias("id"))
    keys = union_all(
        df.select(F.lit(name).alias("table_name"), F.col("id").alias("key_value"))
        for name, df in tables.items()
    )
    return find_duplicate_keys(keys, "table_name", "key_value")


def find_foreign_key_violations(
    delivery: Delivery, shop: Shop, product_updates: DataFrame
) -> DataFrame:
    """Return the orphan foreign keys for each relationship, with their child row counts."""
    customers, products, orders, units = (
        to_typed_rows(delivery[extract], extract) for extract in EXTRACTS
    )
    orphans_by_relationship = {
        "order_customer": find_orphan_keys(orders, "customer_id", customers, "id"),
        "line_order": find_orphan_keys(units, "order_id", orders, "id"),
        "line_product": find_orphan_keys(units, "product_id", products, "id"),
        "customer_city": find_orphan_keys(shop.customers, "zip", shop.cities, "zip"),
        "update_product": find_orphan_keys(
            product_updates, "product_id", shop.products, "product_id"
        ),
    }
    return union_all(
        orphans.select(
            F.lit(name).alias("relationship"),
            orphans[0].cast("bigint").alias("missing_key"),
            F.col("row_count").alias("child_rows"),
        )
        for name, orphans in orphans_by_relationship.items()
    )


def find_table_violations(
    tables: Sequence[Table],
    read: Callable[[Table], DataFrame],
    unique: Sequence[Table] = (),
) -> DataFrame:
    """Find orphan and duplicate keys in typed tables. Those in ``unique`` skip the duplicate check.

    Each row has a ``problem``, its ``location``, the offending ``value`` and its ``row_count``.
    """

    def format_violations(
        df: DataFrame, problem: str, table: Table, *columns: str
    ) -> DataFrame:
        return df.select(
            F.lit(problem).alias("problem"),
            F.lit(f"{table.name}.{','.join(columns)}").alias("location"),
            F.concat_ws(",", *columns).alias("value"),
            "row_count",
        )

    violations = [
        format_violations(
            find_duplicate_keys(read(table), *table.key),
            "repeated_key",
            table,
            *table.key,
        )
        for table in tables
        if table not in unique
    ]
    violations += [
        format_violations(
            find_orphan_keys(read(child), fk_col, read(parent), *parent.key),
            "orphan",
            child,
            fk_col,
        )
        for child, fk_col, parent in FOREIGN_KEYS
        if child in tables
    ]
    return union_all(violations)
