"""Data quality audit of the typed tables after loads, merges and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.json_text import record
from retailflow.operators.joins import union_all
from retailflow.plans.quality.constraints import find_table_violations
from retailflow.schema import (
    EXTRACTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    Table,
)
from retailflow.shop import Shop

# Values that pass the constraints but distort reports, as (table, column, problem, condition).
PLAUSIBILITY_RULES = (
    (PRODUCTS, "currentPrice", "no_price", "currentPrice IS NULL OR currentPrice <= 0"),
    (PRODUCTS, "availableQuantity", "negative_stock", "availableQuantity < 0"),
    (ORDERS, "datePlaced", "undated", "datePlaced IS NULL"),
    (ORDERS, "dateShipped", "shipped_before_placed", "dateShipped < datePlaced"),
    (ORDER_LINES, "quantity", "no_units", "quantity IS NULL OR quantity <= 0"),
)

_MAX_LENGTHS = {
    field.target: field.max_length
    for extract in EXTRACTS
    for field in extract.fields
    if field.max_length
}


def audit_tables(shop: Shop) -> DataFrame:
    """Return each detected ``problem`` with its ``location`` and affected row count."""
    key_violations = find_table_violations(SHOP_TABLES, shop.read).groupBy(
        "problem", "location"
    )
    row_problems = (
        _count_row_problems(shop.read(table), table) for table in SHOP_TABLES
    )
    counts = union_all(
        [key_violations.agg(F.sum("row_count").alias("row_count")), *row_problems]
    )
    return counts.filter("row_count > 0")


def _count_row_problems(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of a table's row-level rules in a single pass."""
    rules = [(name, "missing_key", f"{name} IS NULL") for name in table.key]
    rules += [
        (name, "too_long", f"length({name}) > {_MAX_LENGTHS[name]}")
        for name in table.columns
        if name in _MAX_LENGTHS
    ]
    rules += [rule for rule_table, *rule in PLAUSIBILITY_RULES if rule_table is table]
    counts = (
        record(
            problem=F.lit(problem),
            location=F.lit(f"{table.name}.{name}"),
            row_count=F.count_if(F.expr(condition)),
        )
        for name, problem, condition in rules
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
