"""Loading jobs. Jobs that write take the dataset's ``root``, which defaults to a new folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.csv_fields import BACKSLASH_CSV, PLAIN_CSV, CsvDialect
from retailflow.functions.formatting import format_zip, row_text
from retailflow.operators.joins import union_all
from retailflow.plans.changes.lines import LINES_BY_ORDER, copy_lines_by_order
from retailflow.plans.loading import deliveries, screening, strict, tables
from retailflow.schema import (
    CITIES,
    CSV_LINES,
    CUSTOMER_EXTRACT,
    CUSTOMERS,
    EXTRACTS_WITH_IDS,
    ORDER_EXTRACT,
    ORDER_LINES,
    ORDERS,
    PRODUCT_EXTRACT,
    PRODUCTS,
    SHOP_TABLES,
    UNIT_EXTRACT,
    Extract,
    Table,
)
from retailflow.session import run_in_parallel
from retailflow.sources.csv_extracts import stage_all_extracts
from retailflow.sources.escaped_csv import read_escaped_csv, write_escaped_csv
from retailflow.sources.inputs import Inputs
from retailflow.workspace import new_temp_path


def stage_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lines of a CSV delivery into string fields, skipping headers and blank lines."""
    return stage_all_extracts(Inputs(spark, data_dir).read(CSV_LINES))


def stage_escaped_csv(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    dialect: CsvDialect = BACKSLASH_CSV,
) -> DataFrame:
    """Write the customer extract to ``folder`` as escaped CSV and read it back as staged rows."""
    folder = folder or new_temp_path(spark, "escaped-csv")
    write_escaped_csv(Inputs(spark, data_dir).raw(CUSTOMER_EXTRACT), folder, dialect)
    return read_escaped_csv(spark, folder, CUSTOMER_EXTRACT.staged, dialect)


def load_cities(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer extract's distinct (zip, city, state) rows to the cities table."""
    customers = _read_typed_extract(spark, data_dir, CUSTOMER_EXTRACT)
    return _publish_table(
        spark, data_dir, root, CITIES, tables.get_distinct_cities(customers)
    )


def load_cities_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer extract's cities, deduplicated ignoring case and trailing spaces."""
    return tables.get_cities_ignoring_case(
        _read_typed_extract(spark, data_dir, CUSTOMER_EXTRACT)
    )


def load_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer extract as typed rows, one per staged row."""
    return _publish_table(
        spark,
        data_dir,
        root,
        CUSTOMERS,
        _read_typed_extract(spark, data_dir, CUSTOMER_EXTRACT),
    )


def load_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the product extract as typed rows with exact prices and stock counts."""
    return _publish_table(
        spark,
        data_dir,
        root,
        PRODUCTS,
        _read_typed_extract(spark, data_dir, PRODUCT_EXTRACT),
    )


def load_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the order extract as typed rows, parsing all three supported date formats."""
    return _publish_table(
        spark,
        data_dir,
        root,
        ORDERS,
        _read_typed_extract(spark, data_dir, ORDER_EXTRACT),
    )


def load_order_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the unit extract into order lines with quantities and write them."""
    units = _read_typed_extract(spark, data_dir, UNIT_EXTRACT)
    return _publish_table(
        spark, data_dir, root, ORDER_LINES, tables.aggregate_order_lines(units)
    )


def assign_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give customers, products and orders that lack an id a repeatable one above the largest."""
    inputs = Inputs(spark, data_dir)

    def fill_extract_ids(extract: Extract) -> DataFrame:
        source_table = F.lit(extract.staged.name).alias("source_table")
        return tables.fill_missing_ids(inputs.raw(extract), extract).select(
            source_table, "*"
        )

    return union_all(
        run_in_parallel(
            spark,
            *(partial(fill_extract_ids, extract) for extract in EXTRACTS_WITH_IDS),
        )
    )


def rebuild_dataset(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh all six tables from a CSV delivery, or none if it violates a constraint.

    Reads the delivery from the CSV lines table. Use ``strict.rebuild_from_folder`` to read files.
    """
    inputs = Inputs(spark, data_dir)
    report = strict.rebuild_from_lines(inputs.read(CSV_LINES), inputs.dataset(root))
    return report.table_sizes.withColumn("published", F.lit(report.published))


def rebuild_with_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh all tables from the valid rows, quarantine the rest, and count the outcomes."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root).draft(from_scratch=True)
    screening.write_with_quarantine(draft, inputs.delivery())
    return screening.count_outcomes(draft.publish())


def rebuild_with_coercion(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh all tables, truncating long strings and coercing invalid numbers and dates."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root).draft(from_scratch=True)
    screening.write_with_quarantine(draft, inputs.delivery(), coerce=True)
    return screening.count_coercions(draft.publish())


def rebuild_from_multiline_csv(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the extracts as CSV files with quoted line breaks, then refresh all tables from them.

    Invalid records are quarantined. Returns each published row as a string, for comparing loads.
    """
    inputs, folder = Inputs(spark, data_dir), folder or new_temp_path(spark, "extracts")
    write_actions = (
        partial(write_escaped_csv, raw, f"{folder}/{extract.kind}", PLAIN_CSV)
        for extract, raw in inputs.delivery().items()
    )
    run_in_parallel(spark, *write_actions)
    snapshot = screening.rebuild_from_folder(
        spark, folder, inputs.dataset(root).root.path
    )

    def serialize_rows(table: Table) -> DataFrame:
        values = (
            format_zip() if name == "zip" else F.col(name) for name in table.columns
        )
        serialized = row_text(value.cast("string") for value in values).alias(
            "row_text"
        )
        return snapshot.read(table).select(
            F.lit(table.name).alias("table_name"), serialized
        )

    return union_all(map(serialize_rows, SHOP_TABLES))


def append_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the order extract to the orders table, rejecting primary and foreign key violations.

    Orders may reference existing customers or those in the same delivery. Returns the full table.
    """
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root, ORDERS, CUSTOMERS).draft()
    existing = draft.read(ORDERS).withColumn("appended", F.lit(False))
    incoming_customer_ids = _read_typed_extract(
        spark, data_dir, CUSTOMER_EXTRACT
    ).select("id")
    customer_ids = draft.read(CUSTOMERS).select("id").union(incoming_customer_ids)
    appended = deliveries.append_orders(draft, inputs.raw(ORDER_EXTRACT), customer_ids)
    draft.publish()
    return existing.unionByName(appended.withColumn("appended", F.lit(True)))


def upsert_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the customer extract into the customers table and return the merged table."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.dataset(root, CUSTOMERS).draft()
    changes = deliveries.upsert_customers(draft, inputs.raw(CUSTOMER_EXTRACT))
    merged = draft.publish().read(CUSTOMERS)
    return merged.join(changes, "id", "left").fillna({"change_kind": "unchanged"})


def _read_typed_extract(
    spark: SparkSession, data_dir: str, extract: Extract
) -> DataFrame:
    return tables.to_typed_rows(Inputs(spark, data_dir).raw(extract), extract)


def _publish_table(
    spark: SparkSession, data_dir: str, root: str | None, table: Table, rows: DataFrame
) -> DataFrame:
    draft = Inputs(spark, data_dir).dataset(root).draft()
    draft.replace(table, rows)
    if table == ORDER_LINES and LINES_BY_ORDER in draft:
        copy_lines_by_order(draft)
    return draft.publish().read(table)
