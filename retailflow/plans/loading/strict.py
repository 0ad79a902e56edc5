"""A full refresh that publishes a delivery only if it satisfies all constraints."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.csv_fields import PLAIN_CSV, CsvDialect
from retailflow.operators.identifiers import assign_ids
from retailflow.operators.joins import union_all
from retailflow.plans.loading.tables import aggregate_order_lines, get_distinct_cities
from retailflow.plans.quality.constraints import (
    explode_errors,
    find_table_violations,
    parse_with_errors,
)
from retailflow.schema import (
    CITIES,
    CUSTOMER_EXTRACT,
    EXTRACTS,
    ORDER_LINES,
    PRICE_HISTORY,
    SHOP_TABLES,
    TYPED_TABLES,
    UNIT_EXTRACT,
    Delivery,
    Extract,
)
from retailflow.session import run_in_parallel
from retailflow.sources.csv_extracts import (
    ORIGIN_COLUMNS,
    read_extract_lines,
    stage_extract,
)
from retailflow.sources.dataset import Dataset, Draft
from retailflow.workspace import materialize, temporary_tables, write_table


@dataclass(frozen=True)
class RebuildReport:
    """Result of a refresh. Both tables are saved under ``<root>/reports``, published or not."""

    published: bool
    table_sizes: DataFrame
    """``table_name``, ``row_count`` and ``null_cells`` of the six tables."""
    violations: DataFrame
    """``problem``, ``location``, ``value`` and ``row_count`` of each constraint violation."""


def rebuild_from_folder(
    spark: SparkSession,
    extract_folder: str,
    root: str,
    dialect: CsvDialect = PLAIN_CSV,
    *,
    multiline: bool = True,
) -> RebuildReport:
    """Refresh the dataset at ``root`` from a folder of CSV files; see ``rebuild_from_lines``."""
    with temporary_tables(spark):
        lines = read_extract_lines(spark, extract_folder, dialect, multiline=multiline)
        return rebuild_from_lines(lines, Dataset(spark, root), dialect)


def rebuild_from_lines(
    lines: DataFrame,
    dataset: Dataset,
    dialect: CsvDialect = PLAIN_CSV,
    derive: Callable[[Draft], None] | None = None,
) -> RebuildReport:
    """Atomically replace the whole dataset with the six tables built from these CSV lines.

    Missing ids are generated in file and line order. On any type, length, uniqueness or foreign
    key violation, the previous version stays current. Otherwise the ``derive`` callback may add
    tables, which are published together with the six.
    """
    spark = dataset.spark
    draft = dataset.draft(from_scratch=True)
    report_dir = f"{dataset.root.path}/reports/{draft.version:010d}-{uuid.uuid4().hex}"
    try:
        with temporary_tables(spark):
            *parsed, _ = run_in_parallel(
                spark,
                *(
                    partial(_load_extract, draft, lines, extract, dialect)
                    for extract in EXTRACTS
                ),
                lambda: draft.replace(PRICE_HISTORY, PRICE_HISTORY.empty(spark)),
            )
            delivery = dict(zip(EXTRACTS, parsed))
            table_sizes, violations = run_in_parallel(
                spark,
                lambda: write_table(
                    _compute_table_stats(draft), f"{report_dir}/table_sizes"
                ),
                lambda: write_table(
                    _find_violations(draft, delivery), f"{report_dir}/violations"
                ),
            )
        is_valid = violations.isEmpty()
        if is_valid:
            if derive:
                derive(draft)
            draft.publish()
        return RebuildReport(is_valid, table_sizes, violations)
    finally:
        draft.discard()


def _load_extract(
    draft: Draft, lines: DataFrame, extract: Extract, dialect: CsvDialect
) -> DataFrame:
    """Write the tables for one extract and return its typed rows with their validation errors."""
    origin_columns = () if extract is UNIT_EXTRACT else ORIGIN_COLUMNS
    rows = materialize(
        parse_with_errors(
            stage_extract(lines, extract, dialect), extract, *origin_columns
        )
    )
    if extract is UNIT_EXTRACT:
        draft.replace(extract.target, aggregate_order_lines(rows))
    else:
        draft.replace(extract.target, assign_ids(rows, "id", ORIGIN_COLUMNS))
    if extract is CUSTOMER_EXTRACT:
        draft.replace(CITIES, get_distinct_cities(rows))
    return rows


def _find_violations(draft: Draft, delivery: Delivery) -> DataFrame:
    location = F.concat_ws(".", "source_table", "column_name").alias("location")
    invalid_values = (
        explode_errors(delivery)
        .groupBy("problem", location, F.col("bad_value").alias("value"))
        .agg(F.count("*").alias("row_count"))
    )
    return invalid_values.unionByName(
        find_table_violations(SHOP_TABLES, draft.read, unique=[ORDER_LINES])
    )


def _compute_table_stats(draft: Draft) -> DataFrame:
    return union_all(
        draft.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum(F.count("*") - F.count(name) for name in table.columns).alias(
                "null_cells"
            ),
        )
        for table in TYPED_TABLES
    )
