"""Helpers for building small test tables from Python tuples."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from retailflow.schema import (
    CSV_LINES,
    EXTRACTS,
    LINE_CHANGES,
    PRODUCT_UPDATES,
    SHOP_TABLES,
    Table,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,0)": pa.decimal128(5, 0),
    "decimal(6,2)": pa.decimal128(6, 2),
}
STAGED_TABLES = [extract.staged for extract in EXTRACTS]
INPUT_TABLES = (*SHOP_TABLES, *STAGED_TABLES, CSV_LINES, LINE_CHANGES, PRODUCT_UPDATES)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def frame(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    return make_table_df(spark, Table("rows", columns), rows)


def write_parquet(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_inputs(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write every input table to ``folder`` and return its path. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        prefix = "shop_" if table in SHOP_TABLES else ""
        write_parquet(
            folder / f"{prefix}{table.name}.parquet", table, rows.pop(table.name, [])
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)
