"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def rows_of(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_task_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a tolerance for floats."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result_df.dtypes == list(
            zip(relation.columns, expected_types, strict=True)
        )
        expected = relation.fetchall()
    actual = [tuple(row) for row in result_df.collect()]

    def drop_floats(row: tuple) -> tuple:
        return tuple(value for value in row if not isinstance(value, float))

    actual_counts = Counter(map(drop_floats, actual))
    expected_counts = Counter(map(drop_floats, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{data_dir}: surplus {unexpected[:3]}, missing {missing[:3]}"
    if "double" in expected_types:
        expected_by_key = {drop_floats(row): row for row in expected}
        for row in actual:
            for value, expected_value in zip(
                row, expected_by_key[drop_floats(row)], strict=True
            ):
                assert value == expected_value or value == pytest.approx(
                    expected_value, rel=1e-9
                ), row


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()
