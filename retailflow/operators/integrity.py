"""Key and referential integrity checks that return violations. Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import build_id_bitmap, lookup_join


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per key, excluding keys that contain a null."""
    # Filter on the count instead of the key so that Spark does not parse the key's text twice.
    counts = df.groupBy(*key).agg(F.count_if(~any_null(key)).alias("row_count"))
    return counts.filter("row_count > 0")


def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``, excluding keys that contain a null."""
    return count_rows_per_key(df, key).filter("row_count > 1")


def find_orphan_keys(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null ``foreign_key`` values that match no parent, with their ``row_count``."""
    existing_keys = parents.select(F.col(parent_key).alias(foreign_key)).distinct()
    return count_rows_per_key(children, [foreign_key]).join(
        existing_keys, foreign_key, "left_anti"
    )


def find_missing_values(df: DataFrame, *required_columns: str) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in required_columns))
    invalid = df.filter(any_null(required_columns))
    return invalid.withColumn("column_name", F.explode(null_columns)).dropna(
        subset=["column_name"]
    )


def flag_matches(df: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Add a ``flag`` for whether ``column`` is in ``values``, a single column of distinct values."""
    lookup = values.toDF(column).withColumn(flag, F.lit(True))
    return lookup_join(df, lookup, column, "left").fillna({flag: False})


def flag_ids(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Like ``flag_matches`` for stored ids, but avoid shuffling ``df`` if they fit in a bitmap."""
    bitmap = build_id_bitmap(df, ids.toDF(column))
    if bitmap is None:
        return flag_matches(df, column, ids, flag)
    return df.join(*bitmap, "left").select(
        *df.columns, F.isnotnull("_word").alias(flag)
    )
