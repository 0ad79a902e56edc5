"""Key-based merge operations: deduplication, upserts, deletes and incremental totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tombstone column that marks a patch row as a delete.
REMOVED_COLUMN = "removed"


def get_latest_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, preserving null values.

    Rows are partially aggregated before the shuffle.
    """
    agg_exprs = (
        f"max_by({name}, {order_by}) AS {name}"
        for name in df.columns
        if name not in key
    )
    return df.groupBy(*key).agg(*map(F.expr, agg_exprs))


def apply_patch(target: DataFrame, patch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``patch`` into ``target`` and delete the rows it marks as ``removed``.

    Keys must be unique in ``patch``.
    """
    upserts = (
        patch.filter(f"NOT {REMOVED_COLUMN}")
        if REMOVED_COLUMN in patch.columns
        else patch
    )
    unchanged = target.join(patch, list(key), "left_anti")
    return unchanged.selectExpr(target.columns).union(
        upserts.selectExpr(target.columns)
    )


def find_new_rows(df: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct rows whose key is not in ``target``, using null-safe key equality."""
    join_key = F.struct(*key).alias("_key")
    incoming = df.distinct().select("*", join_key)
    # Filter the target keys first so that a small batch can be checked without shuffling the table.
    existing_keys = target.select(join_key).join(incoming, "_key", "left_semi")
    return incoming.join(existing_keys, "_key", "left_anti").drop("_key")


def add_to_totals(
    increments: DataFrame, totals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, summing every non-key column."""
    affected_totals = totals.join(increments, list(key), "left_semi")
    sums = (F.sum(name).alias(name) for name in totals.columns if name not in key)
    return increments.unionByName(affected_totals).groupBy(*key).agg(*sums)
