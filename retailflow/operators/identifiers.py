"""Deterministic id generation for rows that have no id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.ordered import with_window_measures, row_number
from retailflow.workspace import materialize


def assign_ids(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    missing: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids to rows without one, starting after the maximum id (or at 1).

    The ``missing`` predicate selects these rows and defaults to a null id. Ids follow ``order_by``,
    so they are independent of row order and partitioning as long as only identical rows tie. The
    job fails if an id would overflow the 64-bit range.
    """
    missing = F.col(id_column).isNull() if missing is None else missing
    # Add a tiebreaker so that a large group of identical rows can be numbered in parallel.
    pending = materialize(
        df.filter(missing).withColumn("_copy", F.monotonically_increasing_id())
    )
    numbered = with_window_measures(
        pending, [], [*order_by, "_copy"], _number=row_number()
    )
    generated = numbered.withColumn(
        id_column, offset_from_max_id(df, id_column, F.col("_number"))
    )
    return df.filter(~missing).unionByName(generated.select(df.columns))


def offset_from_max_id(df: DataFrame, id_column: str, offset: Column) -> Column:
    """Return the maximum id in ``df`` (0 if there is none) plus ``offset``."""
    max_id = df.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    return F.coalesce(
        F.try_add(max_id, offset), F.raise_error(f"{id_column} would pass 2^63-1")
    )
