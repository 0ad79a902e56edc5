"""Window functions over groups of any size.

Spark evaluates each window group in one task, so an unpartitioned window runs in a single task.
This module samples the input to find oversized groups and splits them into contiguous blocks. The
window is evaluated within each block, and a one-row summary per block carries state across block
boundaries. The boundaries affect only how work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from retailflow.session import get_parallelism

BLOCKS_PER_TASK = 2
SAMPLES_PER_BLOCK = 16

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, decomposed so that it can be computed block by block."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function within a single block."""
    summary: Callable[[Column], Column]
    """Aggregates a block into the state that other blocks need, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the state carried into a block from the summaries of the group's other blocks."""
    combine: Callable[[Column, Column], Column]
    """Combines the block-local value with the carry (null if there is none) into the result."""


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number, as a 64-bit integer."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: F.count("*"),
        carry=lambda row_count, block_window: F.sum(row_count).over(
            _preceding_frame(block_window)
        ),
        combine=_null_safe_add,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, treating nulls as 0."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda subtotal, block_window: F.sum(subtotal).over(
            _preceding_frame(block_window)
        ),
        combine=_null_safe_add,
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum non-null value over all preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda block_max, block_window: F.max(block_max).over(
            _preceding_frame(block_window)
        ),
        combine=F.greatest,
    )


def lag(value: Column, first: Column | None = None) -> WindowMeasure:
    """Return a measure for the previous value, even if null. A group's first row gets ``first``."""
    return _offset_measure(value, first, F.lag, F.max_by)


def lead(value: Column, last: Column | None = None) -> WindowMeasure:
    """Return a measure for the next value, even if null. A group's last row gets ``last``."""
    return _offset_measure(value, last, F.lead, F.min_by)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_by``.

    Without keys the whole table is one group. The order is ascending with nulls first; negate a
    numeric column to reverse it. Tied rows stay in one block, so ``order_by`` should be unique per
    group. The input is sampled eagerly and scanned up to twice more, so materialize it if costly.
    """
    sort_cols = {
        f"_order{index}": F.col(column) if isinstance(column, str) else column
        for index, column in enumerate(order_by)
    }
    keyed_df = df.withColumns(sort_cols)
    boundaries = _choose_block_boundaries(keyed_df, keys, list(sort_cols))
    if keys and not boundaries:
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        results = (
            measure.combine(measure.within(window), F.lit(None))
            for measure in measures.values()
        )
        return keyed_df.select(*df.columns, *results).toDF(*df.columns, *measures)

    split_groups = ", ".join(sorted({str(boundary.group) for boundary in boundaries}))
    is_split = F.expr(f"{_group_hash(keys)} IN ({split_groups})" if keys else "true")
    block_df = keyed_df.withColumn(
        _BLOCK_COLUMN,
        F.when(is_split, _block_index(keyed_df, [*keys, *sort_cols], boundaries)),
    )
    window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*sort_cols)
    within = {
        f"_within_{name}": measure.within(window) for name, measure in measures.items()
    }
    # Safe to broadcast: at most two rows per boundary, and the boundary count scales with
    # parallelism rather than data size.
    carries = F.broadcast(
        _compute_carries(block_df.filter(is_split), keys, list(sort_cols), measures)
    )
    results = (
        measure.combine(F.col(f"_within_{name}"), F.col(f"_carry_{name}")).alias(name)
        for name, measure in measures.items()
    )
    return (
        block_df.repartition(*keys, _BLOCK_COLUMN)
        .withColumns(within)
        .join(carries, F.struct(*keys, _BLOCK_COLUMN) == F.col("_carried_to"), "left")
        .select(*df.columns, *results)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``rank_no``.

    No block splitting is needed: Spark applies limits of up to 1,000 per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def _choose_block_boundaries(
    df: DataFrame, keys: Sequence[str], sort_cols: list[str]
) -> list[Row]:
    """Return ascending boundaries that split the large groups into blocks of similar size."""
    bucket_count = (
        get_parallelism(df.sparkSession) * BLOCKS_PER_TASK * SAMPLES_PER_BLOCK
    )
    position_cols = [*keys, *sort_cols]
    # Keep the row with the lowest hash per bucket to sample evenly without knowing the row count.
    row_hash = f"xxhash64({', '.join(position_cols)})"
    sample = (
        df.groupBy(F.expr(f"pmod({row_hash}, {bucket_count})"))
        .agg(
            *(F.expr(f"min_by({name}, {row_hash}) AS {name}") for name in position_cols)
        )
        .orderBy(*position_cols)
        .limit(bucket_count)
        .select(F.expr(_group_hash(keys)), F.to_json(F.struct(*position_cols)))
        .toDF("group", "position")
        .collect()
    )
    return [
        boundary
        for _, group_rows in groupby(sample, key=lambda row: row.group)
        for boundary in list(group_rows)[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
    ]


def _block_index(df: DataFrame, columns: list[str], boundaries: list[Row]) -> Column:
    """Count the boundaries at or before each row using binary search."""
    position = F.struct(*columns)
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundary.position for boundary in boundaries)}]"),
        df.select(F.array(position)).schema[0].dataType,
    )

    def advance(index: Column, step: Column) -> Column:
        probe = index + step
        return F.when(
            F.try_element_at(boundary_array, probe) <= position, probe
        ).otherwise(index)

    # Loop inside one expression, because Spark would inline a chain of columns to exponential size.
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length() or 1))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _compute_carries(
    block_df: DataFrame,
    keys: Sequence[str],
    sort_cols: list[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    summaries = block_df.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(
            measure.summary(F.struct(*sort_cols)).alias(name)
            for name, measure in measures.items()
        )
    )
    # Without keys all summaries form one small group; a dummy partition key avoids Spark's
    # warning about unpartitioned windows.
    block_window = Window.partitionBy(*keys or [F.col(_BLOCK_COLUMN) >= 0]).orderBy(
        _BLOCK_COLUMN
    )
    carry_cols = (
        measure.carry(F.col(name), block_window).alias(f"_carry_{name}")
        for name, measure in measures.items()
    )
    return summaries.select(
        F.struct(*keys, _BLOCK_COLUMN).alias("_carried_to"), *carry_cols
    )


def _offset_measure(
    value: Column, default: Column | None, offset_fn: Callable, summary_fn: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(value.alias("value"))

    def combine(within: Column, carry: Column) -> Column:
        adjacent = F.coalesce(within, carry)
        return F.when(adjacent.isNotNull(), adjacent["value"]).otherwise(default)

    return WindowMeasure(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: summary_fn(wrapped, sort_key),
        carry=lambda boundary_value, block_window: offset_fn(boundary_value).over(
            block_window
        ),
        combine=combine,
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(within: Column, carry: Column) -> Column:
    return F.coalesce(within, F.lit(0)) + F.coalesce(carry, F.lit(0))
