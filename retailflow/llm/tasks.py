"""Apply Python functions to DataFrame partitions in size-bounded batches."""

from __future__ import annotations

import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailflow.sources.filesystem import Location
from retailflow.workspace import new_temp_path

BATCH_BYTES = 2 << 20
# Cap the partition count because shuffles do not scale to millions of tasks.
MAX_TASKS = 1 << 16

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per Spark context."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(__file__).resolve().parent.parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        target = Location(spark, f"{new_temp_path(spark, 'code')}.zip")
        target.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.absolute())
        _shipped_contexts.add(spark.sparkContext)


def deal_groups(rows: DataFrame, number: str, groups: int) -> DataFrame:
    """Repartition by the zero-based group id in column ``number``, one partition per group.

    Beyond ``MAX_TASKS``, groups share partitions evenly. Hash partitioning on so few keys would
    cause skew, leaving some partitions with several groups and others empty.
    """
    return rows.repartitionById(min(groups, MAX_TASKS), number)


def map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, using Arrow for input and output."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _tuples_to_batches(
            func(_batches_to_tuples(batches)), arrow_schema
        ),
        schema,
    )


def map_rows(rows: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Map each row to one output row, passing its column values to ``func`` as arguments."""
    return map_partitions(rows, lambda partition: starmap(func, partition), schema)


def flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows, passing its column values to ``func`` as arguments."""
    return map_partitions(
        rows, lambda partition: chain.from_iterable(starmap(func, partition)), schema
    )


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*buffer), schema.types)), schema=schema
        )

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(sys.getsizeof, row))
        if buffer_bytes >= BATCH_BYTES:
            yield build_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
