"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailflow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/retailflow/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate table and read it back, to avoid recomputation.

    The table is in shared storage, so it survives executor loss. Parquet also gives downstream
    steps column pruning and accurate size statistics for choosing join strategies.
    """
    temp_dir = _temporary_folder.get()
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_temp_path(rows.sparkSession, "step")
    )
    materialized_df = write_table(rows, path)
    _materialized[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only when nothing will read them again."""
    for df in dfs:
        Location(df.sparkSession, _materialized.pop(df)).remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within this context."""
    temp_dir = new_temp_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        Location(spark, temp_dir).remove()
