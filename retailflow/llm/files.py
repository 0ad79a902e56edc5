"""Utilities for files written directly by tasks and tracked in a Spark-committed manifest.

Each task attempt uses unique file names, and Spark commits the manifest rows of only one attempt.
Retries therefore never overwrite committed files, and orphans from lost executors are never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tasks import map_partitions
from retailflow.session import get_parallelism
from retailflow.sources.filesystem import Location

MANIFEST = "manifest.parquet"
BUFFER_BYTES = 256 << 10


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_file: Callable[[BinaryIO, Iterator[tuple]], tuple],
    summary_schema: str,
) -> None:
    """Write each partition's rows, in order, to files in a new folder.

    ``write_file`` consumes the rows for one file and returns its summary. The manifest contains
    ``task_no`` and ``file_no``, which define the file order, the file ``name`` and the summary.
    """
    target = Location(df.sparkSession, folder)
    if target.names():
        raise FileExistsError(folder)
    target.make_folder()
    base_uri = target.absolute()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        task_no = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for file_no, first_row in enumerate(rows):
            name = f"{task_no:06d}-{file_no:04d}-{attempt_id}{suffix}"
            filesystem, path = _resolve_filesystem(f"{base_uri}/{name}")
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=BUFFER_BYTES
            ) as out:
                summary = write_file(out, chain([first_row], rows))
            yield task_no, file_no, name, *summary

    schema = f"task_no int, file_no int, name string, {summary_schema}"
    map_partitions(df, write_partition, schema).write.parquet(f"{base_uri}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest and add each file's absolute ``path``."""
    base_uri = Location(spark, folder).absolute()
    manifest = spark.read.parquet(f"{base_uri}/{MANIFEST}")
    return manifest.withColumn("path", F.concat(F.lit(f"{base_uri}/"), "name"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing by file count, since Spark only sees the small metadata rows."""
    return files.repartition(
        max(1, min(files.count(), 4 * get_parallelism(files.sparkSession)))
    )


def open_file(uri: str) -> io.BufferedReader:
    """Open a buffered, seekable file reader from within a task."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
