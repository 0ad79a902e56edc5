"""Apply a stream's micro-batches to a dataset with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailflow.schema import Table
from retailflow.sources.dataset import Dataset, Draft
from retailflow.workspace import temporary_tables

# Arguments of ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``.
Trigger = Mapping[str, str | bool]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory recursively, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_dataset_stream(
    dataset: Dataset,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Draft, DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a draft of the dataset and publishes it.

    The batch id is committed atomically with the tables. Spark may redeliver the last batch after
    a restart, and the id shows whether it was already applied. The checkpoint is stored under the
    dataset root, so starting a query with the same ``name`` resumes it.

    Batch ids are only meaningful for that checkpoint. If it is lost or rolled back, the query
    fails, since it can neither skip nor apply a batch safely.
    """
    checkpoint = dataset.root / f"checkpoints/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = dataset.draft()
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        last_batch_id = draft.marks.get(name, -1)
        if (
            draft.marks.setdefault(f"{name}:query", query_id) != query_id
            or batch_id < last_batch_id
        ):
            raise RuntimeError(
                f"{checkpoint.path} is not the checkpoint of batch {last_batch_id}"
            )
        if batch_id == last_batch_id:
            return
        with temporary_tables(dataset.spark):
            apply_batch(draft, batch_df)
        draft.marks[name] = batch_id
        draft.publish()

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )
