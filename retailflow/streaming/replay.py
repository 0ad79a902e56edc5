"""Backfills that replay an archived table through a streaming query in several deliveries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.schema import Table
from retailflow.session import run_in_parallel
from retailflow.sources.dataset import Dataset
from retailflow.sources.filesystem import Location
from retailflow.streaming.runner import read_parquet_stream

# Replay ordering columns: the change sequence number, or the row's position in its source file.
SEQ_ORDER = "seq"
ARRIVAL_ORDER = "_metadata.row_index"


@dataclass(frozen=True)
class Archive:
    """One feed's archived rows, read directly from Parquet, and its replay ordering column."""

    table: Table
    rows: DataFrame
    order: str


def replay(
    dataset: Dataset,
    archives: list[Archive],
    start_query: Callable[..., StreamingQuery],
    deliveries: int,
) -> None:
    """Deliver the archives in chunks to inbox directories under the dataset root.

    After each delivery, ``start_query`` is called with the dataset and one stream per archive, and
    its query runs until it has caught up. An interrupted replay resumes where it left off.
    """
    spark = dataset.spark
    folders = [dataset.root / f"replay/{archive.table.name}" for archive in archives]
    run_in_parallel(
        spark,
        *(
            partial(_split_archive, *args, deliveries)
            for args in zip(archives, folders, strict=True)
        ),
    )
    stream_dfs = [
        read_parquet_stream(spark, f"{folder.path}/inbox", archive.table)
        for archive, folder in zip(archives, folders, strict=True)
    ]
    for delivery_id in range(deliveries):
        for folder in folders:
            staging_dir = folder / f"waiting/delivery={delivery_id}"
            if staging_dir.exists():
                staging_dir.move_to(folder / f"inbox/{delivery_id}")
        start_query(dataset, *stream_dfs).awaitTermination()


def _split_archive(archive: Archive, folder: Location, deliveries: int) -> None:
    """Stage an archive's rows as deliveries of similar size, unless they are already staged."""
    (folder / "inbox").make_folder()
    staging_dir = folder / "waiting"
    if staging_dir.exists():
        return
    indexed_df = archive.rows.withColumn("position", F.col(archive.order))
    probabilities = [i / deliveries for i in range(1, deliveries)]
    bounds = indexed_df.approxQuantile("position", probabilities, 0.01)
    delivery_id = sum(
        ((F.col("position") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    temp_dir = staging_dir.hidden_sibling()
    indexed_df.withColumn("delivery", delivery_id).drop("position").write.parquet(
        temp_dir.path, partitionBy="delivery"
    )
    temp_dir.move_to(staging_dir)
