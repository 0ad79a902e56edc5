"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.operators.joins import join_parent
from retailflow.workspace import materialize


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files and directories as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Only line feeds end a line. Large files are read in parallel splits; a line's number is its
    position within its split plus the line counts of the preceding splits.
    """
    # Materialize first so that both uses below see the same splits and positions.
    lines_df = materialize(
        spark.read.text(list(paths), lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    split_key = ["file_path", "file_block_start"]
    running_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets_df = (
        lines_df.groupBy(split_key)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *split_key,
            (F.sum("lines").over(running_window) - F.col("last_position")).alias(
                "shift"
            ),
        )
    )
    line_no = F.col("position") + F.col("shift")
    # Broadcast the offsets (one row per split) to avoid shuffling every line on each read.
    joined_df = join_parent(lines_df, F.broadcast(materialize(offsets_df)), *split_key)
    return joined_df.select("file_name", line_no.alias("line_no"), "line_text")
