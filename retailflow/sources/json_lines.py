"""JSON Lines collections: directories of UTF-8 files with one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.filesystem import Location


def write_json_lines(
    documents_df: DataFrame, folder: str, compression: str = "none"
) -> None:
    """Write the ``doc`` column as a new collection. Raises ``FileExistsError`` if it exists.

    The files are written to a hidden directory that is renamed on success, so a failed run never
    exposes partial output. ``compression`` is a codec supported by Spark's text format, such as
    ``gzip``; the readers below infer it from the file extension.
    """
    target = Location(documents_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    temp_dir = target.hidden_sibling()
    try:
        documents_df.select("doc").write.text(temp_dir.path, compression=compression)
        temp_dir.move_to(target)
    finally:
        temp_dir.remove()


def read_json_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a collection's unparsed lines into the ``doc`` column."""
    return spark.read.text(folder).toDF("doc")


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Parse a collection into nested rows. Fails on any line that does not match ``schema``."""
    return spark.read.schema(schema).json(
        folder, mode="FAILFAST", allowSingleQuotes=False
    )
