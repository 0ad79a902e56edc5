"""Read and write CSV files with escape sequences, a null marker and multiline quoted fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.cleaning import clean_text, is_blank, strip_cr
from retailflow.functions.csv_fields import BACKSLASH_CSV, CsvDialect
from retailflow.schema import Table
from retailflow.sources.csv_extracts import bind_fields
from retailflow.sources.csv_records import merge_multiline_records
from retailflow.sources.filesystem import Location
from retailflow.sources.text_lines import read_lines

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def write_escaped_csv(
    rows: DataFrame, folder: str, dialect: CsvDialect = BACKSLASH_CSV
) -> None:
    """Write string columns as UTF-8 files, one per partition, each with a header line."""
    record = dialect.encode(F.col(name) for name in rows.columns)
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    header = ",".join(rows.columns)
    lines_df = rows.select(F.concat_ws("\n", F.when(is_first_row, header), record))
    lines_df.write.option("maxRecordsPerFile", 0).text(folder)
    if rows.isEmpty():
        Location(rows.sparkSession, f"{folder}/header.csv").create_text(f"{header}\n")


def read_escaped_csv(
    spark: SparkSession, folder: str, table: Table, dialect: CsvDialect = BACKSLASH_CSV
) -> DataFrame:
    """Stage a directory's files as the cleaned string columns of ``table``, mapped by position.

    Each file's first line is its header. Quotes must either enclose a field or be escaped;
    otherwise record boundaries are ambiguous.
    """
    records_df = merge_multiline_records(read_lines(spark, folder), dialect).filter(
        "line_no > 1"
    )
    record = strip_cr(F.col("line_text"))
    columns = list(table.columns)
    staged_df = bind_fields(
        records_df.filter(~is_blank(record)), dialect.split(record), columns
    )
    return staged_df.withColumns({name: clean_text(F.col(name)) for name in columns})
