"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task. Here files are read as splittable
text instead, and record boundaries are detected by counting quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.csv_fields import CsvDialect
from retailflow.operators.joins import anti_join_keys, sift
from retailflow.operators.ordered import max_before, with_window_measures, row_number
from retailflow.workspace import materialize


class UnbalancedQuoteError(ValueError):
    """Raised when an unclosed or stray quote makes a record boundary ambiguous."""


def has_odd_quotes(dialect: CsvDialect) -> Column:
    """Return whether a non-header line opens or closes a multiline field (odd quote count)."""
    return (F.col("line_no") > 1) & (dialect.count_quotes(F.col("line_text")) % 2 == 1)


def merge_multiline_records(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Merge the output of ``read_lines`` into one row per record, numbered by its first line.

    Only lines in multiline records need to be shuffled. Raises ``UnbalancedQuoteError`` if a file
    ends inside a quoted field or contains a stray quote, to avoid merging records that may be
    separate.
    """
    boundaries = materialize(
        lines.filter(has_odd_quotes(dialect)).select("file_name", "line_no")
    )
    if boundaries.isEmpty():
        return lines
    last_boundary = F.max("line_no").alias("line_no")
    file_stats = boundaries.groupBy("file_name").agg(
        F.count("*").alias("count"), last_boundary
    )
    _raise_on_quote_errors(
        file_stats.filter("count % 2 = 1"), "ends inside the quote opened on"
    )

    span_lines = materialize(_expand_multiline_spans(boundaries))
    line_keys = span_lines.drop("first_line")
    key_count = span_lines.count()
    fragments = sift(lines, line_keys, key_count).join(span_lines, line_keys.columns)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    record_text = F.concat_ws("\n", sorted_lines).alias("line_text")
    records = fragments.groupBy("file_name", "first_line").agg(record_text)
    records = materialize(records.withColumnRenamed("first_line", "line_no"))
    _raise_on_quote_errors(
        records.filter(~dialect.is_well_formed(F.col("line_text"))),
        "has a stray quote on",
    )
    return anti_join_keys(lines, line_keys, key_count).unionByName(records)


def _expand_multiline_spans(boundaries: DataFrame) -> DataFrame:
    """Return one row per line of each multiline record, with the record's ``first_line``."""
    # Within a file, each even-numbered boundary closes the record opened by the previous one.
    numbered = with_window_measures(
        boundaries,
        ["file_name"],
        ["line_no"],
        number=row_number(),
        first_line=max_before("line_no"),
    )
    line_no = F.explode(F.sequence("first_line", "line_no")).alias("line_no")
    return numbered.filter("number % 2 = 0").select("file_name", line_no, "first_line")


def _raise_on_quote_errors(errors: DataFrame, message: str) -> None:
    if error := errors.select("file_name", "line_no").first():
        raise UnbalancedQuoteError(f"{error.file_name} {message} line {error.line_no}")
