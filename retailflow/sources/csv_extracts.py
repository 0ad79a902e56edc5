"""Stage CSV extracts, mapping fields to string columns by position."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.cleaning import is_blank, strip_cr
from retailflow.functions.csv_fields import PLAIN_CSV, CsvDialect
from retailflow.operators.joins import union_all
from retailflow.schema import CSV_LINES, EXTRACTS, Extract
from retailflow.session import run_in_parallel
from retailflow.sources.csv_records import has_odd_quotes, merge_multiline_records
from retailflow.sources.filesystem import Location
from retailflow.sources.text_lines import read_lines

# Lineage columns that identify the source file and line of a staged row.
ORIGIN_COLUMNS = ("file_name", "line_no")

logger = logging.getLogger(__name__)


def read_extract_lines(
    spark: SparkSession,
    input_dir: str,
    dialect: CsvDialect = PLAIN_CSV,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV directory into the ``CSV_LINES`` schema. Each kind is read and stored separately.

    The extract kind is the leading word of the file or subdirectory name, as in ``orders.csv`` or
    ``orders_0007.csv.gz``. Raises ``FileNotFoundError`` if a kind has no lines, not even a header,
    to avoid truncating its target table.

    With ``multiline``, quoted fields may span lines. Otherwise every line is a record, and a
    warning is logged if an unbalanced quote is found.
    """
    names = Location(spark, input_dir).names()

    def read_kind(kind: str) -> DataFrame | None:
        paths = [
            f"{input_dir}/{name}"
            for name in names
            if re.match(f"(?i){kind}(?![a-z])", name)
        ]
        if not paths or (lines := read_lines(spark, *paths)).isEmpty():
            return None
        if multiline:
            lines = merge_multiline_records(lines, dialect)
        elif (
            unbalanced := lines.filter(has_odd_quotes(dialect))
            .select(*ORIGIN_COLUMNS)
            .first()
        ):
            logger.warning(
                "%s has an unbalanced quote on line %d; a record may be split",
                *unbalanced,
            )
        return CSV_LINES.conform(lines.withColumn("kind", F.lit(kind)))

    kinds = sorted(extract.kind for extract in EXTRACTS)
    dfs = run_in_parallel(spark, *(partial(read_kind, kind) for kind in kinds))
    if missing_kinds := [
        kind for kind, lines in zip(kinds, dfs, strict=True) if lines is None
    ]:
        raise FileNotFoundError(
            f"{input_dir} has no file of {', '.join(missing_kinds)}"
        )
    return union_all(dfs)


def stage_extract(
    lines: DataFrame, extract: Extract, dialect: CsvDialect = PLAIN_CSV
) -> DataFrame:
    """Parse one extract's records into its named fields, keeping the lineage columns."""
    records = _get_data_lines(lines.filter(F.col("kind") == extract.kind))
    return bind_fields(
        records, dialect.split(F.col("line_text")), extract.names, ORIGIN_COLUMNS
    )


def stage_all_extracts(lines: DataFrame, dialect: CsvDialect = PLAIN_CSV) -> DataFrame:
    """Parse all four extracts in one pass into positional columns ``f1``, ``f2`` and so on."""
    widths = {extract.kind: len(extract.fields) for extract in EXTRACTS}
    width = F.create_map(*(F.lit(part) for pair in widths.items() for part in pair))[
        F.col("kind")
    ]
    fields = F.slice(dialect.split(F.col("line_text")), 1, width)
    names = [f"f{position}" for position in range(1, max(widths.values()) + 1)]
    records = _get_data_lines(lines.filter(F.col("kind").isin(*widths)))
    return bind_fields(records, fields, names, [*ORIGIN_COLUMNS, "kind"])


def bind_fields(
    records: DataFrame,
    fields: Column,
    names: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Map fields to columns by position. Missing or empty fields are null; extras are dropped."""
    exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(names)
    )
    return records.select(*passthrough_cols, fields.alias("fields")).selectExpr(
        *passthrough_cols, *exprs
    )


def _get_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, and strip trailing carriage returns."""
    text = F.col("line_text")
    return (
        lines.filter("line_no > 1")
        .withColumn("line_text", strip_cr(text))
        .filter(~is_blank(text))
    )
