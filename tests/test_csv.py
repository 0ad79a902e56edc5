"""Tests for reading and writing CSV files. The malformed data is synthetic."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow.functions.csv_fields import BACKSLASH_CSV, PLAIN_CSV, CsvDialect
from retailflow.schema import UNIT_EXTRACT, Table
from retailflow.sources.csv_extracts import read_extract_lines, stage_extract
from retailflow.sources.csv_records import UnbalancedQuoteError, merge_multiline_records
from retailflow.sources.escaped_csv import read_escaped_csv, write_escaped_csv
from retailflow.sources.text_lines import read_lines
from tests.building import make_table_df
from tests.comparison import rows_of

PAIRS = Table("pairs", {"a": "string", "b": "string"})
DIALECTS = [PLAIN_CSV, BACKSLASH_CSV, CsvDialect(escape="$", null_marker="NULL")]
VALUES = (
    st.none()
    | st.sampled_from(["\\N", "NULL"])
    | st.text('a ,"\\$\r\n\0\uffff😀', max_size=5)
)


@pytest.mark.parametrize("dialect", DIALECTS)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(VALUES, VALUES), min_size=40, max_size=60))
def test_encode_and_split_round_trip(spark, dialect, rows):
    record = dialect.encode([F.col("a"), F.col("b")])
    fields_df = make_table_df(spark, PAIRS, rows).select(dialect.split(record))
    assert [tuple(values) for (values,) in fields_df.collect()] == rows


@pytest.mark.parametrize(
    "settings", [{"escape": ""}, {"escape": ","}, {"null_marker": "a,b"}]
)
def test_rejects_ambiguous_dialects(settings):
    with pytest.raises(ValueError):
        CsvDialect(**settings)


def test_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [f"line\r{line_no}" if line_no % 7 else "" for line_no in range(1, 501)]
    (tmp_path / "big.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "small.txt.gz").write_bytes(gzip.compress(b"only\n"))
    expected = [("big.txt", *pair) for pair in enumerate(lines, 1)] + [
        ("small.txt.gz", 1, "only")
    ]
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == expected


def test_delivery_with_missing_extract_files_raises(spark, tmp_path):
    for name in ("orders.csv", "orderlines.csv", "notes.txt"):
        (tmp_path / name).write_text("header\n")
    with pytest.raises(FileNotFoundError, match="customers, products"):
        read_extract_lines(spark, str(tmp_path))


def test_malformed_lines_do_not_fail_read_or_shift_line_numbers(
    spark, tmp_path, caplog
):
    malformed = ['"open,1', 'a"b,2', "," * 30_000, '"' * 20_001]
    lines = ["7,7", *malformed, "\uffff,3", " \r", "4", '"5","6"\r']
    (tmp_path / "OrderLines_01.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "orders.csv").write_text("header\n8,8,,\n")
    for name in ("customers.csv", "products.csv"):
        (tmp_path / name).write_text("header\n")
    staged_df = stage_extract(read_extract_lines(spark, str(tmp_path)), UNIT_EXTRACT)
    fields_by_line = {row.line_no: (row.oid, row.pid) for row in staged_df.collect()}
    assert sorted(fields_by_line) == [2, 3, 4, 5, 6, 8, 9]
    assert "OrderLines_01.csv has an unbalanced quote" in caplog.text
    assert [fields_by_line[line_no] for line_no in (4, 6, 8, 9)] == [
        (None, None),
        ("\uffff", "3"),
        ("4", None),
        ("5", "6"),
    ]


@pytest.mark.parametrize("dialect", DIALECTS)
def test_multiline_records_round_trip_across_file_splits(
    spark, configure, tmp_path, dialect
):
    values = [None, "\\N", "NULL", "a\r\nb", '"\n"', "\n\n", "\\", '$"', " x, "]
    df = make_table_df(spark, PAIRS, [(a, b) for a in values for b in values] * 2)
    write_escaped_csv(df.repartition(2), str(tmp_path / "files"), dialect)
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    staged_df = read_escaped_csv(spark, str(tmp_path / "files"), PAIRS, dialect)
    assert rows_of(staged_df) == rows_of(df)


def test_writes_single_header_and_unquoted_null_marker(spark, tmp_path):
    df = make_table_df(spark, PAIRS, [(None, "\\N"), ('a"b', "")]).coalesce(1)
    write_escaped_csv(df, str(tmp_path / "files"))
    (file,) = (tmp_path / "files").glob("part-*")
    assert file.read_text().splitlines() == ["a,b", r'\N,"\\N"', r'"a\"b",""']


@pytest.mark.parametrize(
    ("records", "fault"),
    [
        ('1,"a\nb"\n2,"open\n3,c', "ends inside the quote opened on line 4"),
        ('1,12" pan\n2,b\n3,9" lid', "has a stray quote on line 2"),
    ],
)
def test_unbalanced_quote_raises_instead_of_merging_records(
    spark, tmp_path, records, fault
):
    (tmp_path / "products.csv").write_text(f"header\n{records}\n")
    with pytest.raises(UnbalancedQuoteError, match=f"products.csv {fault}"):
        merge_multiline_records(read_lines(spark, str(tmp_path)), PLAIN_CSV)
