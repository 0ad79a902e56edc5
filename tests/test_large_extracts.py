"""Tests that data per task stays bounded as a delivery grows. The invalid rows are synthetic."""

from pyspark.sql import functions as F

from retailflow.functions.csv_fields import PLAIN_CSV
from retailflow.operators import joins
from retailflow.plans.loading import screening
from retailflow.plans.loading.jobs import rebuild_with_quarantine
from retailflow.sources.csv_records import merge_multiline_records
from retailflow.sources.text_lines import read_lines
from tests.building import write_inputs
from tests.test_plans import get_executed_plan, get_shuffle_write_bytes


def test_merging_few_multiline_records_does_not_shuffle_other_lines(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    records = [f"{n},plain" if n % 2000 else f'{n},"a\nb\nc"' for n in range(100_000)]
    file = tmp_path / "products.csv"
    file.write_text("\n".join(["header", *records]))
    start_bytes = get_shuffle_write_bytes(spark)
    df = merge_multiline_records(read_lines(spark, str(file)), PLAIN_CSV).filter(
        F.col("line_no") > 1
    )
    assert [row.line_text for row in sorted(df.collect())] == records
    assert get_shuffle_write_bytes(spark) - start_bytes < file.stat().st_size / 20


def test_units_are_counted_in_bounded_tasks_without_broadcasting_many_ids(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(screening, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(screening, "UNITS_PER_TASK", 2)
    ids = [str(n) for n in range(1, 11)]
    data_dir = write_inputs(
        tmp_path,
        raw_orders=[(key, None, None, None) for key in ids],
        raw_products=[(key, "Mug", None, None) for key in ids],
        raw_orderlines=[(oid, pid) for oid in ids for pid in [*ids, "99", "x", None]]
        * 2,
    )
    captured_dfs, original = [], screening.materialize
    monkeypatch.setattr(
        screening, "materialize", lambda df: captured_dfs.append(df) or original(df)
    )
    counts_df = rebuild_with_quarantine(spark, data_dir).filter(
        "source_table = 'raw_orderlines'"
    )
    outcomes = dict(counts_df.select("outcome", "row_count").collect())
    assert outcomes == {"loaded": 200, "orphan": 20, "bad_value": 20, "incomplete": 20}
    (plan,) = (
        get_executed_plan(df) for df in captured_dfs if "has_order" in df.columns
    )
    assert "Broadcast" not in plan
    assert ", 131), REPARTITION_BY_NUM" in plan


def test_large_foreign_key_checks_avoid_sort_merge_join(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(screening, "MAX_BROADCAST_ROWS", 2)
    ids = [str(n) for n in range(1, 6)]
    data_dir = write_inputs(
        tmp_path,
        raw_customers=[(key, *[None] * 9) for key in ids[:4]],
        raw_orders=[(key, key, None, None) for key in [*ids, "1"]],
        raw_products=[(key, "Mug", None, None) for key in ids],
        raw_orderlines=[(oid, pid) for oid in ids for pid in [*ids, "99"]],
    )
    captured_dfs, original = [], screening.materialize
    monkeypatch.setattr(
        screening, "materialize", lambda df: captured_dfs.append(df) or original(df)
    )
    counts_df = rebuild_with_quarantine(spark, data_dir).filter(
        "source_table LIKE 'raw_order%'"
    )
    assert sorted(counts_df.collect()) == [
        ("raw_orderlines", "loaded", 15),
        ("raw_orderlines", "orphan", 15),
        ("raw_orders", "loaded", 3),
        ("raw_orders", "orphan", 1),
        ("raw_orders", "repeated_key", 2),
    ]
    assert not any("SortMergeJoin" in get_executed_plan(df) for df in captured_dfs)
