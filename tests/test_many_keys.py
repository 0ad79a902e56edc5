"""Tests that filtering by more IDs than the broadcast row limit avoids shuffling the data."""

import pytest

from retailflow.operators import joins
from retailflow.operators.integrity import flag_ids
from retailflow.schema import Table
from tests.building import frame
from tests.comparison import rows_of
from tests.test_plans import get_shuffle_write_bytes


@pytest.fixture(autouse=True)
def small_broadcasts(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2000)


def test_semi_and_anti_joins_on_dense_ids_avoid_shuffling_rows(spark):
    df = spark.range(-30_000, 30_000)
    keys_df = spark.range(-30_000, 30_000, 3)
    start_bytes = get_shuffle_write_bytes(spark)
    assert rows_of(joins.having_keys(df, keys_df, 20_000)) == rows_of(keys_df)
    assert rows_of(joins.anti_join_keys(df, keys_df, 20_000)) == rows_of(df) - rows_of(
        keys_df
    )
    assert get_shuffle_write_bytes(spark) - start_bytes < 60_000


@pytest.mark.parametrize("broadcast_rows", [100, 1])
def test_flag_ids_is_exact_with_or_without_bitmap(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    known = [-(2**63), -1, 0, 63, 128, 2**63 - 1]
    unknown = [None, -65, -64, 1, 64, 127, 2**32]
    df = frame(spark, [(key,) for key in known + unknown], parent="bigint")
    ids_df = frame(spark, [(key,) for key in [None, *known]], id="bigint")
    expected = dict.fromkeys(known, True) | dict.fromkeys(unknown, False)
    assert dict(flag_ids(df, "parent", ids_df, "found").collect()) == expected


def test_semi_and_anti_joins_on_sparse_ids_are_exact(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    df = spark.range(0, 600_000, 1000)
    keys_df = spark.range(0, 600_000, 3000)
    assert joins.build_id_bitmap(df, keys_df) is None
    assert rows_of(joins.having_keys(df, keys_df, 200)) == rows_of(keys_df)
    assert rows_of(joins.anti_join_keys(df, keys_df, 200)) == rows_of(df) - rows_of(
        keys_df
    )


def test_patched_table_is_read_without_shuffling_string_columns(spark, dataset):
    table = Table("notes", {"id": "bigint", "note": "string"}, ("id",))
    draft = dataset.draft()
    draft.replace(
        table, spark.range(20_000).selectExpr("id", "md5(string(id)) AS note")
    )
    for step in 2, 3, 5:
        update_exprs = (
            f"md5(string(id + {step})) AS note",
            f"id % 7 = {step} AS removed",
        )
        draft.upsert(
            table, spark.range(0, 21_000, step).selectExpr("id", *update_exprs)
        )
    start_bytes = get_shuffle_write_bytes(spark)
    expected = rows_of(draft.read(table))
    bytes_after_read = get_shuffle_write_bytes(spark)
    assert rows_of(draft.read_in_place(table)) == expected
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_read
        < (bytes_after_read - start_bytes) / 20
    )
