"""Tests for joins and nesting on skewed data."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from retailflow.operators import joins, nesting
from retailflow.operators.joins import join_parent, lookup_join, tiled_join
from retailflow.operators.nesting import ChildSpec, nest, nest_in_pages
from tests.building import frame
from tests.comparison import get_final_plan, get_max_task_fraction, rows_of

# Settings under which a small table behaves like one that is too large to broadcast.
LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_join_parent_is_inner_join_and_never_broadcasts_child_side(spark):
    children_df = frame(spark, [(1,), (1,), (None,), (-5,)], id="bigint")
    joined_df = join_parent(
        children_df, spark.range(1000).withColumn("note", F.lit(None)), "id"
    )
    assert rows_of(joined_df) == {(1, None): 2}
    assert "BuildLeft" not in get_final_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, how):
    configure(LARGE_JOIN_SETTINGS)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 < 7, 0, id) AS key", "id"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", how)
    aggregated_df = joined_df.groupBy("key").agg(F.max(F.xxhash64(*joined_df.columns)))
    assert "skew=true" in get_final_plan(aggregated_df)


@pytest.mark.parametrize("broadcast_rows", [1000, 20, 1])
def test_semi_and_anti_joins_are_exact_at_any_broadcast_limit(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    ids = [None, 3, 4, *range(-300, 300)]
    filter_ids = range(-300, 300, 3)
    df = frame(spark, [("a", key) for key in ids], note="string", id="bigint")
    keys_df = frame(spark, [(key,) for key in [None, 3, *filter_ids]], id="int")
    matching_rows = Counter(("a", key) for key in ids if key in filter_ids)
    assert rows_of(joins.having_keys(df, keys_df, 202)) == matching_rows
    assert (
        rows_of(joins.anti_join_keys(df, keys_df, 202)) == rows_of(df) - matching_rows
    )
    assert matching_rows <= rows_of(joins.sift(df, keys_df, 202)) <= rows_of(df)


def test_tiled_join_distributes_hot_key_and_keeps_all_matches(spark, configure):
    configure(LARGE_JOIN_SETTINGS)
    left_df = spark.range(300).selectExpr("if(id < 250, 0, id) AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = tiled_join(left_df, right_df, ["key"], rows_per_tile=8)
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))
    assert get_max_task_fraction(joined_df) < 1 / 3


@pytest.fixture
def family(spark, monkeypatch):
    monkeypatch.setattr(nesting, "RUN_ROWS", 20)
    ids = [-(2**40), -1, 0, 2, 2, 10, *range(2**55, 2**62, 2**55), 2**62]
    children_df = frame(
        spark, [(1, i) for i in reversed(ids)] + [(3, 5)], key="int", id="bigint"
    )
    parents_df = frame(spark, [(1,), (2,)], key="int")
    return (
        ids,
        parents_df,
        ChildSpec(children_df, "key", "id", F.col("id").cast("string"), children_df),
    )


def test_children_are_nested_in_numeric_order_across_chunks(family):
    ids, parents_df, spec = family
    nested_df = nest(parents_df, "ids", spec, size=F.lit(1))
    assert sorted(nested_df.collect()) == [
        (1, ",".join(map(str, ids)), len(ids)),
        (2, None, None),
    ]


def test_pages_contain_each_child_exactly_once(family):
    ids, parents_df, spec = family
    pages = [
        ",".join(map(str, ids[start : start + 7])) for start in range(0, len(ids), 7)
    ]
    expected = [(1, page_no, len(pages), text) for page_no, text in enumerate(pages, 1)]
    pages_df = nest_in_pages(parents_df, "ids", spec, 7).select(
        "key", "page", "page_count", "ids"
    )
    assert rows_of(pages_df) == Counter([*expected, (2, 1, 1, None)])


def test_only_skewed_parents_are_chunked_by_row_count(spark, family, monkeypatch):
    ids, parents_df, spec = family
    original, dfs = nesting._paged, []
    monkeypatch.setattr(
        nesting, "_paged", lambda *args: dfs.append(original(*args)) or dfs[-1]
    )
    nested_df = nest(parents_df.union(frame(spark, [(3,)], key="int")), "ids", spec)
    assert (3, "5") in nested_df.collect()
    chunk_sizes = Counter((1, index // 20 + 1) for index in range(len(ids)))
    assert rows_of(dfs[0].select("key", "page")) == chunk_sizes


def test_oversized_parent_error_includes_key(family, monkeypatch):
    _, parents_df, spec = family
    monkeypatch.setattr(nesting, "MAX_VALUE_BYTES", 1000)
    with pytest.raises(ValueError, match="children of key 1 do not fit"):
        nest(parents_df, "ids", spec)
    with pytest.raises(Exception, match="children of key 1 do not fit"):
        nest(parents_df, "ids", replace(spec, census=None)).collect()
