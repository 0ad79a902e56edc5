"""Windows over large groups must match native Spark windows without a single-task bottleneck."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.operators import ordered
from retailflow.operators.identifiers import assign_ids
from tests.building import frame
from tests.comparison import get_final_plan, get_max_task_fraction, rows_of


@pytest.fixture
def events(spark):
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 3 + list("abc")
    choice = rng.choice
    rows = [
        (choice(keys), choice([None, "x", "é", "z"]), n, choice([None, n % 17]))
        for n in rng.sample(range(-3000, 3000), 4000)
    ]
    return frame(spark, rows, key="string", shelf="string", seq="bigint", value="int")


@pytest.mark.parametrize("keys", [["key"], [], ["key", "shelf"], ["seq"]])
def test_measures_match_native_window_functions(events, keys):
    value = F.col("value")
    actual = ordered.with_window_measures(
        events,
        keys,
        ["shelf", -F.col("seq")],
        number=ordered.row_number(),
        total=ordered.running_sum(value),
        greatest=ordered.max_before(value),
        before=ordered.lag(value, first=F.lit(-1)),
        after=ordered.lead(value),
    )
    window = Window.partitionBy(*keys).orderBy("shelf", F.desc("seq"))
    expected = events.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag(value, default=-1).over(window),
        F.lead(value).over(window),
    )
    assert rows_of(actual) == rows_of(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_distributed_across_tasks(events, configure, keys):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ordered.with_window_measures(
        events, keys, ["seq"], number=ordered.row_number()
    )
    assert get_max_task_fraction(numbered) < 1 / 3


def test_row_number_with_thousands_of_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    df = spark.range(0, 100_000, 1, 2)
    numbered = ordered.with_window_measures(df, [], ["id"], number=ordered.row_number())
    assert numbered.filter("number = id + 1").count() == 100_000


def test_top_n_per_group_applies_limit_before_shuffle(events):
    top_n_df = ordered.top_n_per_group(events, ["key"], ["seq"], 2)
    assert "2, Partial" in get_final_plan(top_n_df)
    assert top_n_df.count() == 10


def test_new_ids_follow_sort_order_regardless_of_partitioning(spark):
    rows = [(7, "kept"), (7, "kept"), (None, "z"), *[(None, "copy")] * 500, (None, "a")]
    for num_partitions in (1, 5):
        people = frame(spark, rows, id="bigint", name="string").repartition(
            num_partitions
        )
        actual = sorted(assign_ids(people, "id", ["name"]).collect())
        duplicates = [(new_id, "copy") for new_id in range(9, 509)]
        assert actual == [(7, "kept"), (7, "kept"), (8, "a"), *duplicates, (509, "z")]


def test_ids_start_at_one_without_existing_ids(spark):
    people = frame(spark, [(None, "a")], id="bigint", name="string")
    assert assign_ids(people, "id", ["name"]).collect() == [(1, "a")]


def test_assign_ids_raises_on_overflow(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    people = frame(spark, [(2**63 - 1, "a"), (None, "b")], id="bigint", name="string")
    assert assign_ids(people.dropna(), "id", ["name"]).count() == 1
    with pytest.raises(Exception, match="would pass"):
        assign_ids(people, "id", ["name"]).collect()
