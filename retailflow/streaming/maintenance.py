"""Streaming queries that apply change feeds to keep the typed and derived tables in sync.

These queries keep their state in the dataset's tables rather than in Spark's state store: they
accept arbitrarily late data, so no watermark could bound that state.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.merge import add_to_totals, find_new_rows
from retailflow.plans.changes.lines import DELETE, INSERT, QUARANTINED_LINE_CHANGES
from retailflow.plans.changes.upkeep import apply_change_feeds, partition_for_changes
from retailflow.schema import LINE_CHANGES, PRICE_HISTORY, PRODUCT_UPDATES, Table
from retailflow.sources.dataset import Dataset, Draft, hash_buckets, range_buckets
from retailflow.streaming.runner import AVAILABLE_NOW, Trigger, start_dataset_stream

COUNTED_CHANGES = Table("counted_line_changes", LINE_CHANGES.columns, LINE_CHANGES.key)
LINE_ACTIVITY = Table(
    "line_activity",
    {
        "product_id": "bigint",
        "hour_start": "timestamp_ntz",
        "insert_count": "bigint",
        "delete_count": "bigint",
        "inserted_units": "bigint",
    },
    ("product_id", "hour_start"),
)


def follow_feeds(
    dataset: Dataset,
    line_changes: DataFrame | None = None,
    product_updates: DataFrame | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Pass each micro-batch of one or both feeds to ``apply_change_feeds``.

    A single query reads both feeds, so the dataset has one writer and the feeds resume together.
    """
    candidate_feeds = (LINE_CHANGES, line_changes), (PRODUCT_UPDATES, product_updates)
    feeds = [
        (table, stream_df)
        for table, stream_df in candidate_feeds
        if stream_df is not None
    ]
    if not feeds:
        raise ValueError("there is no feed to follow")
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (stream_df.withColumn("feed", F.lit(table.name)) for table, stream_df in feeds),
    )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        def select_feed(table: Table) -> DataFrame:
            return table.conform(batch.filter(F.col("feed") == table.name))

        apply_change_feeds(
            draft, **{table.name: select_feed(table) for table, _ in feeds}
        )

    setup_draft = dataset.draft()
    partition_for_changes(setup_draft)
    setup_draft.publish()
    query_name = "_and_".join(table.name for table, _ in feeds)
    return start_dataset_stream(dataset, query_name, combined_df, apply_batch, trigger)


def follow_and_record(
    dataset: Dataset,
    line_changes: DataFrame,
    product_updates: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Consume both feeds, recording price history and quarantining rejected line changes."""
    draft = dataset.draft()
    draft.create(PRICE_HISTORY)
    draft.create(QUARANTINED_LINE_CHANGES)
    draft.publish()
    return follow_feeds(dataset, line_changes, product_updates, trigger)


def maintain_line_activity(
    dataset: Dataset, line_changes: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain insert and delete counts per product and event-time hour, including late data."""
    return start_dataset_stream(
        dataset, "line_activity", line_changes, _update_line_activity, trigger
    )


def _update_line_activity(draft: Draft, batch: DataFrame) -> None:
    valid_df = batch.filter(F.col("op").isin(INSERT, DELETE)).dropna(
        subset=["product_id"]
    )
    draft.create(COUNTED_CHANGES, range_buckets(draft.spark, "seq"))
    draft.create(LINE_ACTIVITY, hash_buckets(draft.spark, "CAST(hour_start AS date)"))
    processed_df = draft.matching(COUNTED_CHANGES, valid_df.select("seq"))
    new_df = draft.append(
        COUNTED_CHANGES, find_new_rows(valid_df, processed_df, ["seq"])
    )
    is_insert, ts = F.col("op") == INSERT, F.col("ts")
    # Avoid ``date_trunc``, which uses the session time zone and is affected by DST transitions.
    hour = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
    counts_df = new_df.groupBy("product_id", hour.alias("hour_start")).agg(
        F.count_if(is_insert).alias("insert_count"),
        F.count_if(~is_insert).alias("delete_count"),
        F.coalesce(F.sum(F.when(is_insert, F.col("quantity"))), F.lit(0)).alias(
            "inserted_units"
        ),
    )
    existing_df = draft.matching(LINE_ACTIVITY, counts_df.select(*LINE_ACTIVITY.key))
    draft.upsert(
        LINE_ACTIVITY, add_to_totals(counts_df, existing_df, LINE_ACTIVITY.key)
    )
