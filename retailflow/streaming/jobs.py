"""Jobs that replay the stored feeds and extracts through the streaming queries.

Each returns the table that its query maintains. ``root`` is the dataset directory and defaults to a
new one; rerunning a job with the same ``root`` resumes it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.joins import union_all
from retailflow.plans.buyers.jobs import ensure_dataset_with_report
from retailflow.plans.buyers.report import (
    BUYERS_REPORT,
    register_live_view,
    build_lazy_report,
)
from retailflow.plans.changes.lines import QUARANTINED_LINE_CHANGES
from retailflow.plans.loading.tables import to_typed_rows
from retailflow.plans.sales.totals import ORDER_TOTALS, order_totals
from retailflow.schema import (
    CUSTOMER_EXTRACT,
    LINE_CHANGES,
    ORDER_EXTRACT,
    ORDER_LINES,
    ORDERS,
    PRICE_HISTORY,
    PRODUCT_UPDATES,
    PRODUCTS,
    UNIT_EXTRACT,
    Table,
)
from retailflow.sources.dataset import Dataset, Snapshot
from retailflow.sources.inputs import Inputs
from retailflow.streaming import ingest
from retailflow.streaming.maintenance import (
    LINE_ACTIVITY,
    follow_and_record,
    follow_feeds,
    maintain_line_activity,
)
from retailflow.streaming.replay import ARRIVAL_ORDER, SEQ_ORDER, Archive, replay
from retailflow.workspace import materialize

NUM_DELIVERIES = 3
# Union schema for the rows of the report, the price history and the quarantine table.
STREAM_OUTPUTS = Table(
    "followed_state",
    {
        "record_kind": "string",
        "product_id": "bigint",
        "seq": "bigint",
        "stored_name": "string",
        "live_name": "string",
        "customers": "string",
        "log_id": "bigint",
        "oldPrice": "decimal(6,2)",
        "newPrice": "decimal(6,2)",
        "ts": "timestamp_ntz",
        "order_id": "bigint",
        "verdict": "string",
    },
)


def buyers_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the stored buyers report from line changes, handling late and duplicate events."""
    inputs = Inputs(spark, data_dir)
    dataset = ensure_dataset_with_report(inputs, root)
    snapshot = _replay(inputs, dataset, follow_feeds, ARRIVAL_ORDER, LINE_CHANGES)
    return snapshot.read_in_place(BUYERS_REPORT)


def price_history_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append to the price history as product updates arrive."""
    inputs = Inputs(spark, data_dir)
    dataset = inputs.dataset(root, PRODUCTS)
    draft = dataset.draft()
    draft.create(PRICE_HISTORY)
    draft.publish()

    def start_query(target: Dataset, updates_df: DataFrame) -> StreamingQuery:
        return follow_feeds(target, product_updates=updates_df)

    return _replay(inputs, dataset, start_query, SEQ_ORDER, PRODUCT_UPDATES).read(
        PRICE_HISTORY
    )


def report_and_history_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the report, view and price history from both feeds; quarantine rejected changes.

    Returns the union of all three tables, with ``record_kind`` identifying each row's source.
    """
    inputs = Inputs(spark, data_dir)
    dataset = ensure_dataset_with_report(inputs, root)
    register_live_view(dataset)
    feeds = (LINE_CHANGES, ARRIVAL_ORDER), (PRODUCT_UPDATES, SEQ_ORDER)
    archives = [Archive(feed, inputs.read(feed), order_by) for feed, order_by in feeds]
    replay(dataset, archives, follow_and_record, NUM_DELIVERIES)

    snapshot = dataset.current()
    stored_df = snapshot.read_in_place(BUYERS_REPORT).toDF(
        "product_id", "stored_name", "customers"
    )
    live_df = build_lazy_report(snapshot).selectExpr(
        "productID AS product_id", "productName AS live_name"
    )
    dfs_by_kind = {
        "report": stored_df.join(live_df, "product_id"),
        "price": snapshot.read(PRICE_HISTORY).withColumnRenamed("id", "log_id"),
        "refused": snapshot.read_in_place(QUARANTINED_LINE_CHANGES),
    }
    tagged_dfs = (
        df.withColumn("record_kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return union_all(map(STREAM_OUTPUTS.conform, tagged_dfs))


def order_totals_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain order totals from two streams: line changes and product updates."""
    inputs = Inputs(spark, data_dir)
    dataset = inputs.dataset(root, ORDERS, ORDER_LINES, PRODUCTS)
    draft = dataset.draft()
    if ORDER_TOTALS not in draft:
        draft.replace(ORDER_TOTALS, order_totals(draft.shop))
        draft.publish()
    feeds = LINE_CHANGES, PRODUCT_UPDATES
    return _replay(inputs, dataset, follow_feeds, SEQ_ORDER, *feeds).read_in_place(
        ORDER_TOTALS
    )


def line_activity_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count line inserts and deletes per product and hour, handling late and duplicate events."""
    inputs = Inputs(spark, data_dir)
    dataset = inputs.dataset(root)
    snapshot = _replay(
        inputs, dataset, maintain_line_activity, ARRIVAL_ORDER, LINE_CHANGES
    )
    return snapshot.read_or_empty(LINE_ACTIVITY)


def order_lines_ingest_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update order line quantities as files of sold units arrive."""
    inputs = Inputs(spark, data_dir)
    units_table = UNIT_EXTRACT.staged
    snapshot = _replay(
        inputs, inputs.dataset(root), ingest.ingest_units, ARRIVAL_ORDER, units_table
    )
    return snapshot.read_or_empty(ORDER_LINES)


def orders_ingest_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming order extracts, and flag orders of unknown customers."""
    inputs = Inputs(spark, data_dir)
    customers_df = to_typed_rows(inputs.raw(CUSTOMER_EXTRACT), CUSTOMER_EXTRACT)
    customer_ids = materialize(customers_df.select("id").distinct())
    start_query = partial(ingest.ingest_orders, customer_ids=customer_ids)
    snapshot = _replay(
        inputs, inputs.dataset(root), start_query, ARRIVAL_ORDER, ORDER_EXTRACT.staged
    )
    return snapshot.read_or_empty(ingest.ARRIVED_ORDERS)


def _replay(
    inputs: Inputs,
    dataset: Dataset,
    start_query: Callable[..., StreamingQuery],
    order_by: str,
    *feeds: Table,
) -> Snapshot:
    replay(
        dataset,
        [Archive(feed, inputs.read(feed), order_by) for feed in feeds],
        start_query,
        NUM_DELIVERIES,
    )
    return dataset.current()
