"""Price change history. Updates are always ordered by ``seq``, never by ``ts``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.ordered import lead, with_window_measures, lag, row_number
from retailflow.plans.changes.products import get_matched_updates
from retailflow.schema import PRICE_HISTORY, PRODUCTS, Table
from retailflow.shop import Shop
from retailflow.sources.dataset import Draft
from retailflow.workspace import materialize

PRICE_PERIODS = Table(
    "price_periods",
    {
        "product_id": "bigint",
        "period_no": "int",
        "price": "decimal(6,2)",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    ("product_id", "period_no"),
)
# Key of the id high-water mark, which avoids scanning the full price history in every batch.
LAST_ID_KEY = "price_history:last_id"

_IS_PRICE_CHANGE = "oldPrice <> newPrice"


def get_price_transitions(shop: Shop, updates: DataFrame) -> DataFrame:
    """Return each matched update with the price before (``oldPrice``) and after (``newPrice``)."""
    matched_updates = get_matched_updates(shop.read(PRODUCTS), updates)
    return _with_previous_price(
        materialize(
            matched_updates.select("product_id", "seq", "ts", "price", "currentPrice")
        )
    )


def get_price_changes(shop: Shop, updates: DataFrame) -> DataFrame:
    """Return the transitions that change the price, excluding those to or from a null price."""
    return get_price_transitions(shop, updates).filter(_IS_PRICE_CHANGE)


def log_price_changes(draft: Draft, pending: DataFrame) -> None:
    """Append the price changes in ``pending`` to the price history.

    ``pending`` holds rows from ``get_matched_updates`` that have not been applied yet. New rows
    continue the history's ids in ``seq`` order. A null ``ts`` defaults to the current UTC time.
    """
    if LAST_ID_KEY not in draft.marks:
        draft.marks[LAST_ID_KEY] = (
            draft.read(PRICE_HISTORY).agg(F.max("id")).first()[0] or 0
        )
    changes = materialize(_with_previous_price(pending).filter(_IS_PRICE_CHANGE))
    numbered = with_window_measures(changes, [], ["seq"], id=row_number())
    now = F.lit(f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
    derived_columns = {
        "id": F.col("id") + draft.marks[LAST_ID_KEY],
        "ts": F.coalesce("ts", now),
    }
    draft.marks[LAST_ID_KEY] += draft.append(
        PRICE_HISTORY, numbered.withColumns(derived_columns)
    ).count()


def price_periods(shop: Shop, updates: DataFrame) -> DataFrame:
    """Return each product's price validity periods (SCD Type 2), including null-price periods.

    ``valid_from`` is null for the first period and ``valid_to`` is null for the last.
    """
    initial_prices = shop.products.select(
        "product_id", F.col("currentPrice").alias("price")
    )
    updated_prices = (
        get_price_transitions(shop, updates)
        .filter(~F.col("oldPrice").eqNullSafe(F.col("newPrice")))
        .withColumnsRenamed({"newPrice": "price", "ts": "valid_from"})
        .drop("oldPrice")
    )
    periods = with_window_measures(
        materialize(
            initial_prices.unionByName(updated_prices, allowMissingColumns=True)
        ),
        ["product_id"],
        ["seq"],
        period_no=row_number(),
        valid_to=lead(F.col("valid_from")),
    )
    return PRICE_PERIODS.conform(periods)


def _with_previous_price(matched_updates: DataFrame) -> DataFrame:
    prices = matched_updates.selectExpr(
        "product_id", "seq", "ts", "price AS newPrice", "currentPrice"
    )
    old_price = lag(F.col("newPrice"), first=F.col("currentPrice"))
    return with_window_measures(
        prices, ["product_id"], ["seq"], oldPrice=old_price
    ).drop("currentPrice")
