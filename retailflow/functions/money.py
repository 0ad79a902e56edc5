"""Exact money arithmetic. Amounts are decimals throughout, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def as_money(amount: Column) -> Column:
    """Round an amount to cents by casting it to ``MONEY_TYPE``, the type used for all totals."""
    return amount.cast(MONEY_TYPE)


def line_amount(price: str = "currentPrice", quantity: str = "quantity") -> Column:
    """Return price times quantity, or null if either is null."""
    return F.col(price) * F.col(quantity)


def total(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, or return null if there are none."""
    return as_money(F.sum(amount))
