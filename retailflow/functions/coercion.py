"""Coerce text to its field's type, like a database in non-strict mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.cleaning import (
    DECIMAL_PATTERN,
    breaks_domain,
    built_once,
    strip_price_formatting,
)
from retailflow.schema import Domain, Field

# Minimum, maximum and data type of each numeric domain.
_RANGES = {
    Domain.ZIP: ("0", "99999", "decimal(5,0)"),
    Domain.COUNT: ("-2147483648", "2147483647", "decimal(10,0)"),
    Domain.PRICE: ("-9999.99", "9999.99", "decimal(6,2)"),
}


@built_once
def coerce_field(field: Field) -> Column:
    """Return a field's cleaned text, with invalid values coerced to fit its domain.

    Text is truncated to the maximum length. Numbers are parsed from the numeric prefix (0 if there
    is none), then rounded and clamped. Invalid dates become null. Ids that do not parse fully as
    integers also become null, because a partial id would reference an unrelated customer, order or
    product.
    """
    text = F.col(field.name)
    if field.domain is Domain.TEXT:
        coerced = F.substring(text, 1, field.max_length)
    elif field.domain is Domain.ID:
        coerced = F.regexp_extract(text, r"\A\s*\+?([0-9]+)(\.0*)?\s*\z", 1).try_cast(
            "bigint"
        )
    elif field.domain is Domain.DATE:
        coerced = F.lit(None)
    else:
        number = strip_price_formatting(text) if field.domain is Domain.PRICE else text
        coerced = _clamp_to_range(number, *_RANGES[field.domain])
    return F.when(breaks_domain(field), coerced.cast("string")).otherwise(text)


def _clamp_to_range(
    text: Column, min_value: str, max_value: str, data_type: str
) -> Column:
    prefix = F.regexp_extract(text, rf"\A\s*({DECIMAL_PATTERN})", 1)
    low = F.lit(min_value).cast(data_type)
    high = F.lit(max_value).cast(data_type)
    saturated = F.when(prefix.startswith("-"), low).otherwise(high)
    number = F.coalesce(
        F.when(prefix == "", "0").otherwise(prefix).try_cast(data_type), saturated
    )
    return F.least(F.greatest(number, low), high)
