"""Clean raw extract text and parse it into typed values.

The ``parse_*`` functions expect cleaned text (see ``clean_text``) and never raise: invalid input
parses to null. Use ``breaks_domain`` to distinguish invalid values from missing ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.schema import Domain, Field

# Sentinel values for a missing date in the extracts.
DATE_PLACEHOLDERS = ("0000-00-00", "00/00/0000")
# The three date formats used in the extracts.
DATE_PATTERNS = {
    "ymd_dash": "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    "mdy_slash": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "mdy_dash": "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}",
}
# Currency symbol and thousands separator, which do not affect a price's value.
PRICE_FORMATTING_CHARS = "$,"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_cr(text: Column) -> Column:
    """Strip the trailing carriage returns left by CRLF line endings."""
    return F.rtrim(text, F.lit("\r"))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def clean_text(text: Column) -> Column:
    """Strip trailing carriage returns and convert empty strings to null, preserving spaces."""
    return empty_to_null(strip_cr(text))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def parse_id(text: Column) -> Column:
    """Parse unsigned digits with optional surrounding spaces as a bigint: ``007`` becomes 7.

    Also accepts uncleaned text.
    """
    number = text.try_cast("bigint")
    # Fast path: most ids start with a digit and round-trip through bigint, so they skip the regex.
    is_canonical = (text >= "0") & (text < ":") & (number.cast("string") == text)
    return F.when(is_canonical | matches(text, " *[0-9]+ *\r*"), number)


def parse_zip(text: Column) -> Column:
    """Parse a ZIP code like ``parse_id``, up to 99999. ``02134`` and ``2134`` are equivalent."""
    return parse_id(text).try_cast("decimal(5,0)")


def parse_count(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(matches(text, " *[+-]?[0-9]+ *"), text.try_cast("int"))


def strip_price_formatting(text: Column) -> Column:
    return F.translate(text, PRICE_FORMATTING_CHARS, "")


def parse_price(text: Column) -> Column:
    """Parse an amount such as ``$1,200.50``, rounding to cents (half away from zero)."""
    amount = strip_price_formatting(text)
    return F.when(
        matches(amount, f" *{DECIMAL_PATTERN} *"), amount.try_cast("decimal(6,2)")
    )


def is_date_placeholder(text: Column) -> Column:
    return text.isin(*DATE_PLACEHOLDERS)


def matches_date_pattern(text: Column) -> Column:
    return matches(text, "|".join(DATE_PATTERNS.values()))


def classify_date_format(text: Column) -> Column:
    """Classify a date string as a ``DATE_PATTERNS`` key, "missing", "placeholder" or "other"."""
    date_format = F.when(text.isNull(), "missing").when(
        is_date_placeholder(text), "placeholder"
    )
    for name, pattern in DATE_PATTERNS.items():
        date_format = date_format.when(matches(text, pattern), name)
    return date_format.otherwise("other")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date (years 1 to 9999) that fully matches one of ``DATE_PATTERNS``."""
    month_and_day = F.replace(
        F.substring(text, 1, F.length(text) - 5), F.lit("/"), F.lit("-")
    )
    reordered = F.concat_ws("-", F.substring(text, -4, 4), month_and_day)
    year_first = F.when(F.instr(text, "-") == 5, text).otherwise(reordered)
    # Only the year has four digits, so this rules out the year 0 and both placeholders.
    return F.when(
        matches_date_pattern(text) & ~text.contains("0000"), year_first.try_cast("date")
    )


_PARSERS = {
    Domain.ID: parse_id,
    Domain.ZIP: parse_zip,
    Domain.COUNT: parse_count,
    Domain.PRICE: parse_price,
    Domain.DATE: parse_date,
}


def built_once(build: Callable[[Field], Column]) -> Callable[[Field], Column]:
    """Cache a field's expression per SparkContext, since building it takes many JVM calls."""
    cached = lru_cache(lambda field, _context: build(field))
    return wraps(build)(lambda field: cached(field, SparkContext.getOrCreate()))


@built_once
def clean_field(field: Field) -> Column:
    """Return the cleaned text of the staging column named ``field.name``."""
    return clean_text(F.col(field.name))


@built_once
def parse_field(field: Field) -> Column:
    """Parse the cleaned column named ``field.name`` into the field's type."""
    text = F.col(field.name)
    return text if field.domain is Domain.TEXT else _PARSERS[field.domain](text)


@built_once
def breaks_domain(field: Field) -> Column:
    """Check whether a cleaned, non-null value violates the field's type or length constraint.

    The result is never null. Prices with only formatting characters, date placeholders and free
    text in a date field count as missing values, not violations.
    """
    text = F.col(field.name)
    if field.domain is Domain.TEXT:
        return text.isNotNull() & (F.length(text) > field.max_length)
    # Put the parse first so Spark shares the subexpression with the typed value and runs it once.
    parse_failed = parse_field(field).isNull() & text.isNotNull()
    if field.domain is Domain.PRICE:
        return parse_failed & (strip_price_formatting(text) != "")
    if field.domain is Domain.DATE:
        return parse_failed & matches_date_pattern(text) & ~is_date_placeholder(text)
    return parse_failed
