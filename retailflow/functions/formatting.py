"""Format names and addresses for display. A null component makes the result null.

Column name arguments default to the columns of the typed tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.cleaning import is_blank

# Separators in a formatted address: "1 Elm St #4B" and "Boston, MA   02134".
UNIT_SEPARATOR = " #"
STATE_SEPARATOR = ", "
ZIP_SEPARATOR = "   "


def format_full_name(first: str = "firstName", last: str = "lastName") -> Column:
    return F.concat(first, F.lit(" "), last)


def format_buyer_label(
    customer_id: str = "customer_id", name: Column | None = None
) -> Column:
    """Format a customer's id and ``name`` (the full name by default) for the buyers report."""
    name = format_full_name() if name is None else name
    return F.concat(F.col(customer_id).cast("string"), F.lit(" "), name)


def format_zip(zip_code: str = "zip") -> Column:
    """Zero-pad a numeric ZIP code to five digits."""
    return F.lpad(F.col(zip_code).cast("string"), 5, "0")


def format_street_line(street: str = "address1", unit: str = "address2") -> Column:
    """Format the street address, appending the unit unless it is blank."""
    with_unit = F.concat(street, F.lit(UNIT_SEPARATOR), unit)
    return F.when(is_blank(F.col(unit)), F.col(street)).otherwise(with_unit)


def format_locality_line(
    city: str = "city", state: str = "state", zip_code: str = "zip"
) -> Column:
    return F.concat(
        city, F.lit(STATE_SEPARATOR), state, F.lit(ZIP_SEPARATOR), format_zip(zip_code)
    )


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def row_text(columns: Iterable[Column | str]) -> Column:
    """Concatenate string columns with a ``|`` delimiter, treating nulls as empty strings."""
    return F.concat_ws("|", *map(text_or_empty, columns))


def comparable(name: str) -> Column:
    """Normalize a column for matching people by trimming spaces and lowercasing."""
    return F.lower(F.trim(name))
