"""Build compact JSON strings bottom-up.

Each object is serialized once, in the task that holds its row. Parent objects only concatenate
strings, so the task that assembles a very large document only has to copy bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.formatting import text_or_empty


def record(**fields: Column | str) -> Column:
    """Build a struct from columns or column names, using the keywords as field names."""
    return F.named_struct(
        *(part for key, value in fields.items() for part in (F.lit(key), value))
    )


def json_object(**fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, preserving key order and null values."""
    return F.to_json(record(**fields), {"ignoreNullFields": "false"})


def append_json_array(
    parent: Column, name: str, elements: Column | None = None
) -> Column:
    """Append an array field to a JSON object. Its current last value must not be an object.

    The comma-separated ``elements`` default to the column ``name``; null produces ``[]``.
    """
    object_prefix = F.rtrim(parent, F.lit("}"))
    array_body = text_or_empty(name if elements is None else elements)
    return F.concat(object_prefix, F.lit(f',"{name}":['), array_body, F.lit("]}"))
