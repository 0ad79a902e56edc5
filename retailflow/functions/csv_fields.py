r"""Parse CSV records into fields and serialize fields into CSV records.

``from_csv`` is avoided because a single malformed line can make it fail (too many fields) or
corrupt subsequent rows (U+FFFF), and because it cannot distinguish the null marker ``\N`` from the
same text in quotes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'


@dataclass(frozen=True)
class CsvDialect:
    """Quote escaping and null representation of a CSV file.

    ``escape`` is the character that escapes a quote or itself inside a quoted field; by default
    quotes are doubled. ``null_marker`` is the unquoted text that represents null.
    """

    escape: str = QUOTE
    null_marker: str = ""

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape in ",\r\n":
            raise ValueError(
                "escape must be one character other than a comma or line end"
            )
        if set(self.null_marker) & set('",\r\n'):
            raise ValueError("null_marker must not hold a quote, comma or line end")

    def split(self, record: Column) -> Column:
        """Split a record into an array of values, keeping quotes that do not enclose a field."""
        pattern = F.lit(f"({self._quoted_pattern}|[^,]*+),")
        regex_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), pattern, 1)
        fields = F.when(record.contains(QUOTE), regex_fields).otherwise(
            F.split(record, ",")
        )
        return F.transform(fields, self._decode)

    def encode(self, values: Iterable[Column]) -> Column:
        """Serialize a record, quoting every value and writing nulls as the unquoted null marker."""
        replacement = "\\" + self.escape + "$0"

        def encode_field(value: Column) -> Column:
            escaped = F.regexp_replace(value, f'["{self._escape_pattern}]', replacement)
            quoted = F.concat(F.lit(QUOTE), escaped, F.lit(QUOTE))
            return F.coalesce(quoted, F.lit(self.null_marker))

        return F.concat_ws(",", *map(encode_field, values))

    def count_quotes(self, line: Column) -> Column:
        """Count the quotes in a line that open or close a field. Only the parity is exact."""
        for escaped in (self.escape * 2, self.escape + QUOTE):
            line = F.replace(line, F.lit(escaped))
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(QUOTE)))

    def is_well_formed(self, record: Column) -> Column:
        """Check whether every quote in a record encloses a field or is escaped inside one."""
        field_pattern = f'(?:{self._quoted_pattern}|[^",]*+)'
        return record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\r*\z")

    def _decode(self, field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.regexp_replace(inner, self._escaped_pattern, "$1")
        value = F.when(inner.contains(self.escape), unescaped).otherwise(inner)
        is_quoted = field.startswith(QUOTE) & field.endswith(QUOTE)
        return F.when(is_quoted, value).when(field != self.null_marker, field)

    @property
    def _escape_pattern(self) -> str:
        return rf"\x{{{ord(self.escape):x}}}"

    @property
    def _escaped_pattern(self) -> str:
        return f'{self._escape_pattern}(["{self._escape_pattern}])'

    @property
    def _quoted_pattern(self) -> str:
        escaped = '""' if self.escape == QUOTE else f"{self._escape_pattern}(?s:.)"
        return f'"(?:[^"{self._escape_pattern}]++|{escaped})*+"'


PLAIN_CSV = CsvDialect()
BACKSLASH_CSV = CsvDialect(escape="\\", null_marker=r"\N")
