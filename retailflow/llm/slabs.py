"""Slice long text to limit memory use, since a full word list takes ten times the text's size."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import AnyStr

SLAB_LENGTH = 1 << 16


def iter_text_slices(text: AnyStr, separator: re.Pattern[AnyStr]) -> Iterator[AnyStr]:
    """Yield consecutive slices, each ending before the first ``separator`` past ``SLAB_LENGTH``.

    ``separator`` must match a single character between words so that no word is split. Empty text
    yields one empty slice.
    """
    start = 0
    while match := separator.search(text, start + SLAB_LENGTH):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
