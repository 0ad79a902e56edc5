"""Operators that prepare training data for language models.

Operators take ``docs``, any DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, null ids pass
through, duplicate rows produce duplicate results, empty input produces empty output, and other
columns are ignored regardless of their names. Memory per task is limited to one bounded batch of
rows plus a small multiple of the longest text.
"""
