"""Document column expressions and a sparse join that avoids shuffling every document's text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import join_parent

# Maximum rows in the bitmap broadcast by ``sparse_join``: 16 MB at two bigints per row.
BITMAP_WORDS = 1 << 20


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def row_key() -> Column:
    """Build a non-null key that distinguishes rows with the same id but different text."""
    text = F.col("text").cast("string")
    return F.concat_ws(":", doc_id(), F.xxhash64(text), F.octet_length(text)).alias(
        "row_key"
    )


def row_as_struct() -> Column:
    """Nest all columns in a ``doc`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("doc")


def sparse_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or inner join wide rows to a lookup table (one row per key) that only some rows match.

    A bitmap of the hashed lookup keys is broadcast as a prefilter, and only rows that hit it are
    shuffled. The bitmap size is capped, so beyond tens of millions of keys it saturates and this
    degrades to a regular join with the same result. Both inputs are read twice.
    """
    key_hash = F.xxhash64(key)
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).alias("_word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_idx).agg(F.bit_or(mask).alias("_bits"))
    probed_df = rows.select("*", word_idx).join(F.broadcast(bitmap_df), "_word", "left")
    is_hit = F.coalesce(F.col("_bits").bitwiseAND(mask), F.lit(0)) != 0
    hits_df, misses_df = (
        probed_df.filter(cond).select(rows.columns) for cond in (is_hit, ~is_hit)
    )
    if how == "inner":
        return join_parent(hits_df, lookup_df, key)
    return hits_df.join(lookup_df, key, "left").unionByName(
        misses_df, allowMissingColumns=True
    )
