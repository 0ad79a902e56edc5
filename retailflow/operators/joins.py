"""Equi-joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from retailflow.session import get_parallelism
from retailflow.workspace import materialize

ROWS_PER_TILE = 512
# About 30 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000
# The Bloom filter has at most MAX_BROADCAST_ROWS 64-bit words. At 32 keys per word its false
# positive rate is about 50%, so it is no longer worth applying.
BITS_PER_KEY = 3
MAX_KEYS_PER_WORD = 32


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Return each row and a copy with ``first`` and ``second`` swapped, in a single pass."""
    swapped = F.struct(F.col(second).alias(first), F.col(first).alias(second))
    other_columns = (name for name in pairs.columns if name not in (first, second))
    symmetric = pairs.select(
        F.inline(F.array(F.struct(first, second), swapped)), *other_columns
    )
    return symmetric.select(pairs.columns)


def join_parent(rows: DataFrame, parents: DataFrame, *keys: str) -> DataFrame:
    """Perform a many-to-one inner join that keeps ``rows`` distributed across tasks.

    For a plain inner join Spark broadcasts the side with the smaller files. If that is the many
    side, the task with a hot parent key processes all of its rows. The left side of a left join is
    never broadcast, and the ``coalesce`` stops the optimizer from rewriting it as an inner join.
    """
    key = keys[0]
    joined = rows.join(parents.selectExpr("*", f"{key} AS _parent"), list(keys), "left")
    return joined.filter(f"coalesce({key} = _parent, false)").drop("_parent")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, ensuring that Spark can split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides were shuffled for
    this join and nothing downstream reuses that shuffle. An aggregation on the same key, before or
    after the join, prevents this. Adding one bit of the key's hash to the join key forces a
    dedicated shuffle; the full hash would add eight incompressible bytes to every row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hash_bit = f"xxhash64({', '.join(keys)}) & 1 AS _route"
    rows = rows.selectExpr("*", hash_bit)
    lookup = lookup.selectExpr("*", hash_bit)
    if how == "inner":
        return join_parent(rows, lookup, *keys, "_route").drop("_route")
    return rows.join(lookup, [*keys, "_route"], how).drop("_route")


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_count: int
) -> DataFrame:
    """Inner join to a narrow table, broadcasting it if small and using ``lookup_join`` if not."""
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key)
    return lookup_join(rows, lookup, key)


def having_keys(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Semi join ``rows`` to ``keys``, where ``at_most`` is an upper bound on the key count.

    ``rows`` is not shuffled if the keys can be broadcast directly or with ``build_id_bitmap``.
    Otherwise only the rows that pass the prefilter (see ``sift``) are shuffled.
    """
    if (matched := _try_broadcast_join(rows, keys, at_most, "left_semi")) is not None:
        return matched
    keys = _cast_keys_to_match(rows, keys)
    candidates = (
        _bloom_filter_join(rows, keys, "left_semi")
        if _fits_bloom_filter(at_most)
        else rows
    )
    return lookup_join(candidates, keys.distinct(), keys.columns, "left_semi").select(
        rows.columns
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Return the complement of ``having_keys``. May scan ``rows`` twice to reduce the shuffle."""
    if (unmatched := _try_broadcast_join(rows, keys, at_most, "left_anti")) is not None:
        return unmatched
    keys = _cast_keys_to_match(rows, keys)
    false_positives = lookup_join(
        sift(rows, keys, at_most), keys, keys.columns, "left_anti"
    )
    if not _fits_bloom_filter(at_most):
        return false_positives.select(rows.columns)
    return _bloom_filter_join(rows, keys, "left_anti").unionByName(false_positives)


def sift(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Prefilter ``rows`` against up to ``at_most`` keys, without shuffling ``rows``.

    Every matching row is kept. If there are too many keys to broadcast even as a bitmap, the result
    includes false positives, at a rate that grows with the key count.
    """
    if (matched := _try_broadcast_join(rows, keys, at_most, "left_semi")) is not None:
        return matched
    return (
        _bloom_filter_join(rows, keys, "left_semi")
        if _fits_bloom_filter(at_most)
        else rows
    )


def build_id_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, Column] | None:
    """Return an exact broadcast bitmap of integer ids and its join condition.

    Each row (``_word``, ``_bits``) covers 64 consecutive ids, and empty words are omitted. Scans
    ``keys`` eagerly. Returns ``None`` if it is not a single integer column or needs too many words.
    """
    name, *extra_columns = keys.columns
    types = (df.schema[name].dataType for df in (rows, keys))
    if extra_columns or not all(isinstance(dtype, IntegralType) for dtype in types):
        return None
    word = F.expr(f"shiftright({name}, 6)")
    bit = F.expr(f"shiftleft(1L, int({name} & 63))")
    if keys.agg(F.approx_count_distinct(word)).first()[0] > MAX_BROADCAST_ROWS:
        return None
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return F.broadcast(bitmap), (word == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit) != 0
    )


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, handling hot keys that Spark cannot split in a plain join."""
    childless = parents.join(children.select(key).distinct(), key, "left_anti")
    return lookup_join(children, parents, key).unionByName(
        childless, allowMissingColumns=True
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their matches across tasks.

    A hot key can be small in bytes and still produce most of the output, which AQE does not detect.
    Its left rows are hashed into salt buckets (tiles), and its right rows are replicated to each.
    """
    keys = list(keys)
    parallelism = get_parallelism(left.sparkSession)
    required_tiles = F.ceil(F.count("*") / rows_per_tile).alias("_tiles")
    # Materialize so that Spark knows the size and broadcasts the hot keys only if they are small.
    hot_keys = materialize(left.groupBy(keys).agg(required_tiles).filter("_tiles > 1"))
    tile_count = F.least(F.coalesce("_tiles", F.lit(1)), F.lit(4 * parallelism))
    salt = F.pmod(F.xxhash64(*left.columns), tile_count)
    all_salts = F.explode(F.sequence(F.lit(0), tile_count - 1))
    salted = left.join(hot_keys, keys, "left").withColumn("_tile", salt).drop("_tiles")
    replicated = (
        right.join(hot_keys, keys, "left").withColumn("_tile", all_salts).drop("_tiles")
    )
    return (
        salted.repartition(parallelism, *keys, "_tile")
        .join(replicated, [*keys, "_tile"])
        .drop("_tile")
    )


def _try_broadcast_join(
    rows: DataFrame, keys: DataFrame, at_most: int, how: str
) -> DataFrame | None:
    """Return an exact broadcast semi or anti join, or ``None`` if the keys cannot be broadcast."""
    if at_most <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), keys.columns, how).select(rows.columns)
    bitmap = build_id_bitmap(rows, keys)
    return rows.join(*bitmap, how) if bitmap else None


def _fits_bloom_filter(key_count: int) -> bool:
    return key_count <= MAX_BROADCAST_ROWS * MAX_KEYS_PER_WORD


def _cast_keys_to_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    # Equal values produce the same hash only if they have the same data type.
    return keys.select(
        *(
            F.col(name).try_cast(rows.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )


def _bloom_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``rows`` to a broadcast Bloom filter of the keys."""
    cast_keys = _cast_keys_to_match(rows, keys)
    key_hash = F.xxhash64(*keys.columns)
    word = F.pmod(key_hash, F.lit(MAX_BROADCAST_ROWS))
    mask = _bloom_bit_mask(key_hash)
    bloom_filter = cast_keys.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _bloom_bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
