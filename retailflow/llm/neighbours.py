"""Approximate nearest neighbour search by cosine similarity: multi-index hashing, exact reranking.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is dropped if its id or vector is
null, or if the vector is zero, contains a null, has a non-finite norm, or does not have the most
common dimension. Rows with the same id are treated as one item, which takes the score of its
best-matching row and is excluded from its own results.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.binary_codes import BinaryHasher, MultiIndexHashTables
from retailflow.llm.tasks import deal_groups, ship_package
from retailflow.operators.ordered import top_n_per_group
from retailflow.sources.filesystem import Location
from retailflow.workspace import materialize

# Vector elements per index shard or query block: 32 MB as doubles.
NUMBERS_PER_BLOCK = 1 << 22

_ROWS, _DESCRIPTION = "rows.parquet", "index.json"
_MATCH_DTYPE = np.dtype(
    [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"), ("hamming", "i4")]
)


@dataclass(frozen=True)
class HammingIndex:
    """Index of valid vectors and their binary codes, split into shards that each fit one task."""

    rows: DataFrame
    size: int
    hasher: BinaryHasher
    radius: int
    measured_recall: float
    """Fraction of the probe queries' exact (brute-force) neighbours that lie within ``radius``."""

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        recall: float = 0.99,
        sample_rows: int = 4096,
        probe_rows: int = 256,
    ) -> HammingIndex:
        """Build the index and choose the smallest radius that reaches ``recall`` at ``k``.

        The rotation is trained on at most ``sample_rows`` rows. The radius is calibrated by
        comparing at most ``probe_rows`` rows with all rows. Both use hash-based sampling.
        """
        valid_df = _filter_valid_vectors(vectors)
        dimension_counts = valid_df.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, size = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("embedding") == dimension)
        sample = _to_matrix(
            _sample(valid_df, size, sample_rows).toArrow()["embedding"], dimension
        )
        hasher = BinaryHasher.learn(sample if size else np.ones((1, 1)))
        index = cls(_encode_vectors(valid_df, hasher), size, hasher, hasher.bits, 1.0)
        ground_truth = index._nearest(
            _sample(index.rows, size, probe_rows), probe_rows, k, None
        )
        distances = np.sort([row.hamming for row in ground_truth.collect()])
        if size <= k or not len(distances):
            return index
        radius = int(distances[ceil(recall * len(distances)) - 1])
        return replace(
            index, radius=radius, measured_recall=float(np.mean(distances <= radius))
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write completes."""
        target = Location(self.rows.sparkSession, folder)
        self.rows.write.parquet((target / _ROWS).path)
        metadata = {
            "size": self.size,
            "hasher": {
                name: array.tolist() for name, array in vars(self.hasher).items()
            },
            "radius": self.radius,
            "measured_recall": self.measured_recall,
        }
        (target / _DESCRIPTION).create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HammingIndex:
        """Load an index written by ``save``, without retraining or re-encoding."""
        source = Location(spark, folder)
        metadata = json.loads((source / _DESCRIPTION).read_text())
        hasher_params = {
            name: np.array(values) for name, values in metadata.pop("hasher").items()
        }
        rows = spark.read.parquet((source / _ROWS).path)
        return cls(rows, hasher=BinaryHasher(**hasher_params), **metadata)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within the Hamming radius.

        Queries with too few matches are retried with a larger radius. If the index has fewer than
        ``k`` other items, all of them are returned. The output columns are ``query_id``, ``rank``
        (1-based, ties broken by smaller id), ``vec_id``, ``score`` (double-precision cosine
        similarity of the original vectors) and ``hamming`` (distance between their binary codes).
        """
        pending = _encode_vectors(_filter_valid_vectors(queries), self.hasher)
        radius, step, results = self.radius, 4, None
        while (num_pending := pending.count()) or results is None:
            matches = materialize(self._nearest(pending, num_pending, k, radius))
            if radius >= self.hasher.bits:
                return matches if results is None else results.union(matches)
            completed_ids = matches.filter(F.col("rank") == k).select("query_id")
            completed_matches = matches.join(completed_ids, "query_id", "left_semi")
            results = (
                completed_matches
                if results is None
                else results.union(completed_matches)
            )
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            radius = min(radius + step, self.hasher.bits)
            step = 4 * step
        return results

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force version of ``search``, as ground truth for measuring its recall."""
        encoded_queries = _encode_vectors(_filter_valid_vectors(queries), self.hasher)
        return self._nearest(encoded_queries, encoded_queries.count(), k, None)

    def _nearest(
        self, queries: DataFrame, count: int, k: int, radius: int | None
    ) -> DataFrame:
        """Search each tile (index shard and query block pair) and merge the top ``k`` per query."""
        hasher = self.hasher
        block_rows = max(1, NUMBERS_PER_BLOCK // hasher.dimension)
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        shards = max(cores, ceil(self.size / block_rows))
        blocks = max(1, ceil(count / block_rows))

        def group_by_tile(
            rows: DataFrame,
            split_col: str,
            splits: int,
            replica_col: str,
            replicas: int,
        ) -> GroupedData:
            replica_id = F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))).alias(
                replica_col
            )
            split_id = F.pmod("draw", F.lit(splits)).cast("int").alias(split_col)
            replicated = rows.select(
                "vec_id", "embedding", "code", split_id, replica_id
            )
            tiled = replicated.withColumn(
                "tile", F.col("block") * shards + F.col("shard")
            )
            return deal_groups(
                tiled.drop(split_col, replica_col), "tile", shards * blocks
            ).groupBy("tile")

        index_groups = group_by_tile(self.rows, "shard", shards, "block", blocks)
        query_groups = group_by_tile(queries, "block", blocks, "shard", shards)
        matches = index_groups.cogroup(query_groups).applyInArrow(
            lambda shard, block: _search_tile(shard, block, hasher, k, radius),
            "query_id bigint, vec_id bigint, score double, hamming int",
        )
        best_matches = matches.groupBy("query_id", "vec_id").agg(
            F.max(F.struct("score", "hamming")).alias("best")
        )
        ranked = top_n_per_group(
            best_matches, ["query_id"], [F.desc("best.score"), "vec_id"], k
        )
        return ranked.select(
            "query_id", F.col("rank_no").alias("rank"), "vec_id", "best.*"
        )


def _search_tile(
    shard: pa.Table, block: pa.Table, hasher: BinaryHasher, k: int, radius: int | None
) -> pa.Table:
    """Return each query's top ``k`` ids in one shard, limited to ``radius`` unless it is None."""
    ids, vectors, norms, codes = _to_numpy_columns(
        shard.sort_by("vec_id"), hasher.dimension
    )
    unit_vectors = (vectors / norms[:, None]).astype(np.float32)
    # Keep enough candidates for ``k`` distinct ids, even if they include every duplicate id.
    min_rows = k + len(ids) - len(np.unique(ids))
    hash_tables = MultiIndexHashTables(codes, hasher.bits)
    matches = []
    for query_id, query, norm, code in zip(*_to_numpy_columns(block, hasher.dimension)):
        rows = (
            np.arange(len(ids))
            if radius is None
            else hash_tables.within(int(code), radius)
        )
        rows = _select_candidates(
            rows[ids[rows] != query_id], unit_vectors, query / norm, min_rows
        )
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie.
        scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
        top_k = {}
        for position in np.argsort(-scores, kind="stable"):
            row = rows[position]
            top_k.setdefault(
                ids[row], (scores[position], int(codes[row] ^ code).bit_count())
            )
            if len(top_k) == k:
                break
        matches.extend(
            (query_id, vec_id, *metrics) for vec_id, metrics in top_k.items()
        )
    match_array = np.array(matches, _MATCH_DTYPE)
    return pa.table({name: match_array[name].copy() for name in _MATCH_DTYPE.names})


def _select_candidates(
    rows: np.ndarray, unit_vectors: np.ndarray, query: np.ndarray, top_n: int
) -> np.ndarray:
    """Return the indices in ``rows`` that may be among the ``top_n`` nearest to a unit-norm query.

    Filters by single-precision cosine similarity, with a tolerance for the worst-case rounding
    error so that no true neighbour is dropped.
    """
    if len(rows) <= top_n:
        return rows
    approx_scores = unit_vectors.take(rows, axis=0) @ query.astype(np.float32)
    tolerance = 2 * (len(query) + 2) * np.finfo(np.float32).eps
    return rows[
        approx_scores >= np.partition(approx_scores, -top_n)[-top_n] - tolerance
    ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(embedding, F.lit(0.0), lambda acc, x: acc + x * x)
    # A null component makes the sum null, and Spark orders NaN above infinity.
    has_valid_norm = F.exists(F.array(squared_norm), lambda x: (x > 0) & (x < inf))
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return rows.filter(F.isnotnull("vec_id") & has_valid_norm)


def _encode_vectors(valid_df: DataFrame, hasher: BinaryHasher) -> DataFrame:
    """Materialize rows with a binary ``code`` and a ``draw`` salt to avoid skew from duplicates."""
    ship_package(valid_df.sparkSession)

    def encode_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            hasher.codes(_to_matrix(vectors, hasher.dimension)).view(np.int64)
        )

    code = F.arrow_udf(encode_batch, "bigint")("embedding").alias("code")
    salt = F.xxhash64("vec_id", F.monotonically_increasing_id()).alias("draw")
    filtered_df = valid_df.filter(F.size("embedding") == hasher.dimension)
    return materialize(filtered_df.select("*", code, salt))


def _sample(rows: DataFrame, size: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` of ``size`` rows without replacement, taking the lowest hashes."""
    row_hash = F.xxhash64("vec_id", "embedding")
    candidates = rows.filter(
        row_hash <= min(2**64 * 4 * limit // max(size, 1), 2**64 - 1) - 2**63
    )
    return (rows if candidates.isEmpty() else candidates).orderBy(row_hash).limit(limit)


def _to_numpy_columns(table: pa.Table, dimension: int) -> tuple[np.ndarray, ...]:
    vectors = _to_matrix(table["embedding"], dimension)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return (
        table["vec_id"].to_numpy(),
        vectors,
        norms,
        table["code"].to_numpy().view(np.uint64),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimension)
