from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retailflow.llm import jobs, neighbours
from retailflow.llm.binary_codes import BinaryHasher, MultiIndexHashTables
from retailflow.llm.neighbours import HammingIndex
from tests.comparison import get_final_plan
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(ids),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def collect_ranked_neighbours(rows) -> dict[int, list[int]]:
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize(
    ("bits", "size"), [(64, 3000), (64, 1), (13, 500), (2, 9), (64, 0)]
)
def test_probing_returns_exactly_the_codes_within_hamming_radius(bits, size):
    rng = np.random.default_rng(size)
    codes = rng.integers(0, 2**bits, size, np.uint64)
    tables = MultiIndexHashTables(codes, bits)
    for code in [*codes[:5], np.uint64(2**bits - 1)]:
        for radius in range(bits + 1):
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            assert tables.within(int(code), radius).tolist() == expected.tolist()


def test_learned_rotation_recovers_hypercube_vertices():
    rng = np.random.default_rng(1)
    vertices = rng.choice([-1.0, 1.0], (2000, 4))
    rotated = (vertices + rng.normal(0, 0.2, vertices.shape)) @ np.linalg.qr(
        rng.random((4, 4))
    )[0]
    codes = BinaryHasher.learn(rotated).codes(rotated)
    assert (
        len(set(zip(codes.tolist(), map(tuple, vertices))))
        == len(set(codes.tolist()))
        == 16
    )


def test_recall_and_scores_against_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    result_df = jobs.find_nearest_neighbours(spark, sample_dir("sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    result_rows = result_df.collect()
    neighbours_by_query = collect_ranked_neighbours(result_rows)
    hits = 0
    assert set(neighbours_by_query) == {vec_id for vec_id in ids if vec_id % 50 == 0}
    for query_id, nearest_ids in neighbours_by_query.items():
        similarities = dict(zip(ids, vectors @ vectors[ids.index(query_id)])) | {
            query_id: -2
        }
        assert (
            nearest_ids == sorted(nearest_ids, key=lambda vec_id: -similarities[vec_id])
            and len(nearest_ids) == 5
        )
        hits += len(
            set(nearest_ids)
            & set(sorted(ids, key=lambda vec_id: -similarities[vec_id])[:5])
        )
        for row in (row for row in result_rows if row.query_id == query_id):
            assert row.score == pytest.approx(similarities[row.vec_id], abs=1e-12)
    assert hits >= 0.95 * len(result_rows)


def test_recall_on_skewed_vectors_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_BLOCK", 80 * 40)
    points = np.random.default_rng(2).normal(size=(600, 80))
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    index = HammingIndex.build(vectors_df, k=3, sample_rows=300, probe_rows=100)
    assert (
        index.rows.count() == 600
        and index.radius < 40
        and index.measured_recall >= 0.99
    )
    queries_df = vectors_df.filter("vec_id < 100")
    approximate = collect_ranked_neighbours(index.search(queries_df, 3).collect())
    exact = collect_ranked_neighbours(index.search_exactly(queries_df, 3).collect())
    assert approximate[3] == exact[3] == [0, 6, 9]
    assert (
        sum(
            len(set(approximate[query_id]) & set(exact[query_id]))
            for query_id in range(100)
        )
        >= 270
    )


def test_skips_invalid_rows_and_expands_radius_for_outlier_query(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [1, np.nan, 1],
        [1, np.inf, 1],
        [1, 1],
    ]
    rows = [(vec_id, [1, 2, 3]) for vec_id in (1, 2, 3, 3, None)] + [(4, [2, 4, 6])]
    vectors_df = make_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    index = HammingIndex.build(vectors_df, k=2)
    assert (index.size, index.radius) == (5, 0)
    queries_df = vectors_df.union(make_vectors_df(spark, [(50, [-3, -1, 0])]))
    expected = {
        1: [2, 3, 4],
        2: [1, 3, 4],
        3: [1, 2, 4],
        4: [1, 2, 3],
        50: [1, 2, 3, 4],
    }
    assert collect_ranked_neighbours(index.search(queries_df, 5).collect()) == expected


def test_ranks_by_cosine_similarity_beyond_float32_precision(spark):
    rng = np.random.default_rng(3)
    query, centre = rng.normal(size=(2, 32))
    points = centre + rng.normal(0, 1e-8, (400, 32))
    expected_ids = np.argsort(-points @ query / np.linalg.norm(points, axis=1))[
        :3
    ].tolist()
    # Duplicate rows of the nearest neighbour must not push the next two out of the top k.
    ids = [*range(400), *[expected_ids[0]] * 100]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": points[ids].tolist()})
    )
    queries_df = spark.createDataFrame(
        pa.table({"vec_id": [-1], "embedding": [query.tolist()]})
    )
    assert collect_ranked_neighbours(
        HammingIndex.build(vectors_df, k=3).search(queries_df, 3).collect()
    ) == {-1: expected_ids}


def test_tiles_are_shuffled_once_by_partition_id(spark, small_dir):
    vectors_df = jobs.read_table(spark, small_dir, "embeddings")
    plan = get_final_plan(
        HammingIndex.build(vectors_df, k=3).search_exactly(vectors_df, 3)
    ).lower()
    assert plan.count("exchange shufflepartitionidpassthrough") == 2
    assert "hashpartitioning(tile" not in plan


def test_index_save_and_load_round_trip(spark, small_dir, tmp_path):
    vectors_df = jobs.read_table(spark, small_dir, "embeddings")
    index_dir = str(tmp_path / "index")
    built = HammingIndex.build(vectors_df, k=3)
    built.save(index_dir)
    loaded = HammingIndex.load(spark, index_dir)
    assert (loaded.size, loaded.radius) == (built.size, built.radius)
    assert sorted(loaded.search(vectors_df, 3).collect()) == sorted(
        built.search(vectors_df, 3).collect()
    )
