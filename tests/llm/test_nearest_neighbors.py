"""Test LSH probe sequences against exhaustive enumeration and nearest neighbors against brute-force search."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.llm.support import make_conflicting_columns
from tests.support import create_df, stored
from wardcast.llm.nearest_neighbors import SearchConfig, nearest_neighbors
from wardcast.llm.queries import embedding_neighbors
from wardcast.llm.stable_hashing import StableHashes, tune_hashes

SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"} | make_conflicting_columns(
    "score", "rank", "query_id", "shard"
)


def create_vectors_df(spark, rows):
    return create_df(
        spark,
        [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows],
        SCHEMA,
    )


def make_clustered_points(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[rng.integers(0, 40, n)] * 5 + rng.normal(
        size=(n, 16)
    )


def check_and_compute_recall(result_df, points: dict, query_stride: int) -> float:
    """Validate every rank and score, then return recall@10 against the exact nearest neighbors."""
    rows = result_df.orderBy("rank").collect()
    hits = []
    for query_id in (vec_id for vec_id in points if vec_id % query_stride == 0):
        distances = {
            vec_id: math.dist(points[query_id], point)
            for vec_id, point in points.items()
            if vec_id != query_id
        }
        nearest_ids, query_rows = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        ), [row for row in rows if row.query_id == query_id]
        actual_ids = [row.vec_id for row in query_rows]
        assert [row.rank for row in query_rows] == list(
            range(1, 11)
        ) and actual_ids == [vec_id for vec_id in nearest_ids if vec_id in actual_ids]
        assert [row.score for row in query_rows] == pytest.approx(
            [distances[vec_id] for vec_id in actual_ids], rel=1e-14
        )
        hits.extend(vec_id in actual_ids for vec_id in nearest_ids[:10])
    assert len(hits) == len(rows)
    return np.mean(hits)


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    hashes = replace(StableHashes.draw(5, 2, 4, 1.0, seed=0), n_probes=60)
    query = np.arange(5.0)[None]
    bucket_offsets = (hashes.directions @ query[0] + hashes.shifts) % 1
    query_buckets = hashes.buckets(query)[0]
    costs = {}
    for table, perturbation in product(
        range(2), map(np.array, product((-1, 0, 1), repeat=4))
    ):
        key = np.append(
            perturbation * hashes.strides[table], query_buckets[table]
        ).sum()
        costs[key] = (
            np.select(
                [perturbation < 0, perturbation > 0],
                [bucket_offsets[table], 1 - bucket_offsets[table]],
            )
            ** 2
        ).sum()
    assert hashes.probes(query)[0].tolist() == sorted(costs, key=costs.get)[:60]


def test_tuned_probes_scan_small_fraction_of_clustered_data():
    points = make_clustered_points(4000)
    nearest_ids = np.linalg.norm(points[:50, None] - points, axis=2).argsort(axis=1)[
        :, 1:11
    ]
    hashes = tune_hashes(
        points[:50].repeat(10, axis=0),
        points[nearest_ids.ravel()],
        0.97,
        3,
        256,
        seed=0,
    )
    assert (
        np.mean(
            [
                np.isin(hashes.buckets(points), probes).any(axis=1).mean()
                for probes in hashes.probes(points[:20])
            ]
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "block_rows", [100_000, 150], ids=["one shard", "split shards"]
)
def test_recall_with_duplicate_vectors_and_outlier(spark, block_rows):
    points = make_clustered_points(3000)
    points[::3], points[20] = points[0], 1e6
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    config = SearchConfig(n_tuning_queries=50, block_rows=block_rows)
    assert (
        check_and_compute_recall(
            nearest_neighbors(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), rules=config
            ),
            dict(enumerate(points)),
            20,
        )
        >= 0.9
    )


@pytest.mark.usefixtures("either_join")
def test_skips_invalid_vectors_and_breaks_ties_by_lower_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (-5, [1.0, 4.0]),
        (3, [4.0, 1.0]),
        (3, [4.0, 1.0]),
        (3, [9.0, 9.0]),
        (7, [1.0, 1.0]),
        (None, [1.0, 2.0]),
    ]
    vectors_df = create_vectors_df(
        spark, rows + [(100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    result_df = nearest_neighbors(vectors_df, vectors_df.filter("vec_id % 100 = 0"))
    assert sorted(result_df.collect()) == [(0, 1, 7, 0), (0, 2, -5, 3), (0, 3, 3, 3)]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    points = {
        n: point[: 3 if n >= 90 else 4]
        for n, point in enumerate(make_clustered_points(150).tolist())
    }
    vectors_df = create_vectors_df(spark, points.items())
    result_df = nearest_neighbors(vectors_df, vectors_df.filter("vec_id % 100 = 0"))
    for query_id in (0, 100):
        same_dim_points = {
            n: point
            for n, point in points.items()
            if len(point) == len(points[query_id])
        }
        assert (
            check_and_compute_recall(
                result_df.filter(f"query_id = {query_id}"), same_dim_points, 100
            )
            == 1
        )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = create_vectors_df(spark, [(0, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert [
        nearest_neighbors(*input_dfs).count()
        for input_dfs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_query_meets_recall_target(spark, small_tables):
    points = {
        row["vec_id"]: row["embedding"] for row in stored(small_tables, "embeddings")
    }
    assert (
        check_and_compute_recall(embedding_neighbors(spark, small_tables), points, 100)
        >= 0.9
    )
