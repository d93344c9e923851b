"""Tests for the forest index's approximate nearest neighbours against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapeline.llm import jobs, neighbours
from tapeline.llm.forest import Forest
from tapeline.llm.neighbours import ForestIndex
from tests.conftest import sample_dir
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

RESULT_DTYPES = [
    ("query_id", "bigint"),
    ("rank", "int"),
    ("vec_id", "bigint"),
    ("score", "double"),
]


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def compute_recall(result, points, query_ids):
    """Check ranks and scores, then return recall@10. Each vector ID is its index in `points`."""
    actual, hits = to_sorted_tuples(result), 0
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = math.inf
        _, _, ids, scores = zip(*actual[10 * i : 10 * i + 10])
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(actual)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, scale):
    table = pq.read_table(f"{sample_dir(scale)}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    result = jobs.nearest_neighbours(spark, sample_dir(scale))
    assert result.dtypes == RESULT_DTYPES
    assert compute_recall(result, points, range(0, len(points), 100)) >= 0.9


def test_finds_unsampled_rows_across_blocks_with_skewed_data(spark):
    points = np.random.default_rng(0).normal(size=(3000, 24))
    points[::3] = points[0]
    vectors = make_vectors_df(spark, list(enumerate(points.tolist())))
    index = ForestIndex(vectors, sample_rows=500)
    result = index.search(vectors.filter("vec_id % 4 = 0"), block_rows=400)
    assert compute_recall(result, points, range(0, 3000, 4)) >= 0.9


def test_probe_visits_small_fraction_of_clustered_points():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 32))[rng.integers(100, size=4000)]
    points += 0.1 * rng.normal(size=points.shape)
    forest = Forest.grow(points, trees=8, leaf_size=16, seed=0)
    leaves = forest.probe(points[0], forest.leaves_needed(points, 10, 0.98), 11)
    assert np.isin(forest.leaves_of(points), leaves).any(axis=1).mean() < 0.1
    assert sorted(forest.walk(points[0])) == list(range(len(forest.leaf_sizes)))


def test_search_prunes_most_regions_of_clustered_data_without_changing_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 32))[rng.integers(100, size=6000)]
    points += 0.1 * rng.normal(size=points.shape)
    vectors = make_vectors_df(spark, list(enumerate(points.tolist())))
    index = ForestIndex(vectors, trees=8, sample_rows=4000)
    queries = vectors.filter("vec_id % 100 = 0")
    single_block_result = to_sorted_tuples(index.search(queries))
    captured_args = []
    original_deal = neighbours._deal
    monkeypatch.setattr(
        neighbours,
        "_deal",
        lambda *args: captured_args.extend(args) or original_deal(*args),
    )

    routed_result = index.search(queries, block_rows=40)
    assert to_sorted_tuples(routed_result) == single_block_result
    assert compute_recall(routed_result, points, range(0, 6000, 100)) >= 0.9
    num_visits = captured_args[0].count()
    num_regions = captured_args[1].select("region").distinct().count()
    assert num_regions == 128 and num_visits < 0.35 * num_regions * queries.count()


def test_finds_neighbours_for_vectors_of_less_common_dimension(spark):
    rows_2d = [(i, [1.0, float(i)]) for i in range(4)]
    rows_3d = [(10, [1.0, 1.0, 1.0]), (11, [1.0, 4.0, 5.0]), (12, [1.0, 1.0, 3.0])]
    vectors = make_vectors_df(spark, [*rows_2d, *rows_3d, (20, [1.0])])
    result = ForestIndex(vectors).search(
        vectors.filter("vec_id % 10 = 0"), neighbours=2, block_rows=1
    )
    assert to_sorted_tuples(result) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 2.0),
        (10, 1, 12, 2.0),
        (10, 2, 11, 5.0),
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (9, [1.0, 1.0]),
        (5, [1.0, -1.0]),
        (7, [4.0, 4.0]),
        (7, [4.0, 4.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors = make_vectors_df(
        spark, [*valid, *enumerate(invalid, 20), (None, [1.0, 0.1])]
    )
    result = ForestIndex(vectors).search(vectors.filter("vec_id = 0 OR vec_id >= 20"))
    assert to_sorted_tuples(result) == [
        (0, 1, 5, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 7, 5.0),
        (0, 4, 7, 5.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]]
)
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    rows = make_vectors_df(spark, rows)
    result = ForestIndex(rows).search(rows.filter("vec_id = 0"))
    assert (result.dtypes, result.collect()) == (RESULT_DTYPES, [])
