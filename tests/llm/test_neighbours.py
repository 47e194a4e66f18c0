"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from orderflow.llm.cross_polytope import CrossPolytopeTables, apply_hadamard_transform
from orderflow.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.support import frame, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, score string, bucket string, buckets string"


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.eye(8)
    apply_hadamard_transform(matrix)
    assert matrix.tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    tables = CrossPolytopeTables.draw(3, 2, buckets=100, seed=0)
    vectors = np.random.default_rng(0).normal(size=(9, 4))
    probes = tables.probes(vectors, tables.bucket_count)
    assert (tables.axes, tables.bucket_count) == ((4, 4, 1), 128)
    assert np.array_equal(probes[:, :, :1], tables.probes(vectors, 1))
    assert np.array_equal(probes[:, :, :7], tables.probes(vectors, 7))
    assert all(
        sorted(vector_probes.ravel()) == list(range(256)) for vector_probes in probes
    )


def test_recall_holds_beyond_tuning_sample_with_skewed_bucket(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.1, 10, (3000, 1))
    vectors[::3] = (
        vectors[0] + rng.normal(size=(1000, 24)) * np.abs(vectors[0]).mean() / 100
    )
    corpus_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    settings = SearchSettings(tables=6, tuning_queries=60, block_rows=64)
    neighbours = collect_sorted(
        find_nearest_neighbours(
            corpus_df.filter("vec_id % 10 = 0"), corpus_df, 5, settings
        )
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 10)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 3000, 10) for rank in range(1, 6)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3]))
    assert all(
        score == pytest.approx(similarities[query_id, vec_id], abs=1e-14)
        for query_id, _, vec_id, score in neighbours
    )
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in neighbours}
    ) >= 0.93 * len(ground_truth)


def test_breaks_ties_by_smallest_id(spark):
    corpus_df = frame(spark, VECTOR_SCHEMA, enumerate([[0.1, 0.3], [0.2, 0.6]] * 45))
    neighbours_df = find_nearest_neighbours(
        corpus_df.filter("vec_id IN (1, 80)"), corpus_df, 3
    )
    assert collect_sorted(neighbours_df, "query_id", "rank", "vec_id") == [
        *((1, rank, vec_id) for rank, vec_id in enumerate([0, 2, 3], 1)),
        *((80, rank, vec_id) for rank, vec_id in enumerate([0, 1, 2], 1)),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1e300, 0, 0]),
        (0, [1e300, 0, 0]),
        (1, [-1e-300, 0, 0]),
        (2, [3, 4]),
        (3, [0, 0, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [1, -math.inf, 0],
    ]
    corpus_df = frame(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1, 0, 0]), *enumerate(invalid_vectors, 10)],
    )
    neighbours_df = find_nearest_neighbours(
        corpus_df.filter("vec_id NOT IN (1, 2, 3)"), corpus_df, 5
    )
    assert collect_sorted(neighbours_df) == [
        (0, 1, 2, pytest.approx(0.6)),
        (0, 2, 3, 0),
        (0, 3, 1, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates_returns_no_rows(spark, rows):
    neighbours_df = find_nearest_neighbours(
        frame(spark, VECTOR_SCHEMA, rows), frame(spark, VECTOR_SCHEMA, rows), 5
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours_df.isEmpty()
