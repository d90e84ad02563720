"""Test cross-polytope LSH, and compare nearest neighbour search with brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from squadledger.llm.cross_polytope import CrossPolytopeTables, hadamard
from squadledger.llm.neighbours import SearchSettings, nearest_neighbours
from tests.helpers import row_multiset
from tests.llm.corpora import documents

SCHEMA = "vec_id bigint, embedding array<double>"


def search_neighbours(
    spark, vectors: np.ndarray, settings: SearchSettings
) -> dict[int, list[tuple]]:
    df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours_by_query = defaultdict(list)
    neighbours_df = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 10, settings)
    for query_id, rank, neighbour_id, distance in sorted(
        row_multiset(neighbours_df).elements()
    ):
        assert rank == len(neighbours_by_query[query_id]) + 1
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )
        neighbours_by_query[query_id].append(neighbour_id)
    return neighbours_by_query


def find_exact_neighbours(vectors: np.ndarray) -> dict[int, list[int]]:
    def find_nearest(query_id: int) -> list[int]:
        sorted_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        return sorted_ids[sorted_ids != query_id][:10].tolist()

    return {query_id: find_nearest(query_id) for query_id in range(0, len(vectors), 50)}


def test_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)) * 4 == pytest.approx(np.array(signs))


def test_similar_vectors_collide_and_probing_starts_at_primary_cell():
    rng = np.random.default_rng(1)
    tables = CrossPolytopeTables.draw(dimension=50, tables=4, cells=2_000, seed=0)
    vectors = rng.normal(size=(300, 50))
    primary_cells = tables.nearest_cells(vectors, 1)
    perturbed_cells = tables.nearest_cells(
        7 * (vectors + 0.1 * rng.normal(size=vectors.shape)), 1
    )
    probed_cells = tables.nearest_cells(vectors[:3], 10**6)
    assert np.mean(primary_cells == perturbed_cells) > 0.6
    assert np.mean(primary_cells == primary_cells[::-1]) < 0.01
    assert (probed_cells[:, :, :1] == primary_cells[:3]).all()
    assert sorted(probed_cells[0].ravel()) == list(range(4 * tables.cells_per_table))


def test_recall_holds_for_out_of_sample_queries(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 48)) * rng.uniform(0.8, 1.2, (6_000, 1))
    actual = search_neighbours(spark, vectors, SearchSettings(sample_queries=40))
    expected = find_exact_neighbours(vectors)
    assert (
        np.mean(
            [
                len(set(actual[query_id]) & set(expected[query_id]))
                for query_id in expected
            ]
        )
        >= 9
    )


def test_oversized_cells_are_tiled_without_losing_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 1e-9 * rng.normal(size=(300, 8))
    exhaustive_settings = SearchSettings(tables=2, probes=10**6, tile_rows=16)
    assert search_neighbours(
        spark, vectors, exhaustive_settings
    ) == find_exact_neighbours(vectors)


def test_results_are_independent_of_pass_count(spark):
    vectors = np.random.default_rng(5).normal(size=(1_500, 24))
    single_pass_result, two_pass_result = (
        search_neighbours(
            spark, vectors, SearchSettings(tables=3, probes=2, passes=count)
        )
        for count in (1, 2)
    )
    assert single_pass_result == two_pass_result != find_exact_neighbours(vectors)


def test_query_with_too_few_candidates_probes_more_cells(spark):
    vectors = np.random.default_rng(4).normal(size=(120, 8))
    neighbours = search_neighbours(
        spark, vectors, SearchSettings(tables=1, rows_per_cell=2, probes=1)
    )
    assert {query_id: len(ids) for query_id, ids in neighbours.items()} == {
        0: 10,
        50: 10,
        100: 10,
    }


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        *[(1, [1.0, -1.0])] * 2,
        (3, [-4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        SCHEMA,
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert row_multiset(neighbours_df) == Counter(
        [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 5.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    df = documents(spark, rows, SCHEMA)
    assert row_multiset(nearest_neighbours(df, df)) == Counter()
