"""Tests for graph-based approximate nearest neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import count_row_values, with_conflicting_columns
from tests.support import to_dict_by_key
from tickmood.llm.neighbours import build_index, measure_recall, search_index
from tickmood.llm.proximity_graph import robust_prune
from tickmood.llm.queries import nearest_neighbours
from tickmood.sources.tables import literal_table


def embeddings(spark, rows):
    df = literal_table(spark, list(rows), "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def recall(result_df, vectors, k=20):
    """Compute recall@k against brute force, asserting that ranks and scores are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(
        count_row_values(result_df, "*").elements()
    ):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
    assert sorted(neighbours_by_query) == sorted(ids[ids % 20 == 0])
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


def test_search_has_high_recall_on_sample(spark, sample_dir):
    vectors = to_dict_by_key(
        pq.read_table(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    assert recall(nearest_neighbours(spark, sample_dir), vectors) >= 0.99


@pytest.mark.parametrize("shape", ["unequal lengths", "a crowd", "copies"])
def test_sharding_and_query_batching_keep_high_recall_and_index_all_rows(
    strained, shape
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4500, 48))
    if shape == "unequal lengths":
        matrix *= rng.lognormal(0, 0.5, (len(matrix), 1))
    else:
        matrix[::3] = matrix[0] + (0.01 * matrix[::3] if shape == "a crowd" else 0)
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = embeddings(strained, vectors.items())
    index = build_index(embeddings_df, shard_rows=1500)
    assert sorted(
        vec_id for (ids,) in count_row_values(index, "vec_ids") for vec_id in ids
    ) == list(vectors)
    result_df = search_index(
        index, embeddings_df.where("vec_id % 20 = 0"), 20, block_queries=100
    )
    assert recall(result_df, vectors) >= 0.95


def test_measured_recall_matches_brute_force_and_is_low_for_narrow_beam(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(1000, 48)).tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, degree=4)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    expected = recall(search_index(index, queries_df, 20, width=21), vectors)
    assert measure_recall(index, queries_df, 20, width=21) == expected < 0.9


def test_pruning_prefers_edges_in_diverse_directions():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [0, 3], [0.6, -1.9]], np.float32)
    source_nodes = np.array([0])
    candidates = np.array([[2, 3, -1, 1, 4]])
    assert robust_prune(points, source_nodes, candidates, 4, slack=1.0).tolist() == [
        [1, 3, -1, -1]
    ]
    assert robust_prune(points, source_nodes, candidates, 4, slack=1.2).tolist() == [
        [1, 3, 4, -1]
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 100), (None, [9.0, 9.0]), (7, [1.0, 2.0, 3.0])]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, 0.0]),
        (2, [-1e100, 0.0]),
    ]
    embeddings_df = embeddings(spark, rows)
    index = build_index(embeddings_df, shard_rows=2)
    result_df = search_index(index, embeddings_df.where("vec_id NOT IN (2, 3, 4)"), 20)
    assert count_row_values(result_df, "*") == {
        (1, 1, 3, 2.0): 1,
        (1, 2, 4, 2.0): 1,
        (1, 3, 2, -1e100): 1,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert not count_row_values(search_index(build_index(empty_df), empty_df, 20), "*")
