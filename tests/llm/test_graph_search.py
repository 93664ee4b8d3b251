"""Test nearest-neighbour graph construction and search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit

from textwarden.cluster import create_local_df
from textwarden.llm import jobs
from textwarden.llm.graph_search import search_graph
from textwarden.llm.neighbour_graph import build_graph
from textwarden.llm.scored_lists import get_block_id


def embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def nearest(scores: np.ndarray, k: int) -> set[int]:
    return set(np.argsort(-scores)[:k].tolist())


def test_spark_and_numpy_assign_same_block_ids(spark):
    ids = [-(2**63), -1, 0, 20, 2**31 - 1, 2**63 - 1]
    block_ids_df = create_local_df(spark, zip(ids), "id bigint").select(
        get_block_id(col("id"), 12)
    )
    assert [row[0] for row in block_ids_df.collect()] == get_block_id(
        np.array(ids), 12
    ).tolist()
    assert np.bincount(get_block_id(np.arange(0, 24_000, 20), 12)).min() > 70


def test_nn_descent_has_high_recall_for_indexed_vectors_and_unseen_queries(spark):
    points = np.random.default_rng(0).normal(size=(3050, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    indexed = points[:3000]
    scores = points @ points[:3000].T
    np.fill_diagonal(scores, -np.inf)
    graph = build_graph(embeddings(spark, enumerate(indexed.tolist())), degree=12)
    adjacency = dict(graph.links.collect())
    assert len(adjacency) == 3000 and max(map(len, adjacency.values())) <= 24
    assert (
        np.mean(
            [
                len(nearest(scores[node], 10).intersection(neighbours))
                for node, neighbours in adjacency.items()
            ]
        )
        > 9
    )
    results = search_graph(
        graph, embeddings(spark, enumerate(points[3000:].tolist(), 3000)), k=10, beam=40
    ).collect()
    assert (
        sum(row.vec_id in nearest(scores[row.query_id], 10) for row in results)
        >= 0.98 * 500
    )


def test_recall_stays_high_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16)) * rng.lognormal(size=(3000, 1))
    points[::3] = points[0]
    points[1::9] = points[1] + rng.normal(scale=0.01, size=points[1::9].shape)
    embeddings_df = embeddings(spark, enumerate(points.tolist()))
    results = search_graph(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), k=20
    ).collect()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert len(results) == 150 * 20
    assert (
        np.mean(
            [row.score >= np.sort(scores[row.query_id])[-20] - 1e-9 for row in results]
        )
        > 0.95
    )


def test_job_returns_exact_scores_with_high_recall(spark, data_dir):
    embeddings_table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(embeddings_table["embedding"].to_pylist())
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    result = jobs.embedding_neighbours(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    rows = result.orderBy("query_id", desc("score")).collect()
    assert [row[:2] for row in rows] == [
        (query_id, rank)
        for query_id in range(0, len(points), 20)
        for rank in range(1, 21)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], abs=1e-14
    )
    assert (
        np.mean([row.vec_id in nearest(scores[row.query_id], 20) for row in rows])
        > 0.95
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (4, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (5, [-2.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, *enumerate(invalid_vectors, 10)]
    ).withColumns({"node": lit(0), "vector": lit(0)})
    result = search_graph(
        build_graph(embeddings_df), embeddings_df.filter("vec_id NOT IN (3, 4)"), k=20
    )
    assert sorted(map(tuple, result.collect())) == [
        *[(2, 1, 3, 1.0), (2, 2, 4, 1.0), (2, 3, 5, -2.0)],
        *[(5, 1, 2, -2.0), (5, 2, 3, -2.0), (5, 3, 4, -2.0)],
    ]


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_searches_empty_and_single_node_graphs(spark, copies):
    embeddings_df = embeddings(spark, ((vec_id, [2.0]) for vec_id in range(copies)))
    result = search_graph(
        build_graph(embeddings_df), embeddings(spark, [(0, [2.0])]), k=3
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, i, i, 4.0) for i in range(1, min(copies, 4))
    ]
