"""Test graph search recall measurement against a NumPy reference."""

from dataclasses import replace

import numpy as np
import pytest

from tests.llm.test_graph_search import embeddings
from textwarden.llm import search_recall
from textwarden.llm.graph_search import search_graph
from textwarden.llm.neighbour_graph import build_graph
from textwarden.llm.search_recall import (
    tune_beam_width,
    recall_by_beam,
    find_exact_neighbours,
)

# Integer coordinates give exact scores and many ties. A third of the rows are duplicates.
POINTS = np.random.default_rng(0).choice([-2.0, -1.0, 1.0, 2.0], size=(300, 6))
POINTS[::3] = POINTS[0]


def brute_force_top_k(query_id: int, k: int) -> list[tuple]:
    scores = POINTS @ POINTS[query_id]
    ranked_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(ranked_ids[:k], 1)
    ]


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(
        embeddings(spark, enumerate(POINTS.tolist())), degree=8, max_passes=1
    )


@pytest.fixture(scope="module")
def queries(spark):
    return embeddings(
        spark,
        [
            *((vec_id, POINTS[vec_id].tolist()) for vec_id in (0, 1, 20, 40)),
            (900, None),
            (901, [0.0]),
        ],
    )


def test_exact_neighbours_match_brute_force_with_ties_and_duplicates(
    graph, queries, monkeypatch
):
    expected = [
        row for query_id in (0, 1, 20, 40) for row in brute_force_top_k(query_id, 5)
    ]
    assert (
        sorted(map(tuple, find_exact_neighbours(graph, queries, 5).collect()))
        == expected
    )
    monkeypatch.setattr(search_recall, "MAX_QUERY_NUMBERS", 3 * graph.width)
    with pytest.raises(ValueError, match="more than 3 rows"):
        find_exact_neighbours(graph, queries, 5)


def test_measures_low_recall_for_graph_without_edges(graph, queries):
    edgeless_graph = replace(graph, links=graph.links.limit(0))
    retrieved_pairs = {
        (row.query_id, row.vec_id)
        for row in search_graph(edgeless_graph, queries, 5).collect()
    }
    expected_recall = np.mean(
        [
            (query_id, row[2]) in retrieved_pairs
            for query_id in (0, 1, 20, 40)
            for row in brute_force_top_k(query_id, 5)
        ]
    )
    assert expected_recall < 0.9
    assert list(recall_by_beam(edgeless_graph, queries, 5, beam=graph.size)) == [
        (graph.size, expected_recall)
    ]


def test_recall_is_one_for_empty_query_set(graph, queries):
    assert next(recall_by_beam(graph, queries.limit(0), 5, beam=20)) == (20, 1.0)


def test_selects_first_beam_width_that_meets_target_recall(monkeypatch):
    monkeypatch.setattr(
        search_recall,
        "recall_by_beam",
        lambda *args: iter([(20, 0.5), (40, 0.9), (80, 0.97)]),
    )
    assert tune_beam_width(None, None, 5, recall=0.9) == 40
    with pytest.raises(ValueError, match="beam of 40 finds only 0.900"):
        tune_beam_width(None, None, 5, recall=0.95, max_beam=50)
