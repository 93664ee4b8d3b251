"""Tests for nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, size, spark_partition_id

from tests.support import create_features_df
from textwarden.operators import cells, neighbours
from textwarden.operators.blocks import BLOCK_ROWS, map_block_pairs
from textwarden.operators.neighbours import MAX_TILE_ROWS, NeighbourIndex, TileGrid
from textwarden.operators.sparse import SparseRows


def clustered(rows, seed):
    """Generate points around twelve centres. A third are duplicates of one point, and a few are zero vectors."""
    centres = np.random.default_rng(0).normal(size=(12, 16)) * 3
    rng = np.random.default_rng(seed)
    points = centres[rng.integers(12, size=rows)] + rng.normal(size=(rows, 16))
    points[::3], points[1::50] = centres[0], 0
    return points


def counts(rows, seed):
    """Generate term counts with a few frequent terms, a long tail of rare ones and many tied distances."""
    return (
        np.random.default_rng(seed)
        .poisson(2 / np.arange(1, 201), size=(rows, 200))
        .astype(float)
    )


def shapeless(rows, seed):
    return np.random.default_rng(seed).normal(size=(rows, 24))


def topical(rows, seed, noise=0.1):
    """Generate high-dimensional vectors that vary mostly along six topic directions, like sentence embeddings."""
    topics = np.random.default_rng(0).normal(size=(6, 128))
    rng = np.random.default_rng(seed)
    return rng.normal(size=(rows, 6)) @ topics + noise * rng.normal(size=(rows, 128))


def pairwise_distances(queries, candidates):
    return np.sqrt(
        np.round([((candidates - query) ** 2).sum(axis=1) for query in queries], 9)
    )


def build_index_and_queries(spark, candidates, queries, k=5, **options):
    sparse = (candidates == 0).mean() > 0.5
    width = candidates.shape[1]
    index = NeighbourIndex.build(
        create_features_df(spark, candidates, sparse=sparse),
        ["id"],
        width,
        k,
        **options,
    )
    return index, create_features_df(spark, queries, sparse=sparse).withColumnRenamed(
        "id", "query"
    )


def to_id_and_distance_matrices(neighbours_df, k):
    pdf = neighbours_df.toPandas().sort_values(["query", "rank"])
    assert (pdf["rank"].to_numpy().reshape(-1, k) == np.arange(1, k + 1)).all()
    return pdf["id"].to_numpy().reshape(-1, k), pdf["distance"].to_numpy().reshape(
        -1, k
    )


@pytest.mark.parametrize("cell_rows", [10_000, 40], ids=["one cell", "many cells"])
@pytest.mark.parametrize("points", [clustered, counts, topical])
def test_exact_search_matches_brute_force_and_breaks_ties_by_lower_id(
    spark, points, cell_rows
):
    candidates = points(1200, 1)
    queries = points(300, 2)
    index, queries_df = build_index_and_queries(
        spark, candidates, queries, cell_rows=cell_rows
    )
    assert (len(index.cells) > 1) == (cell_rows == 40)
    ids, distances = to_id_and_distance_matrices(index.search(queries_df, "query"), 5)
    expected = pairwise_distances(queries, candidates)
    np.testing.assert_array_equal(ids, expected.argsort(kind="stable")[:, :5])
    np.testing.assert_allclose(distances, np.sort(expected)[:, :5], atol=1e-8)


def test_search_is_exact_with_high_dimensions_and_more_cells_than_anchors(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "ANCHORS", 4)
    candidates, queries = (
        np.pad(counts(*args), [(0, 0), (0, 2000)]) for args in ((900, 1), (100, 2))
    )
    index, queries_df = build_index_and_queries(spark, candidates, queries, cell_rows=1)
    assert (*index.cells.centres.shape, index.cells.anchors) == (
        30,
        cells.SLOT_GROUPS,
        4,
    )
    ids, _ = to_id_and_distance_matrices(index.search(queries_df, "query"), 5)
    np.testing.assert_array_equal(
        ids, pairwise_distances(queries, candidates).argsort(kind="stable")[:, :5]
    )


def test_queries_are_not_replicated_to_every_cell_when_pruning_is_ineffective(
    spark, monkeypatch
):
    candidates = shapeless(1200, 1)
    queries = shapeless(200, 2)
    index, queries_df = build_index_and_queries(
        spark, candidates, queries, cell_rows=100
    )
    shuffled_counts, plan = [], TileGrid.plan
    monkeypatch.setattr(
        TileGrid,
        "plan",
        lambda *args: shuffled_counts.append(args[0].sum()) or plan(*args),
    )
    monkeypatch.setattr(neighbours, "SWEEP_QUERIES", 70)
    ids, _ = to_id_and_distance_matrices(index.search(queries_df, "query"), 5)
    np.testing.assert_array_equal(
        ids, pairwise_distances(queries, candidates).argsort(kind="stable")[:, :5]
    )
    assert sum(shuffled_counts) == neighbours.INITIAL_PROBES * len(queries)


@pytest.mark.parametrize("met", [3, 30], ids=["fewer than k", "more than k"])
@pytest.mark.parametrize("shuffled_share", [0, 2], ids=["blocks", "tiles"])
def test_first_pass_searches_subset_of_large_cell_and_second_pass_covers_rest(
    spark, monkeypatch, shuffled_share, met
):
    candidates = shapeless(1200, 1)[:, :3]
    queries = shapeless(100, 2)[:, :3]
    index, queries_df = build_index_and_queries(
        spark, candidates, queries, cell_rows=200
    )
    probed_dfs, visit = [], NeighbourIndex._visit
    monkeypatch.setattr(
        NeighbourIndex,
        "_visit",
        lambda *args: probed_dfs.append(args[0].members) or visit(*args),
    )
    monkeypatch.setattr(neighbours, "FIRST_VISIT_ROWS", met)
    monkeypatch.setattr(neighbours, "MAX_SHUFFLED_SHARE", shuffled_share)
    ids, _ = to_id_and_distance_matrices(index.search(queries_df, "query"), 5)
    np.testing.assert_array_equal(
        ids, pairwise_distances(queries, candidates).argsort(kind="stable")[:, :5]
    )
    assert len(probed_dfs) == (2 if shuffled_share else 1)
    assert probed_dfs[0].count() < 2 * met * len(index.cells)


def test_queries_needing_few_extra_cells_are_routed_only_to_those_cells(
    spark, monkeypatch
):
    candidates = shapeless(1600, 1)[:, :2]
    queries = shapeless(300, 2)[:, :2]
    index, queries_df = build_index_and_queries(
        spark, candidates, queries, cell_rows=40
    )
    monkeypatch.delattr(neighbours, "map_block_pairs")
    ids, _ = to_id_and_distance_matrices(index.search(queries_df, "query"), 5)
    np.testing.assert_array_equal(
        ids, pairwise_distances(queries, candidates).argsort(kind="stable")[:, :5]
    )


@pytest.mark.parametrize(
    ("cell", "expected"), [(7, [(0, 0, 0.0), (0, 1, 1.0)]), (9, [])]
)
def test_block_search_returns_only_candidates_within_radius_of_routed_queries(
    cell, expected
):
    def make_vectors(*values):
        return SparseRows.from_dense(np.array(values)[:, None]).to_vectors(dense=True)

    routes = {"_reach": [1.0, 1.0, 9.0], "_cells": [[3, 7], [7], [3]]}
    queries = pa.table(
        {"query": [0, 1, 2], "features": make_vectors(0.0, 50.0, 0.0), **routes}
    )
    members = pa.table(
        {"id": [0, 1, 2], "features": make_vectors(0.0, 1.0, 2.0), "_cell": [cell] * 3}
    )
    result = neighbours._search_blocks(queries, members, ["id"], 1, 3)
    assert [tuple(row.values()) for row in result.to_pylist()] == expected


@pytest.mark.parametrize("scale", [1e-30, 1, 1e6, 1e25])
@pytest.mark.parametrize(
    "points", [clustered, counts, lambda *args: shapeless(*args) + 1000]
)
def test_float32_prefilter_keeps_pairs_at_radius_boundary(points, scale):
    candidates = points(600, 1) * scale
    queries = points(300, 2) * scale
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    matrices = (
        SparseRows.from_entries(*mat.nonzero(), mat[mat != 0], *mat.shape)
        for mat in (queries, candidates)
    )
    query_mask, candidate_mask = neighbours._screen(*matrices, distances.min(axis=1))
    assert query_mask.all() and candidate_mask[distances.argmin(axis=1)].all()


@pytest.mark.parametrize("scale", [1e-30, 1, 1e6, 1e25])
@pytest.mark.parametrize("noise", [0, 0.1, 10])
def test_projection_prefilter_keeps_pairs_at_radius_boundary(noise, scale):
    candidates = topical(600, 1, noise) * scale
    queries = topical(100, 2, noise) * scale
    axes = cells.VoronoiCells(candidates[:8], np.ones(8), 128, 8).main_axes()
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    matrices = map(SparseRows.from_dense, (queries, candidates))
    query_mask, candidate_mask = neighbours._screen_by_projection(
        axes, *matrices, distances.min(axis=1)
    )
    assert query_mask.all() and candidate_mask[distances.argmin(axis=1)].all()


def test_pairs_pruned_by_projection_skip_full_dimension_comparison(monkeypatch):
    candidates = topical(2000, 1)
    queries = topical(20, 2)
    distances = pairwise_distances(queries, candidates)
    query_vecs, member_vecs = (
        SparseRows.from_dense(mat).to_vectors(dense=True)
        for mat in (queries, candidates)
    )
    query_table = pa.table(
        {
            "query": range(20),
            "features": query_vecs,
            "_reach": distances.min(axis=1),
            "_cells": [[0]] * 20,
        }
    )
    members = pa.table(
        {"id": range(2000), "features": member_vecs, "_cell": [0] * 2000}
    )
    compared, screen = [], neighbours._screen
    monkeypatch.setattr(
        neighbours, "_screen", lambda *args: compared.append(args[1]) or screen(*args)
    )
    axes = cells.VoronoiCells(candidates[:40], np.ones(40), 128, 40).main_axes()
    result = neighbours._search_blocks(query_table, members, ["id"], 128, 1, axes)
    np.testing.assert_array_equal(
        result.sort_by("query")["id"], distances.argmin(axis=1)
    )
    assert sum(len(rows) for rows in compared if rows.width == 128) < 100


def find_nearest_ids(candidates, queries, k):
    matrices = (
        SparseRows.from_entries(*mat.nonzero(), mat[mat != 0], *mat.shape)
        for mat in (queries, candidates)
    )
    query_vecs, member_vecs = (mat.to_vectors() for mat in matrices)
    query_table = pa.table({"query": range(len(queries)), "features": query_vecs})
    members = pa.table({"id": range(len(candidates)), "features": member_vecs})
    result = neighbours._find_nearest_neighbours(
        query_table, np.full(len(queries), np.inf), members, ["id"], queries.shape[1], k
    )
    return result.sort_by("query")["id"].to_numpy().reshape(-1, k)


def test_only_shortlist_is_compared_in_float64_even_with_infinite_radius(monkeypatch):
    candidates = shapeless(3000, 1)
    queries = shapeless(40, 2)
    row_count_by_dtype = {}
    original = neighbours._excess_over_length

    def spy(members, dtype=float):
        row_count_by_dtype[dtype] = len(members)
        return original(members, dtype)

    monkeypatch.setattr(neighbours, "_excess_over_length", spy)
    expected = pairwise_distances(queries, candidates).argsort(kind="stable")[:, :5]
    np.testing.assert_array_equal(find_nearest_ids(candidates, queries, 5), expected)
    assert row_count_by_dtype[float] <= 6 * len(queries)


@pytest.mark.parametrize("scale", [2.0**-100, 1, 2.0**20, 2.0**80])
@pytest.mark.parametrize(
    "points", [counts, topical, lambda *args: shapeless(*args) + 1000]
)
def test_shortlist_includes_nearest_neighbours_and_ties_at_any_scale(points, scale):
    candidates = points(900, 1) * scale
    queries = points(300, 2) * scale
    expected = pairwise_distances(queries, candidates).argsort(kind="stable")[:, :5]
    np.testing.assert_array_equal(find_nearest_ids(candidates, queries, 5), expected)


def test_intermediate_rows_per_query_do_not_grow_with_candidate_count(
    spark, monkeypatch
):
    candidates = counts(1200, 1)
    queries = counts(16, 2)
    index, queries_df = build_index_and_queries(spark, candidates, queries, k=2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(neighbours, "SWEEP_MEMBERS", 50)
    routed_df = queries_df.select(
        "query", "features", lit(np.inf).alias("_reach"), array(lit(0)).alias("_cells")
    )
    result_df = index._sweep(routed_df, "query", len(queries))
    task_counts_df = (
        result_df.select("query", spark_partition_id())
        .distinct()
        .groupBy("query")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] <= 8
    ids, _ = to_id_and_distance_matrices(index._ranked(result_df, "query"), 2)
    np.testing.assert_array_equal(
        ids, pairwise_distances(queries, candidates).argsort(kind="stable")[:, :2]
    )


@pytest.mark.parametrize("holders", [0, 1, 31, 32, 33, 70])
def test_dot_products_are_exact_for_any_posting_list_length(holders):
    candidates = counts(1000, 1)
    queries = counts(40, 2)
    candidates[:, -1], queries[:, -1], queries[::7] = (
        3 * (np.arange(1000) < holders),
        2,
        0,
    )
    sparse_candidates, sparse_queries = (
        SparseRows.from_entries(*mat.nonzero(), mat[mat != 0], *mat.shape)
        for mat in (candidates, queries)
    )
    expected = (candidates**2).sum(axis=1) - 2 * queries @ candidates.T
    np.testing.assert_array_equal(
        neighbours._excess_over_length(sparse_candidates)(sparse_queries), expected
    )


def test_block_size_is_bounded_and_each_row_pair_is_processed_once(spark):
    def summarise_pair(left, right):
        product = left["id"].to_numpy().sum() * right["id"].to_numpy().sum()
        return pa.table({"largest": [max(len(left), len(right))], "product": [product]})

    schema = spark.range(0).selectExpr("id AS largest", "id AS product").schema
    stats = map_block_pairs(
        spark.range(1, 10_001, 1, 2), spark.range(1, 3, 1, 3), summarise_pair, schema
    ).toPandas()
    assert stats["largest"].max() <= BLOCK_ROWS
    assert stats["product"].sum() == sum(range(10_001)) * 3


def test_indexes_only_first_k_duplicates_of_each_vector(spark):
    index, _ = build_index_and_queries(
        spark, np.array([[1.0], [2.0]] * 50), np.ones((1, 1)), k=2
    )
    assert sorted(row.id for row in index.candidates.collect()) == [0, 1, 2, 3]


def test_prunes_distant_cells(spark):
    index, queries_df = build_index_and_queries(
        spark, clustered(1200, 1), clustered(100, 2), cell_rows=40
    )
    extra_cells = index.cells.others_within(lit(4.0), index.members, probes=1, k=1)
    assert queries_df.agg(avg(size(extra_cells))).first()[0] < len(index.cells) / 4


@pytest.mark.parametrize("points", [clustered, shapeless])
def test_approximate_search_meets_recall_target_across_distributions(spark, points):
    candidates = points(1500, 1)
    queries = points(900, 2)
    index, queries_df = build_index_and_queries(
        spark, candidates, queries, cell_rows=30
    )
    ids, distances = to_id_and_distance_matrices(
        index.search_approximately(queries_df, "query"), 5
    )
    expected = pairwise_distances(queries, candidates)
    assert all(len(set(row)) == 5 for row in ids)
    np.testing.assert_allclose(
        distances, np.take_along_axis(expected, ids, axis=1), atol=1e-8
    )
    assert (distances <= np.sort(expected)[:, [4]] + 1e-6).mean() >= 0.93


def test_returns_k_neighbours_when_cells_have_fewer_than_k_members(spark):
    candidates = shapeless(40, 1)
    queries = shapeless(10, 2)
    index, queries_df = build_index_and_queries(
        spark, candidates, queries, k=9, cell_rows=1
    )
    ids, _ = to_id_and_distance_matrices(index.search(queries_df, "query"), 9)
    np.testing.assert_array_equal(
        ids, pairwise_distances(queries, candidates).argsort()[:, :9]
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    index, df = build_index_and_queries(spark, shapeless(3, 1), shapeless(4, 2))
    assert index.search(df, "query").count() == 12
    assert index.search(df.limit(0), "query").count() == 0
    assert (
        NeighbourIndex.build(index.candidates.limit(0), ["id"], index.width, 5)
        .search(df, "query")
        .count()
        == 0
    )


@pytest.mark.parametrize(("cell_count", "reads_blocks"), [(100, False), (600, True)])
def test_probing_small_fraction_of_many_cells_exceeds_shuffle_limit(
    cell_count, reads_blocks
):
    num_queries = 1000 * cell_count
    query_counts = np.full(cell_count, num_queries // 50)
    member_counts = np.full(cell_count, 4000)
    assert (
        neighbours._exceeds_tile_shuffle_limit(query_counts, member_counts, num_queries)
        == reads_blocks
    )


def test_skewed_cell_is_split_into_bounded_tiles():
    query_counts = np.array([10**6, 5, 0])
    member_counts = np.array([10**8, 7, 9])
    tiles = TileGrid.plan(query_counts, member_counts, cores=8)
    assert (
        max(query_counts[0] / tiles.rows[0], member_counts[0] / tiles.columns[0])
        <= MAX_TILE_ROWS
    )
    assert len(tiles) == tiles.rows[0] * tiles.columns[0] + 1
