"""Greedy beam search over a neighbour graph, run for all queries at once.

Each query keeps a beam of its best-scoring nodes so far. On each hop, the nodes newly added to a beam are joined with
their edges, their neighbours are scored in the blocks that hold their vectors, and the best enter the beam. A query has
converged when a hop leaves the top third of its beam unchanged. The graph and the queries stay distributed throughout.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from textwarden.cluster import map_batches, materialise
from textwarden.llm.batches import lengths_to_offsets
from textwarden.llm.neighbour_graph import (
    NeighbourGraph,
    deduplicate_vectors,
    assign_random_group,
)
from textwarden.llm.scored_lists import (
    SCORED_LIST_SCHEMA,
    to_padded_matrix,
    get_block_id,
    repartition_by_block,
    top_k_threshold,
    merge_candidates,
    get_parent_indices,
)

DEFAULT_BEAM_WIDTH = 192

# Query blocks are sized so that a task routes up to about this many edges per hop.
EDGES_PER_TASK = 1 << 21

_MAX_BATCH_ELEMENTS = 1 << 17


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int = DEFAULT_BEAM_WIDTH
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours by inner product for each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision.
    Ties go to the smaller ``vec_id``. The row with the query's own id is excluded, but its duplicates are not. Invalid
    queries (see ``deduplicate_vectors``) produce no rows, identical queries are searched once, and other columns are
    ignored. A wider ``beam`` improves recall.
    """
    queries, query_members = (
        df.withColumnRenamed("node", "owner") for df in deduplicate_vectors(queries)
    )
    beam = max(beam, 3 * (k + 1))
    n_queries = queries.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_queries * beam * 2 * graph.degree / EDGES_PER_TASK),
        min(cores, n_queries // 64),
        1,
    )

    beams = None
    candidates = _select_entry_points(graph, queries)
    converged = []
    while beams is None or not beams.isEmpty():
        beams = merge_candidates(
            beams,
            _score_candidates(graph, _route(graph, candidates, queries, n_blocks)),
            beam,
            n_blocks,
        )
        is_active = array_contains(F.slice("fresh", 1, beam // 3), True)
        converged.append(beams.where(~is_active))
        beams = beams.where(is_active)
        frontier = beams.select(
            "owner",
            top_k_threshold(beam).alias("floor"),
            inline(arrays_zip("nodes", "fresh")),
        )
        candidates = (
            frontier.where("fresh")
            .withColumnRenamed("nodes", "node")
            .join(graph.links, "node")
        )
    return rank_search_results(
        graph, query_members, reduce(DataFrame.union, converged), k
    )


def rank_search_results(
    graph: NeighbourGraph, query_members: DataFrame, scored_lists: DataFrame, k: int
) -> DataFrame:
    """Rank the top ``k`` rows for each query (``vec_id``, ``owner``) from its scored list, excluding self-matches."""
    results = query_members.join(
        materialise(_expand_beams_to_rows(graph, scored_lists, k + 1)), "owner"
    )
    neighbours = F.slice(
        F.filter("nearest", lambda row: row["vec_id"] != col("vec_id")), 1, k
    )
    ranked = results.select(col("vec_id").alias("query_id"), posexplode(neighbours))
    return ranked.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _select_entry_points(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Seed each query with a random group of nodes, plus its own node and neighbours if its vector is in the graph."""

    def random_group(column: str) -> Column:
        return assign_random_group(col(column), graph.size, graph.degree, draw=0).alias(
            "group"
        )

    groups = graph.vectors.groupBy(random_group("node")).agg(
        collect_list("node").alias("nodes")
    )
    random_entries = (
        queries.select("owner", random_group("owner"))
        .join(groups, "group")
        .select("owner", "nodes")
    )
    exact_matches = (
        queries.select("owner", "digest")
        .join(graph.vectors, "digest")
        .join(graph.links, "node")
    )
    entries = random_entries.union(
        exact_matches.select("owner", array_append("nodes", col("node")))
    )
    return entries.withColumn("floor", lit(float("-inf")))


def _route(
    graph: NeighbourGraph, candidates: DataFrame, queries: DataFrame, query_blocks: int
) -> DataFrame:
    """Build one scoring request per query and block, with its distinct candidate ``nodes`` and the query ``vector``."""
    node_blocks = graph.blocks

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        rows = pa.concat_batches(buffered)
        query_rows = rows.filter(rows["vector"].is_valid())
        edge_rows = rows.filter(rows["vector"].is_null())
        query_idx = pd.Index(query_rows["owner"].to_numpy()).get_indexer(
            edge_rows["owner"].to_numpy()
        )
        thresholds = np.empty(len(query_rows))
        thresholds[query_idx] = edge_rows["floor"].to_numpy()
        codes, nodes = pd.factorize(edge_rows["nodes"].flatten().to_numpy())
        block_order = np.argsort(get_block_id(nodes, node_blocks))
        pairs = np.sort(
            query_idx[get_parent_indices(edge_rows["nodes"])] << 32
            | np.argsort(block_order)[codes]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        pair_query_idx = pairs >> 32
        nodes = nodes[block_order][pairs & 0xFFFFFFFF]
        starts = np.flatnonzero(
            np.diff(
                pair_query_idx * node_blocks + get_block_id(nodes, node_blocks),
                prepend=-1,
            )
        )
        requests = query_rows.take(pair_query_idx[starts])
        node_lists = pa.ListArray.from_arrays(np.append(starts, len(nodes)), nodes)
        yield pa.record_batch(
            [
                requests["owner"],
                thresholds[pair_query_idx[starts]],
                node_lists,
                requests["vector"],
            ],
            rows.schema.names,
        )

    vectors = queries.select("owner", F.slice("vector", 1, graph.width).alias("vector"))
    rows = candidates.select("owner", "floor", "nodes").unionByName(
        vectors, allowMissingColumns=True
    )
    schema = f"owner bigint, floor double, nodes array<bigint>, vector {dict(vectors.dtypes)['vector']}"
    return map_batches(
        repartition_by_block(rows, "owner", query_blocks), build_requests, schema
    )


def _score_candidates(graph: NeighbourGraph, requests: DataFrame) -> DataFrame:
    """Score the requested nodes and keep those that meet their query's threshold (``floor``).

    Each task holds one block of vectors in memory and streams the requests.
    """
    width = graph.width

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_ids = pd.Index([], dtype=np.int64)
        matrix = np.empty((0, width))
        for batch in batches:
            vector_rows = batch[: batch["owner"].null_count]
            request_rows = batch[batch["owner"].null_count :]
            if len(vector_rows):
                node_ids = node_ids.append(pd.Index(vector_rows["node"].to_numpy()))
                matrix = np.vstack(
                    [matrix, to_padded_matrix(vector_rows["vector"], width)]
                )
            if len(request_rows):
                yield _score_request_batch(request_rows, node_ids, matrix)

    rows = requests.withColumn("node", col("nodes")[0])
    rows = rows.unionByName(
        graph.vectors.select("node", "vector"), allowMissingColumns=True
    )
    rows = repartition_by_block(rows, "node", graph.blocks).sortWithinPartitions(
        col("owner").isNotNull()
    )
    return map_batches(rows, score_partition, SCORED_LIST_SCHEMA)


def _score_request_batch(
    requests: pa.RecordBatch, node_ids: pd.Index, matrix: np.ndarray
) -> pa.RecordBatch:
    nodes = requests["nodes"].flatten().to_numpy()
    request_idx = get_parent_indices(requests["nodes"])
    node_idx = node_ids.get_indexer(nodes)
    queries = to_padded_matrix(requests["vector"], matrix.shape[1])
    chunk_size = max(_MAX_BATCH_ELEMENTS // matrix.shape[1], 1)
    chunks = (
        slice(start, start + chunk_size) for start in range(0, len(nodes), chunk_size)
    )
    scores = np.concatenate(
        [
            np.einsum("ij,ij->i", matrix[node_idx[chunk]], queries[request_idx[chunk]])
            for chunk in chunks
        ]
    )
    meets_threshold = scores >= requests["floor"].to_numpy()[request_idx]
    offsets = lengths_to_offsets(
        np.bincount(request_idx[meets_threshold], minlength=len(requests))
    )
    lists = (
        pa.ListArray.from_arrays(offsets, values[meets_threshold])
        for values in (nodes, scores)
    )
    return pa.record_batch(
        [requests["owner"], *lists], ["owner", "nodes", "scores"]
    ).filter(np.diff(offsets) > 0)


def _expand_beams_to_rows(
    graph: NeighbourGraph, beams: DataFrame, limit: int
) -> DataFrame:
    """Expand each beam into its top ``limit`` rows (``nearest``). At most ``limit`` duplicates per node can qualify."""
    duplicate_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = graph.members.withColumn("copy", duplicate_rank).where(
        col("copy") <= limit
    )
    top_nodes = beams.select(
        "owner", inline(F.slice(arrays_zip("nodes", "scores"), 1, limit))
    )
    rows = top_nodes.toDF("owner", "node", "score").join(materialise(members), "node")
    sorted_neighbours = sort_array(
        collect_list(struct(-col("score"), "vec_id", "score"))
    )
    return rows.groupBy("owner").agg(
        F.slice(sorted_neighbours, 1, limit).alias("nearest")
    )
