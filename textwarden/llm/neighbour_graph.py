"""Approximate nearest-neighbour graph by inner product, built with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass combines the graph with its reverse to collect every
pivot's neighbourhood, then joins in the vectors. Nodes in the same neighbourhood become candidates for each other, and
each node retains its top-scoring candidates. The first pass is initialised with random groups.

A single graph covers all vectors. Neighbourhood size and the number of pivots per task (a block) are bounded, so the
run time and shuffle size of a pass are linear in the row count. Each vector is shuffled to a block only once,
regardless of how many of its pivots need it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from textwarden.cluster import map_batches, materialise
from textwarden.llm.batches import lengths_to_offsets
from textwarden.llm.frames import materialise_step
from textwarden.llm.scored_lists import (
    SCORED_LIST_SCHEMA,
    to_padded_matrix,
    top_k_per_owner,
    get_block_id,
    top_k_threshold,
    merge_candidates,
    get_parent_indices,
)

# Number of random groups each node is initially assigned to. Each is roughly the size of a neighbourhood.
NUM_INITIAL_GROUPS = 4

# Target number of array elements per block, assuming its pivots share no neighbours.
ELEMENTS_PER_BLOCK = 1 << 24

_MAX_BATCH_PAIRS = 1 << 19


@dataclass(frozen=True)
class NeighbourGraph:
    """Nearest-neighbour index. Duplicate vectors share one node, identified by their smallest id."""

    vectors: DataFrame
    """Distinct vectors: ``node``, ``vector`` and ``digest``."""
    members: DataFrame
    """Mapping from ``vec_id`` to ``node`` for every indexed row."""
    links: DataFrame
    """Adjacency lists (``node``, ``nodes``): each node's top neighbours and top reverse neighbours."""
    size: int
    width: int
    degree: int
    blocks: int


def deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors (``node``, ``vector``, ``digest``) and a mapping from ``vec_id`` to ``node``.

    ``node`` is the smallest id among a vector's duplicates. Rows with a null id or a null, zero or non-finite vector
    are dropped. For a duplicate id, the greatest vector in array order is used.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    rows = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    digest = struct(xxhash64("vector").alias("high"), F.hash("vector").alias("low"))
    rows = materialise(
        rows.agg(F.max("embedding").alias("vector")).withColumn("digest", digest)
    )
    deduped = rows.groupBy("digest").agg(
        F.min("vec_id").alias("node"), any_value("vector").alias("vector")
    )
    deduped = materialise(deduped)
    return deduped, rows.select("digest", "vec_id").join(
        deduped.select("digest", "node"), "digest"
    ).drop("digest")


def assign_random_group(ids: Column, n_nodes: int, degree: int, draw: int) -> Column:
    """Hash each id to a group of about ``2 * degree`` nodes. Each ``draw`` uses a disjoint range of group ids."""
    n_groups = max(n_nodes // (2 * degree), 1)
    return pmod(xxhash64(ids, lit(draw)), lit(n_groups)) + draw * n_groups


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    convergence_ratio: float = 0.9,
    max_passes: int = 30,
) -> NeighbourGraph:
    """Index every valid row of ``embeddings`` (``vec_id``, ``embedding``); see ``deduplicate_vectors``.

    Each node retains ``degree`` neighbours. Iteration stops once a pass leaves at least ``convergence_ratio`` of all
    neighbours unchanged. Shorter vectors are zero-padded. Empty input produces an empty graph.
    """
    deduped, members = deduplicate_vectors(embeddings)
    n_nodes, dim = deduped.agg(
        count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_nodes * 2 * degree * max(dim, degree) / ELEMENTS_PER_BLOCK),
        min(2 * cores, n_nodes // 256),
        1,
    )

    vectors = deduped.select("node", "vector")
    groups = array(
        *(
            assign_random_group(col("node"), n_nodes, degree, draw)
            for draw in range(NUM_INITIAL_GROUPS)
        )
    )
    neighbourhoods = vectors.select(
        "node", explode(groups).alias("pivot"), lit(True).alias("fresh")
    )
    top_k = None
    nodes = vectors.withColumn("floor", lit(float("-inf")))
    for _ in range(max_passes):
        top_k = merge_candidates(
            top_k,
            _generate_candidates(neighbourhoods, nodes, dim, degree, n_blocks),
            degree,
            n_blocks,
        )
        neighbourhoods = _build_neighbourhoods(top_k, degree)
        n_changed, n_total = top_k.agg(
            F.sum(F.size(array_remove("fresh", False))), F.sum(F.size("fresh"))
        ).first()
        if not n_total or n_changed <= (1 - convergence_ratio) * n_total:
            break
        nodes = vectors.join(
            top_k.select(
                col("owner").alias("node"), top_k_threshold(degree).alias("floor")
            ),
            "node",
        )
    adjacency = (
        neighbourhoods.groupBy("pivot")
        .agg(collect_set("node").alias("nodes"))
        .withColumnRenamed("pivot", "node")
    )
    return NeighbourGraph(
        deduped, members, materialise_step(adjacency), n_nodes, dim, degree, n_blocks
    )


def _build_neighbourhoods(top_k: DataFrame, degree: int) -> DataFrame:
    """Return each pivot's neighbours and top ``degree`` reverse neighbours as ``node``, ``pivot`` and ``fresh``.

    Spark also applies the limit within each task before the shuffle, which prevents skew from hub nodes.
    """
    edges = top_k.select("owner", inline(arrays_zip("nodes", "scores", "fresh"))).toDF(
        "a", "b", "score", "fresh"
    )
    rank = row_number().over(Window.partitionBy("b").orderBy(desc("score"), "a"))
    reverse = edges.withColumn("place", rank).filter(col("place") <= degree)
    return (
        edges.select("b", "a", "fresh")
        .union(reverse.select("a", "b", "fresh"))
        .toDF("node", "pivot", "fresh")
    )


def _generate_candidates(
    neighbourhoods: DataFrame, nodes: DataFrame, dim: int, degree: int, n_blocks: int
) -> DataFrame:
    """Return candidate lists of two-hop neighbours that meet each node's score threshold (``floor``)."""
    by_block = neighbourhoods.groupBy(
        "node", get_block_id(col("pivot"), n_blocks).cast("int").alias("block")
    )
    block_nodes = by_block.agg(
        collect_list(struct("pivot", "fresh")).alias("pivots")
    ).join(nodes, "node")

    def local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from _local_join_block(pa.concat_batches(buffered), dim, degree)

    return map_batches(
        block_nodes.repartitionById(n_blocks, "block"), local_join, SCORED_LIST_SCHEMA
    )


def _build_pivot_matrices(pivots: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Build two matrices with one row per pivot: its nodes' row indices, padded with -1, and their ``fresh`` flags."""
    rows, (pivot_ids, new_flags) = (
        get_parent_indices(pivots),
        pivots.flatten().flatten(),
    )
    pair_keys, inverse = np.unique(
        np.unique(pivot_ids, return_inverse=True)[1] << 32 | rows, return_inverse=True
    )
    counts = np.bincount(pair_keys >> 32)
    positions = pair_keys >> 32, np.arange(len(pair_keys)) - lengths_to_offsets(counts)[
        :-1
    ].repeat(counts)
    row_indices = np.full((len(counts), counts.max()), -1)
    is_new = np.zeros((len(counts), counts.max()), bool)
    row_indices[positions] = pair_keys & 0xFFFFFFFF
    is_new[positions] = (
        np.bincount(inverse, new_flags.to_numpy(zero_copy_only=False)) > 0
    )
    return row_indices, is_new


def _local_join_block(
    block: pa.RecordBatch, dim: int, degree: int
) -> Iterator[pa.RecordBatch]:
    """Score node pairs in each pivot's neighbourhood. Pairs with no new node were scored earlier and are skipped."""
    ids = block["node"].to_numpy()
    thresholds = block["floor"].to_numpy()
    matrix = to_padded_matrix(block["vector"], dim)
    row_indices, is_new = _build_pivot_matrices(block["pivots"])
    chunk_size, buffered = (
        max(
            _MAX_BATCH_PAIRS // (row_indices.shape[1] * max(row_indices.shape[1], dim)),
            1,
        ),
        [],
    )
    for start in range(0, len(row_indices), chunk_size):
        rows = row_indices[start : start + chunk_size]
        new_flags = is_new[start : start + chunk_size]
        scores = matrix[rows] @ matrix[rows].transpose(0, 2, 1)
        is_candidate = (scores >= thresholds[rows][:, :, None]) & (
            new_flags[:, :, None] | new_flags[:, None, :]
        )
        is_candidate &= (
            (rows >= 0)[:, :, None]
            & (rows >= 0)[:, None, :]
            & ~np.eye(rows.shape[1], dtype=bool)
        )
        pivot, owner, neighbour = np.nonzero(is_candidate)
        buffered.append(
            (ids[rows[pivot, owner]], ids[rows[pivot, neighbour]], scores[is_candidate])
        )
        if sum(
            len(part[0]) for part in buffered
        ) >= _MAX_BATCH_PAIRS or start + chunk_size >= len(row_indices):
            owners, neighbours, pair_scores = map(np.concatenate, zip(*buffered))
            yield top_k_per_owner(owners, degree, nodes=neighbours, scores=pair_scores)
            buffered = []
