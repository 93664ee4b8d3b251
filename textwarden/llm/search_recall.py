"""Measure graph search recall and tune the beam width to reach a target recall.

Recall at a fixed beam width drops as the index grows, at a rate that depends on the data. The search is therefore
evaluated on a bounded, seeded sample of queries, using a brute-force search of all indexed vectors as ground truth.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from textwarden.cluster import collect_bounded, map_batches, materialise
from textwarden.llm.graph_search import (
    DEFAULT_BEAM_WIDTH,
    rank_search_results,
    search_graph,
)
from textwarden.llm.neighbour_graph import NeighbourGraph, deduplicate_vectors
from textwarden.llm.scored_lists import (
    SCORED_LIST_SCHEMA,
    to_padded_matrix,
    top_k_per_owner,
    merge_candidates,
)

NUM_SAMPLE_QUERIES = 256

# Limit the total number of query vector elements, because brute-force search broadcasts the queries.
MAX_QUERY_NUMBERS = 1 << 22

_MAX_BATCH_SCORES = 1 << 21


def find_exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int
) -> DataFrame:
    """Return the exact neighbours in ``search_graph`` format, scanning the vectors once without shuffling them.

    Fails if the distinct queries contain more than ``MAX_QUERY_NUMBERS`` elements.
    """
    queries, query_members = (
        df.withColumnRenamed("node", "owner") for df in deduplicate_vectors(queries)
    )
    dim = graph.width
    sc = queries.sparkSession.sparkContext
    vectors = queries.select("owner", F.slice("vector", 1, dim).alias("vector"))
    query_table = collect_bounded(
        vectors, MAX_QUERY_NUMBERS // max(dim, k), "the table of queries"
    )
    queries_bc = sc.broadcast(
        (
            query_table["owner"].to_numpy(),
            to_padded_matrix(query_table["vector"].combine_chunks(), dim),
        )
    )

    def top_k_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, matrix = queries_bc.value
        chunk_size = max(_MAX_BATCH_SCORES // max(*matrix.shape), 1)
        thresholds = np.full(len(owners), -np.inf)
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            scores = matrix @ to_padded_matrix(chunk["vector"], dim).T
            if len(chunk) > k:
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -k - 1)[:, -k - 1]
                )
            query, row = np.nonzero(scores >= thresholds[:, None])
            if len(query):
                yield top_k_per_owner(
                    owners[query],
                    k + 1,
                    nodes=chunk["node"].to_numpy()[row],
                    scores=scores[query, row],
                )

    candidates = map_batches(
        graph.vectors.select("node", "vector"), top_k_per_chunk, SCORED_LIST_SCHEMA
    )
    return rank_search_results(
        graph,
        query_members,
        merge_candidates(None, candidates, k + 1, sc.defaultParallelism),
        k,
    )


def recall_by_beam(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = DEFAULT_BEAM_WIDTH,
    sample_size: int = NUM_SAMPLE_QUERIES,
) -> Iterator[tuple[int, float]]:
    """Yield (beam width, recall) pairs, doubling ``beam`` until it reaches the graph size.

    Each width is evaluated lazily on at most ``sample_size`` distinct valid queries. Recall is 1 when the ground truth
    is empty.
    """
    distinct_queries = (
        deduplicate_vectors(queries)[0]
        .select("node", "vector")
        .toDF("vec_id", "embedding")
    )
    sample = materialise(
        distinct_queries.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size)
    )
    ground_truth = materialise(find_exact_neighbours(graph, sample, k))
    n_true = ground_truth.count()
    while True:
        n_found = ground_truth.join(
            search_graph(graph, sample, k, beam), ["query_id", "vec_id"], "semi"
        ).count()
        yield beam, n_found / n_true if n_true else 1.0
        if beam >= graph.size:
            return
        beam *= 2


def tune_beam_width(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    recall: float,
    beam: int = DEFAULT_BEAM_WIDTH,
    max_beam: int = 1 << 14,
) -> int:
    """Return the first width from ``recall_by_beam`` that reaches ``recall``. Fails if none up to ``max_beam`` does."""
    for beam, measured_recall in recall_by_beam(graph, queries, k, beam):
        if measured_recall >= recall:
            return beam
        if 2 * beam > max_beam:
            break
    raise ValueError(
        f"a beam of {beam} finds only {measured_recall:.3f} of the neighbours; build a graph of a higher degree"
    )
