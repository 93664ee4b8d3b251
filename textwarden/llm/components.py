"""Connected components of an edge list, computed by iterative graph contraction.

In each iteration, every task finds the components of its local edges and maps each node to the smallest node in its
component. A node seen by several tasks keeps its smallest root, and its other roots form the next iteration's edges.
The edge set shrinks quickly, so iterations get cheaper, and their number is logarithmic in the size of the largest
component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from textwarden.cluster import map_batches, materialise

# Approximate upper bound on the number of edges a task contracts at once.
MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (``node``, ``other``) with its ``label``, the smallest node in its component.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.select(col("node").cast("bigint"), col("other").cast("bigint"))
    edges = materialise(edges.filter(col("node") != col("other")))
    levels = []
    while not edges.isEmpty():
        # Partition edges by a randomly chosen endpoint. Rebalancing splits partitions skewed by high-degree nodes.
        endpoint = when(
            xxhash64("node", "other", lit(len(levels))) < 0, col("node")
        ).otherwise(col("other"))
        partitioned = (
            edges.withColumn("end", endpoint)
            .hint("rebalance", "end")
            .select("node", "other")
        )
        stars = materialise(
            map_batches(partitioned, _contract_partition, "node bigint, root bigint")
        )
        levels.append(
            materialise(stars.groupBy("node").agg(F.min("root").alias("label")))
        )
        unmerged = stars.join(levels[-1], "node").filter(col("root") != col("label"))
        edges = materialise(
            unmerged.select(
                col("root").alias("node"), col("label").alias("other")
            ).distinct()
        )
    labels = levels.pop() if levels else edges.toDF("node", "label")
    for level in reversed(levels):
        labels = level.join(labels.toDF("label", "final"), "label", "left")
        labels = labels.select("node", coalesce("final", "label").alias("label"))
    return labels


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_BATCH:
            yield _contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield _contract_to_stars(buffer)


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the smallest node in its component, using vectorised union-find with path compression."""
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
