"""Flat-array representation of a saved Spark ML forest, which is cheap to send to the executors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import get

from textwarden.operators.sparse import SparseRows

# Tree traversal is vectorised over batches of rows that use roughly this many array elements.
_MAX_BATCH_ELEMENTS = 1 << 19


@dataclass(frozen=True)
class TreeArrays:
    """Stores each node's split feature index (-1 for a leaf), threshold, two children and two class probabilities."""

    roots: np.ndarray
    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load the nodes of the forest saved at ``path`` onto the driver."""
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        split_cols = "split.featureIndex", get("split.leftCategoriesOrThreshold", 0)
        count_cols = (get("impurityStats", label) for label in (0, 1))
        table = nodes_df.select(
            "treeID", "id", *split_cols, "leftChild", "rightChild", *count_cols
        ).toArrow()
        cols = table.sort_by([("treeID", "ascending"), ("id", "ascending")]).columns
        tree_ids, node_ids, feature_idx, thresholds, left, right, counts_0, counts_1 = (
            col.to_numpy() for col in cols
        )
        roots = np.flatnonzero(node_ids == 0).astype(np.int32)
        totals = counts_0 + counts_1
        class_probs = (
            np.column_stack([counts_0, counts_1])
            / np.where(totals > 0, totals, 1)[:, None]
        )
        return cls(
            roots,
            feature_idx,
            thresholds,
            np.column_stack([left, right]) + roots[tree_ids, None],
            class_probs,
        )

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        chunk_size = max(_MAX_BATCH_ELEMENTS // (features.width + len(self.roots)), 1)
        return np.concatenate(
            [
                np.empty(0),
                *(
                    self._vote(chunk.to_dense())
                    for chunk in features.chunks(chunk_size)
                ),
            ]
        )

    def _vote(self, features: np.ndarray) -> np.ndarray:
        nodes = self.roots.repeat(len(features))
        row_offsets = np.tile(
            np.arange(len(features)) * features.shape[1], len(self.roots)
        )
        active_idx = np.flatnonzero(self.slots[nodes] >= 0)
        while len(active_idx):
            parents = nodes[active_idx]
            goes_right = ~(
                features.take(row_offsets[active_idx] + self.slots[parents])
                <= self.thresholds[parents]
            )
            nodes[active_idx] = children = self.children.take(2 * parents + goes_right)
            active_idx = active_idx[self.slots[children] >= 0]
        # cumsum adds the trees in order, which makes the result bit-identical to Spark ML's prediction.
        votes = self.shares[nodes].reshape(len(self.roots), -1, 2).cumsum(axis=0)[-1]
        return votes[:, 1] / votes.sum(axis=1)
