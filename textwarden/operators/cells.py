"""Voronoi partitioning of vectors, used to prune nearest-neighbour searches."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from textwarden.cluster import apply_arrow_udf, map_batches, materialise
from textwarden.operators.ordering import SEED
from textwarden.operators.sparse import SparseRows

FIT_ROWS_PER_CELL = 128

# The centroids and margins are sent to every task. At width 384, this allows enough cells for five billion rows.
MAX_TABLE_BYTES = 512 * 2**20

# Number of anchor centroids. Distance lower bounds are computed along the lines from these to all other centroids.
ANCHORS = 256

# Wider vectors are term counts or weights, which cluster poorly. They are reduced to the L2 norms of a few feature
# groups instead. This reduction never increases distances, so every lower bound still holds.
MAX_CLUSTERED_WIDTH, SLOT_GROUPS = 2048, 16

# Vectors at least four times this wide are first compared along only this many principal axes.
NUM_PRINCIPAL_AXES = 32

_MAX_DISTANCES_PER_CHUNK = 1 << 20

# Allows for floating-point error and the rounding of squared distances when a distance is near zero.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VoronoiCells:
    """Cell centroids and member counts for ``width``-dimensional vectors. The first centroids serve as anchors."""

    centres: np.ndarray
    sizes: np.ndarray
    width: int
    anchors: int

    @classmethod
    def assign(cls, df: DataFrame, width: int, min_rows: int) -> tuple[Self, DataFrame]:
        """Cluster ``features`` with k-means and return the cells and the materialised rows with their ``_cell``.

        The cell count is the square root of the row count, or lower if cells would average under ``min_rows`` rows.
        """
        df = materialise(df)
        num_rows = df.count()
        num_dims = width if width <= MAX_CLUSTERED_WIDTH else SLOT_GROUPS
        num_cells = min(
            math.isqrt(num_rows),
            num_rows // min_rows,
            MAX_TABLE_BYTES // (8 * (num_dims + 2 * ANCHORS)),
        )
        if num_cells < 2 or not width:
            return cls(
                np.zeros((1, num_dims)), np.array([num_rows]), width, 1
            ), df.withColumn("_cell", lit(0))

        def project(vectors: pa.Array) -> pa.Array:
            return SparseRows.from_dense(
                _to_centroid_space(SparseRows.from_vectors(vectors, width))
            ).to_vectors(dense=True)

        # The centroids only guide the search, so fitting them on a sample is sufficient.
        sample_df = df.sample(min(1.0, num_cells * FIT_ROWS_PER_CELL / num_rows), SEED)
        sample_df = materialise(
            sample_df.select(
                apply_arrow_udf(project, VectorUDT(), "features").alias("features")
            )
        )
        centroids = np.array(
            KMeans(k=num_cells, maxIter=8, initMode="random", seed=SEED)
            .fit(sample_df)
            .clusterCenters()
        )

        def assign_cell(vectors: pa.Array) -> pa.Array:
            nearest = [
                sq_dists.argmin(axis=1)
                for _, sq_dists in _iter_centroid_distances(vectors, width, centroids)
            ]
            return pa.array(np.concatenate(nearest), pa.int32())

        members = materialise(
            df.withColumn("_cell", apply_arrow_udf(assign_cell, "int", "features"))
        )
        return (
            cls(
                centroids,
                count_rows_per_cell(members, len(centroids)),
                width,
                min(len(centroids), ANCHORS),
            ),
            members,
        )

    def __len__(self) -> int:
        return len(self.centres)

    def main_axes(self) -> np.ndarray | None:
        """Return the centroids' principal axes as orthonormal columns, or None if projecting would save no work."""
        if not 4 * NUM_PRINCIPAL_AXES <= self.width <= MAX_CLUSTERED_WIDTH:
            return None
        weighted_centroids = self.centres * np.sqrt(self.sizes)[:, None]
        return (
            np.linalg.svd(weighted_centroids, full_matrices=False)
            .Vh[:NUM_PRINCIPAL_AXES]
            .T
        )

    def nearest(self, probes: int, k: int) -> Column:
        """Return each row's ``probes`` nearest cells in distance order, adding more if they hold under k members."""
        if len(self) == 1:
            return array(lit(0))
        return self._route(
            lambda order, sq_dists, radii: self._is_probed(order, probes, k), lit(0.0)
        )

    def others_within(
        self, radius: Column, members: DataFrame, probes: int, k: int
    ) -> Column:
        """Return the cells not covered by ``nearest`` that could contain one of ``members`` within ``radius`` of a row.

        Project onto the line from the row's nearest anchor to another cell's centroid. The gap along this line between
        the row and the cell's first member is a lower bound on the row's distance to any member of that cell.
        """
        margins = self._margins(members)
        gap_scales = 2 * np.sqrt(
            _squared_distances(self.centres, self.centres[: self.anchors])
        )

        def is_candidate(
            order: np.ndarray, sq_dists: np.ndarray, radii: np.ndarray
        ) -> np.ndarray:
            anchor_rank = (order < self.anchors).argmax(axis=1, keepdims=True)
            anchor, anchor_sq_dist = (
                np.take_along_axis(values, anchor_rank, axis=1)
                for values in (order, sq_dists)
            )
            scaled_gaps = margins[order, anchor] + sq_dists - anchor_sq_dist
            # An infinite radius times the zero scale of the anchor's own cell is NaN, which prunes nothing.
            with np.errstate(invalid="ignore"):
                is_pruned = (
                    scaled_gaps
                    > gap_scales[order, anchor] * (radii[:, None] + _TOLERANCE)
                    + _TOLERANCE
                )
            return ~is_pruned & ~self._is_probed(order, probes, k)

        return self._route(is_candidate, radius)

    def _is_probed(self, order: np.ndarray, probes: int, k: int) -> np.ndarray:
        sizes = self.sizes[order]
        return (np.arange(len(self)) < probes) | (sizes.cumsum(axis=1) - sizes < k)

    def _route(
        self,
        predicate: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
        radius: Column,
    ) -> Column:
        """Return the cells selected by ``predicate`` for each row.

        The predicate receives each row's cell IDs sorted by distance, their squared distances and the search radius.
        """

        def select_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            cell_lists = []
            for row_slice, sq_dists in _iter_centroid_distances(
                vectors, self.width, self.centres
            ):
                order = sq_dists.argsort(axis=1, kind="stable").astype(np.int32)
                mask = predicate(order, np.sort(sq_dists), radii[row_slice].to_numpy())
                cell_lists.append(
                    pa.ListArray.from_arrays(
                        np.append(0, mask.sum(axis=1).cumsum()), order[mask]
                    )
                )
            return pa.concat_arrays(cell_lists)

        return apply_arrow_udf(select_cells, "array<int>", "features", radius)

    def _margins(self, members: DataFrame) -> np.ndarray:
        """Compute the margin between each cell and each anchor.

        Entry ``[j, i]`` is the minimum, over the members of cell j, of the squared distance to anchor i minus the
        squared distance to centroid j.
        """
        shape = len(self), self.anchors

        def compute_partition_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            minima = np.full(shape, np.inf)
            for batch in batches:
                for row_slice, sq_dists in _iter_centroid_distances(
                    batch["features"], self.width, self.centres
                ):
                    cell_ids = batch["_cell"][row_slice].to_numpy()
                    assigned_sq_dist = np.take_along_axis(
                        sq_dists, cell_ids[:, None], axis=1
                    )
                    np.minimum.at(
                        minima, cell_ids, sq_dists[:, : self.anchors] - assigned_sq_dist
                    )
            seen = np.flatnonzero(np.isfinite(minima[:, 0]))
            yield pa.record_batch(
                {
                    "cell": seen,
                    "margins": SparseRows.from_dense(minima[seen]).to_vectors(
                        dense=True
                    ),
                }
            )

        schema = StructType().add("cell", "long").add("margins", VectorUDT())
        partial_margins_df = map_batches(
            members.select("_cell", "features"), compute_partition_margins, schema
        )
        margins = np.full(shape, np.inf)
        for cell_id, vector in (
            partial_margins_df.groupBy("cell")
            .agg(Summarizer.min(col("margins")))
            .collect()
        ):
            margins[cell_id] = vector.toArray()
        return margins


def count_rows_per_cell(df: DataFrame, cells: int) -> np.ndarray:
    """Return the row count for each value of ``_cell``."""
    counts = dict(df.groupBy("_cell").count().collect())
    return np.array([counts.get(cell_id, 0) for cell_id in range(cells)])


def _to_centroid_space(vectors: SparseRows) -> np.ndarray:
    """Map vectors to the centroids' space, reducing wide vectors to the L2 norms of their feature groups."""
    if vectors.width <= MAX_CLUSTERED_WIDTH:
        return vectors.to_dense()
    group_ids = vectors.rows() * SLOT_GROUPS + vectors.slots % SLOT_GROUPS
    return np.sqrt(
        np.bincount(group_ids, vectors.values**2, len(vectors) * SLOT_GROUPS)
    ).reshape(-1, SLOT_GROUPS)


def _iter_centroid_distances(
    vectors: pa.Array, width: int, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's row slice and the squared distances from its vectors to the centroids."""
    chunk_size = max(_MAX_DISTANCES_PER_CHUNK // max(centroids.shape), 1)
    for i, chunk in enumerate(
        SparseRows.from_vectors(vectors, width).chunks(chunk_size)
    ):
        yield slice(i * chunk_size, (i + 1) * chunk_size), _squared_distances(
            _to_centroid_space(chunk), centroids
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.vecdot(left, left)[:, None] + np.vecdot(right, right) - 2 * left @ right.T, 0
    )
