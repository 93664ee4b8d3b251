"""Euclidean k-nearest-neighbour search between two DataFrames of ``features`` vectors.

Candidates are partitioned into Voronoi cells. Each query first probes the cells with the nearest centroids, and
approximate search stops there. Exact search then probes every cell that could still contain a closer candidate. How
much is pruned depends on the data: unclustered vectors of equal norm require computing every distance.

Neither DataFrame is broadcast or collected, and the cross join is never materialised. The queries and members of a cell
are salted into tiles of bounded size, so a skewed cell is spread over many tasks, and each tile emits only k rows per
query. When pruning is ineffective, replicating each row to all of its tiles would fill the disks with shuffle data.
Exact search then falls back to a block scan: both sides are stored once, and each task reads the blocks it compares.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from textwarden.cluster import map_cogroups, materialise
from textwarden.operators.blocks import BLOCK_ROWS, map_block_pairs
from textwarden.operators.cells import VoronoiCells, count_rows_per_cell
from textwarden.operators.ordering import random_key
from textwarden.operators.sampling import sample
from textwarden.operators.sparse import SparseRows

# Squared distances are rounded to this many decimals so that duplicate vectors tie exactly.
DECIMALS = 9

# Exact search replicates a query to many cells. With smaller cells, that overhead outweighs the savings from pruning.
ROWS_PER_CELL = 4096

# Number of cells that exact search probes to get an initial search radius for each query.
INITIAL_PROBES = 2

# Any k members give a valid radius, so the first pass samples about this many members per cell and leaves the rest to
# the second pass. Each row is then shuffled only a few times, regardless of cell skew.
FIRST_VISIT_ROWS = 4096

# Number of queries that approximate search samples to calibrate the probe count.
CALIBRATION_QUERIES = 500

# Bounds on the number of rows per side of a tile.
MIN_TILE_ROWS, MAX_TILE_ROWS = 128, 4096

MAX_TASKS_PER_CORE = 16

# Use a block scan instead of a tile shuffle if more than this fraction of all pairs remains after the first pass.
MAX_SHUFFLED_SHARE = 1 / 32

# Also use a block scan if tiling would exceed this average replication factor, since even a small fraction of all
# pairs grows quadratically with the input size.
MAX_SHUFFLE_REPLICATION = 3

# Target number of queries and members per block scan task.
SWEEP_QUERIES = 4000
SWEEP_MEMBERS = 8 * BLOCK_ROWS

# Maximum scan tasks per query, unless cores would be left idle. Each task emits k rows per query, so without a cap the
# output would grow with queries times members. At the cap, each task reads more members, still one block at a time.
MAX_SCAN_SPLITS = 8

# Features present in more than this fraction of a tile's candidates use dense matmul; the rest use an inverted index.
DENSE_SLOT_THRESHOLD = 0.08

# Dense matmul is fastest on large batches, and posting lookups on small ones, whose results fit in the CPU cache.
_CHUNK_ROWS, _POSTING_ROWS = 256, 16

# Postings are fetched in blocks of this size, which is faster than fetching them individually.
_POSTING_BLOCK_SIZE = 32

# Tolerance for rounding and summation-order differences when a squared distance is recomputed.
_RADIUS_TOLERANCE = 1e-8

# Tolerance for rounding error in a vector's residual norm after projection, relative to its full norm.
_PROJECTION_TOLERANCE = 1e-5

# Sums of squares below this value cannot overflow float32.
_MAX_FLOAT32_SCALE = 1e30


@dataclass(frozen=True)
class TileGrid:
    """The number of rows and columns in each cell's tile grid.

    Each query is replicated across one random row and each member across one random column, so every pair shares
    exactly one tile.
    """

    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def plan(cls, query_counts: np.ndarray, members: np.ndarray, cores: int) -> Self:
        """Choose the largest tile size that still gives one tile per core."""
        tile_size = np.clip(
            math.sqrt(query_counts.astype(float) @ members / cores),
            MIN_TILE_ROWS,
            MAX_TILE_ROWS,
        )
        return cls(
            np.ceil(query_counts / tile_size).astype(int),
            np.ceil(members / tile_size).astype(int),
        )

    def __len__(self) -> int:
        return int(self.rows @ self.columns)

    def along_rows(self, probes_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replicate each query across its grid row, replacing ``_cell`` with ``_tile``."""
        return self._deal(probes_df, key, drawn="_row", every="_column")

    def along_columns(self, members: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replicate each member across its grid column, replacing ``_cell`` with ``_tile``."""
        return self._deal(members, key, drawn="_column", every="_row")

    def _deal(
        self, df: DataFrame, key: Sequence[str], drawn: str, every: str
    ) -> DataFrame:
        tile_counts = self.rows * self.columns
        shape = {
            "_row": _lookup_by_cell(self.rows),
            "_column": _lookup_by_cell(self.columns),
        }
        tile = (
            _lookup_by_cell(tile_counts.cumsum() - tile_counts)
            + col("_row") * shape["_column"]
            + col("_column")
        )
        return (
            df.filter(_lookup_by_cell(tile_counts) > 0)
            .withColumn(drawn, pmod(random_key(key, "tile"), shape[drawn]))
            .withColumn(every, explode(sequence(lit(0), shape[every] - 1)))
            .select(
                *(name for name in df.columns if name != "_cell"), tile.alias("_tile")
            )
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of candidates and their cell assignments for ``k``-nearest-neighbour search.

    A search returns up to k rows per query, containing the query key, ``rank``, the candidate's columns except
    ``features``, and ``distance``. Ties in distance are broken by ascending ``identity``.
    """

    members: DataFrame
    identity: Sequence[str]
    cells: VoronoiCells
    k: int

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        id_cols: Sequence[str],
        width: int,
        k: int,
        cell_rows: int = ROWS_PER_CELL,
    ) -> Self:
        """Build an index over ``candidates``. The ``id_cols`` must form a unique key.

        Cells average at least ``cell_rows`` rows. Approximate search probes few cells and works best with a value of 1.
        """
        # Only the first k duplicates of a vector can be among the k nearest. Spark drops the rest before the shuffle,
        # so even a heavily duplicated text causes neither a hot key nor a skewed cell.
        window = Window.partitionBy(_hash_features()).orderBy(*id_cols)
        capped_df = (
            candidates.withColumn("_copy", row_number().over(window))
            .filter(col("_copy") <= k)
            .drop("_copy")
        )
        cells, members = VoronoiCells.assign(capped_df, width, cell_rows)
        return cls(members, id_cols, cells, k)

    @property
    def width(self) -> int:
        """The number of features per vector."""
        return self.cells.width

    @property
    def candidates(self) -> DataFrame:
        """The indexed rows, without their cell assignments."""
        return self.members.drop("_cell")

    def search(self, queries: DataFrame, key: str) -> DataFrame:
        """Return the exact nearest neighbours of each query. Duplicate query vectors are searched only once."""
        queries = materialise(
            queries.select(key, "features", _hash_features().alias("_vector"))
        )
        neighbours_df = self._search_exactly(
            queries.dropDuplicates(["_vector"]), "_vector"
        )
        return (
            queries.select(key, "_vector")
            .join(materialise(neighbours_df), "_vector")
            .drop("_vector")
        )

    def _search_exactly(self, queries: DataFrame, key: str) -> DataFrame:
        initial_cells = self.cells.nearest(INITIAL_PROBES, self.k)
        routed_df = materialise(
            queries.select(key, "features", initial_cells.alias("_cells"))
        )
        if len(self.cells) <= INITIAL_PROBES:
            return self._ranked(self._visit(routed_df, key), key).drop("_probe")
        first_pass_df = materialise(
            self._ranked(self._thinned()._visit(routed_df, key), key)
        )
        radii_df = first_pass_df.filter(col("rank") == self.k).select(
            key, col("distance").alias("_reach")
        )
        with_radius_df = routed_df.join(radii_df.hint("merge"), key, "left").fillna(
            math.inf, ["_reach"]
        )
        other_cells = self.cells.others_within(
            col("_reach"), self.members, INITIAL_PROBES, self.k
        )
        bounded_df = materialise(with_radius_df.withColumn("_others", other_cells))
        num_queries = bounded_df.count()
        sampled_cells = F.filter(
            "_cells",
            lambda cell: _lookup_by_cell(self.cells.sizes, cell) > FIRST_VISIT_ROWS,
        )
        pending_df = bounded_df.select(
            key, "features", concat(sampled_cells, "_others").alias("_cells")
        )
        query_counts = count_rows_per_cell(
            pending_df.select(explode("_cells").alias("_cell")), len(self.cells)
        )
        if _exceeds_tile_shuffle_limit(query_counts, self.cells.sizes, num_queries):
            rerouted_df = bounded_df.select(
                key, "features", "_reach", concat("_cells", "_others").alias("_cells")
            )
            return self._ranked(self._sweep(rerouted_df, key, num_queries), key)
        combined_df = (
            first_pass_df.drop("rank")
            .unionByName(self._visit(pending_df, key))
            .drop("_probe")
        )
        return self._ranked(combined_df.dropDuplicates([key, *self.identity]), key)

    def _thinned(self) -> Self:
        """Downsample the index for the first pass, capping each cell at about ``FIRST_VISIT_ROWS`` members."""
        is_sampled = (
            pmod(
                random_key(self.identity, "first visit"),
                _lookup_by_cell(self.cells.sizes),
            )
            < FIRST_VISIT_ROWS
        )
        cells = replace(
            self.cells, sizes=np.minimum(self.cells.sizes, FIRST_VISIT_ROWS)
        )
        return replace(self, members=self.members.filter(is_sampled), cells=cells)

    def _sweep(self, routed_df: DataFrame, key: str, size: int) -> DataFrame:
        """Scan each block that overlaps a query's ``_cells`` for the nearest members within radius ``_reach``.

        ``size`` is the number of queries.
        """
        cores = routed_df.sparkSession.sparkContext.defaultParallelism
        query_partitions = math.ceil(size / SWEEP_QUERIES)
        min_splits = math.ceil(2 * cores / query_partitions)
        member_partitions = max(
            math.ceil(self.cells.sizes.sum() / SWEEP_MEMBERS), min_splits
        )
        members = self.members.repartitionByRange(
            member_partitions, "_cell", *self.identity
        ).sortWithinPartitions("_cell")
        output_fields = [
            routed_df.schema[key],
            *self.candidates.drop("features").schema,
        ]
        id_cols = self.identity
        width = self.width
        k = self.k
        axes = self.cells.main_axes()
        return map_block_pairs(
            members,
            routed_df.repartition(query_partitions, key),
            lambda members, queries: _search_blocks(
                queries, members, id_cols, width, k, axes
            ),
            StructType(output_fields).add("distance", "double"),
            max_left_shares=max(MAX_SCAN_SPLITS, min_splits),
        )

    def search_approximately(
        self, queries: DataFrame, key: str, recall: float = 0.97
    ) -> DataFrame:
        """Return approximate nearest neighbours with exact distances, targeting the given ``recall``.

        The probe count is calibrated on a sample of the queries: it is the number of cells needed to reach the target
        recall relative to an exhaustive search.
        """
        queries = queries.select(key, "features")
        probes = len(self.cells)
        if probes > 1:
            queries = materialise(queries)
            calibration_df = self._probe(
                sample(queries, [key], CALIBRATION_QUERIES), key, probes
            )
            probes = (
                math.ceil(
                    calibration_df.agg(percentile("_probe", recall)).first()[0] or 0
                )
                + 1
            )
        return self._probe(queries, key, probes).drop("_probe")

    def _probe(self, queries: DataFrame, key: str, probes: int) -> DataFrame:
        routed_df = materialise(
            queries.withColumn("_cells", self.cells.nearest(probes, self.k))
        )
        return self._ranked(self._visit(routed_df, key), key)

    def _visit(self, routed_df: DataFrame, key: str) -> DataFrame:
        """Find each query's nearest members in every tile of its ``_cells``. ``_probe`` indexes into ``_cells``."""
        cores = routed_df.sparkSession.sparkContext.defaultParallelism
        probes_df = routed_df.select(
            key, "features", posexplode("_cells").alias("_probe", "_cell")
        )
        tiles = TileGrid.plan(
            count_rows_per_cell(probes_df, len(self.cells)), self.cells.sizes, cores
        )
        num_tasks = max(cores, min(len(tiles) // 2, MAX_TASKS_PER_CORE * cores))
        left_df = tiles.along_rows(probes_df, [key]).repartition(num_tasks, "_tile")
        right_df = tiles.along_columns(self.members, self.identity).repartition(
            num_tasks, "_tile"
        )
        output_fields = [
            field
            for df in (left_df, right_df)
            for field in df.drop("features", "_tile").schema
        ]
        id_cols = self.identity
        width = self.width
        k = self.k
        return map_cogroups(
            left_df,
            right_df,
            ["_tile"],
            lambda queries, members: _search_tile(queries, members, id_cols, width, k),
            StructType(output_fields).add("distance", "double"),
        )

    def _ranked(self, neighbours_df: DataFrame, key: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(key).orderBy("distance", *self.identity)
        )
        other_cols = [name for name in neighbours_df.columns if name != key]
        return neighbours_df.select(key, rank.alias("rank"), *other_cols).filter(
            col("rank") <= self.k
        )


def _exceeds_tile_shuffle_limit(
    query_counts: np.ndarray, members: np.ndarray, queries: int
) -> bool:
    """Check whether tiling would shuffle too much, given per-cell query and member counts and the total query count."""
    shuffled_rows = query_counts @ np.ceil(members / MAX_TILE_ROWS) + members @ np.ceil(
        query_counts / MAX_TILE_ROWS
    )
    exceeds_replication = shuffled_rows > MAX_SHUFFLE_REPLICATION * (
        queries + members.sum()
    )
    return (
        exceeds_replication
        or np.average(query_counts, weights=members) > MAX_SHUFFLED_SHARE * queries
    )


def _lookup_by_cell(numbers: np.ndarray, cell: Column | str = "_cell") -> Column:
    return get(expr(f"array({', '.join(map(str, numbers))})"), cell).cast("bigint")


def _hash_features() -> Column:
    return struct(
        *(random_key(["features"], salt) for salt in ("high 64 bits", "low 64 bits"))
    )


def _search_tile(
    queries: pa.Table, members: pa.Table, id_cols: Sequence[str], width: int, k: int
) -> pa.Table:
    radii = np.full(queries.num_rows, np.inf)
    return _find_nearest_neighbours(
        queries.drop_columns("_tile"),
        radii,
        members.drop_columns("_tile"),
        id_cols,
        width,
        k,
    )


def _search_blocks(
    queries: pa.Table,
    members: pa.Table,
    id_cols: Sequence[str],
    width: int,
    k: int,
    axes: np.ndarray | None = None,
) -> pa.Table:
    in_block = pc.is_in(pc.list_flatten(queries["_cells"]), members["_cell"].unique())
    block_queries = queries.drop_columns("_cells").take(
        pc.list_parent_indices(queries["_cells"]).filter(in_block).unique()
    )
    if axes is not None:
        vectors = (
            SparseRows.from_vectors(table["features"], width)
            for table in (block_queries, members)
        )
        query_mask, member_mask = _screen_by_projection(
            axes, *vectors, block_queries["_reach"].to_numpy()
        )
        block_queries, members = block_queries.filter(query_mask), members.filter(
            member_mask
        )
    radii = block_queries["_reach"].to_numpy()
    return _find_nearest_neighbours(
        block_queries.drop_columns("_reach"),
        radii,
        members.drop_columns("_cell"),
        id_cols,
        width,
        k,
    )


def _screen_by_projection(
    axes: np.ndarray, queries: SparseRows, members: SparseRows, reaches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``_screen`` on reduced vectors: each vector's projection onto ``axes`` plus its residual norm.

    The distance between reduced vectors is a lower bound on the true distance, so there are no false negatives.
    """

    def project(rows: SparseRows) -> np.ndarray:
        vectors = rows.to_dense()
        coords = vectors @ axes
        return np.column_stack(
            [
                coords,
                np.sqrt(
                    np.abs(np.vecdot(vectors, vectors) - np.vecdot(coords, coords))
                ),
            ]
        )

    projections = project(queries), project(members)
    tolerance = _PROJECTION_TOLERANCE * (
        reaches + 2 * np.linalg.norm(projections[0], axis=1)
    )
    return _screen(*map(SparseRows.from_dense, projections), reaches + tolerance)


def _screen(
    queries: SparseRows,
    members: SparseRows,
    reaches: np.ndarray,
    k: int | None = None,
    rough_excess: Callable[[SparseRows], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the queries that may have a member within their search radius, and of those members.

    ``reaches`` holds the radius of each query; usually few rows pass. If ``k`` is given, each radius is capped at the
    distance to the k-th nearest of ``members``. To screen the same members repeatedly, precompute their float32
    ``_excess_over_length`` and pass it as ``rough_excess``.

    Uses float32, which is twice as fast. The thresholds include its worst-case error, so there are no false negatives.
    """
    # The error in a squared distance is below rel_error * (1 + squared distance + squared query norm).
    rel_error = 3 * (queries.width + 8) * float(np.finfo(np.float32).eps)

    def compute_thresholds(sq_norms: np.ndarray, sq_dists: np.ndarray) -> np.ndarray:
        scales = 1 + sq_norms + sq_dists
        return np.where(
            3 * scales < _MAX_FLOAT32_SCALE,
            sq_dists - sq_norms + rel_error * scales,
            np.inf,
        ).astype(np.float32)

    query_mask = np.zeros(len(queries), bool)
    member_mask = np.zeros(len(members), bool)
    with np.errstate(over="ignore", invalid="ignore"):
        rough_excess = rough_excess or _excess_over_length(members, np.float32)
        sq_norms = queries.squared_lengths()
        thresholds = compute_thresholds(sq_norms, reaches**2)
        for chunk_idx, chunk in enumerate(queries.chunks(_CHUNK_ROWS)):
            rows, partial_dists = chunk_idx * _CHUNK_ROWS + np.arange(
                len(chunk)
            ), rough_excess(chunk)
            query_mask[rows] = ~(
                partial_dists.min(axis=1, initial=np.inf) > thresholds[rows]
            )
            rows, partial_dists = (
                rows[query_mask[rows]],
                partial_dists[query_mask[rows]],
            )
            if k and k < len(members) and rel_error < 1:
                kth_sq_dists = (
                    np.partition(partial_dists, k - 1, axis=1)[:, k - 1]
                    + sq_norms[rows]
                )
                upper_bounds = np.maximum(
                    kth_sq_dists + rel_error * (1 + sq_norms[rows]), 0
                ) / (1 - rel_error)
                thresholds[rows] = np.minimum(
                    thresholds[rows], compute_thresholds(sq_norms[rows], upper_bounds)
                )
            member_mask |= ~(partial_dists > thresholds[rows, None]).all(axis=0)
    return query_mask, member_mask


def _find_nearest_neighbours(
    queries: pa.Table,
    reaches: np.ndarray,
    members: pa.Table,
    id_cols: Sequence[str],
    width: int,
    k: int,
) -> pa.Table:
    """Pair each query with up to k nearest members within its search radius, and add their ``distance``.

    Queries are screened one chunk at a time, and only the remaining candidates' distances are computed in float64.
    """
    members = members.sort_by([(name, "ascending") for name in id_cols])
    vectors = SparseRows.from_vectors(members["features"], width)
    with np.errstate(over="ignore"):
        partial_dist_fn = _excess_over_length(vectors, np.float32)
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for chunk_idx, chunk in enumerate(
        SparseRows.from_vectors(queries["features"], width).chunks(_CHUNK_ROWS)
    ):
        query_idx = chunk_idx * _CHUNK_ROWS + np.arange(len(chunk))
        active_idx, candidate_idx = map(
            np.flatnonzero,
            _screen(chunk, vectors, reaches[query_idx], k, partial_dist_fn),
        )
        if not len(candidate_idx):
            continue
        chunk = chunk.take(active_idx)
        query_idx = query_idx[active_idx]
        rows = np.arange(len(active_idx))
        sq_dist_matrix = _excess_over_length(vectors.take(candidate_idx))(chunk)
        sq_norms = chunk.squared_lengths()
        thresholds = reaches[query_idx] ** 2
        thresholds += _RADIUS_TOLERANCE * (1 + thresholds + sq_norms)
        sq_dist_matrix += sq_norms[:, None]
        sq_dist_matrix.round(DECIMALS, out=sq_dist_matrix)
        for _ in range(min(k, len(candidate_idx))):
            # argmin returns the first minimum, so ties go to the member with the lowest ID.
            best_idx = sq_dist_matrix.argmin(axis=1)
            sq_dists = sq_dist_matrix[rows, best_idx]
            in_radius = ~(sq_dists > thresholds)
            matches.append(
                (
                    query_idx[in_radius],
                    candidate_idx[best_idx[in_radius]],
                    sq_dists[in_radius],
                )
            )
            sq_dist_matrix[rows, best_idx] = np.inf
    query_idx, member_idx, sq_dists = map(np.concatenate, zip(*matches))
    left = queries.drop_columns("features").take(query_idx)
    right = members.drop_columns("features").take(member_idx)
    columns = [*left.columns, *right.columns, np.sqrt(np.abs(sq_dists))]
    return pa.table(
        columns, names=[*left.column_names, *right.column_names, "distance"]
    )


def _excess_over_length(
    members: SparseRows, dtype: type = float
) -> Callable[[SparseRows], np.ndarray]:
    """Return a function that computes partial distances from a small batch of rows to ``members``.

    A partial distance is the squared distance minus the row's squared norm.
    """
    dense_mask = np.bincount(
        members.slots, minlength=members.width
    ) > DENSE_SLOT_THRESHOLD * len(members)
    matrix = members.columns(dense_mask).to_dense(dtype).T
    postings = (
        None
        if dense_mask.all()
        else _build_posting_blocks(members.columns(~dense_mask), dtype)
    )
    sq_norms = members.squared_lengths().astype(dtype)

    def compute_partial_distances(rows: SparseRows) -> np.ndarray:
        result = -2 * rows.columns(dense_mask).to_dense(dtype) @ matrix
        if postings is not None:
            blocks_by_feature, member_idx, values = postings
            sparse_part = rows.columns(~dense_mask)
            blocks = blocks_by_feature.take(sparse_part.slots)
            block_counts = np.diff(blocks.offsets)
            row_offsets = (sparse_part.rows() * len(members)).repeat(block_counts)[
                :, None
            ]
            factors = (
                (-2 * sparse_part.values).astype(dtype).repeat(block_counts)[:, None]
            )
            for start, end in pairwise(
                [
                    *blocks.offsets[sparse_part.offsets[:-1:_POSTING_ROWS]],
                    len(blocks.slots),
                ]
            ):
                flat_idx, products = (
                    array.take(blocks.slots[start:end], axis=0)
                    for array in (member_idx, values)
                )
                flat_idx += row_offsets[start:end]
                products *= factors[start:end]
                np.add.at(
                    result.reshape(-1), flat_idx.reshape(-1), products.reshape(-1)
                )
        result += sq_norms
        return result

    return compute_partial_distances


def _build_posting_blocks(
    members: SparseRows, dtype: type
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Build an inverted index: the block IDs per feature, and the zero-padded member indices and values per block."""
    postings = members.transposed()
    block_offsets = np.append(
        0,
        np.cumsum(
            (np.diff(postings.offsets) + _POSTING_BLOCK_SIZE - 1) // _POSTING_BLOCK_SIZE
        ),
    )
    num_blocks = int(block_offsets[-1])
    positions = (
        np.arange(len(postings.slots))
        + (block_offsets * _POSTING_BLOCK_SIZE - postings.offsets)[postings.rows()]
    )
    member_idx = np.zeros((num_blocks, _POSTING_BLOCK_SIZE), np.intp)
    values = np.zeros((num_blocks, _POSTING_BLOCK_SIZE), dtype)
    member_idx.reshape(-1)[positions], values.reshape(-1)[positions] = (
        postings.slots,
        postings.values,
    )
    return (
        SparseRows(
            block_offsets, np.arange(num_blocks), np.ones(num_blocks), num_blocks
        ),
        member_idx,
        values,
    )
