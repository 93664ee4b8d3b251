"""Top-k node lists, refined iteratively during neighbour graph construction and search.

A scored-list DataFrame has the columns ``owner``, ``nodes`` and ``scores``. Owners and nodes are hash-partitioned by id
into blocks of bounded size, and each task processes one block.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, get, lit

from textwarden.cluster import map_batches
from textwarden.llm.batches import lengths_to_offsets
from textwarden.llm.frames import materialise_step

SCORED_LIST_SCHEMA = "owner bigint, nodes array<bigint>, scores array<double>"

# Lehmer generator parameters. Products fit in 63 bits, so they do not overflow in Spark or NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 742_938_285


def get_block_id(ids: Column | np.ndarray, n_blocks: int) -> Column | np.ndarray:
    """Hash each id to a block, with identical results for Spark columns and NumPy arrays."""
    return (ids % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % n_blocks


def repartition_by_block(df: DataFrame, id_column: str, n_blocks: int) -> DataFrame:
    """Repartition by the block id of ``id_column``, with one partition per block."""
    return df.repartitionById(
        n_blocks, get_block_id(col(id_column), n_blocks).cast("int")
    )


def top_k_threshold(size: int) -> Column:
    """Return the minimum score needed to enter the top ``size``, or negative infinity if the list is not full."""
    return coalesce(get("scores", size - 1), lit(float("-inf")))


def to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())


def top_k_per_owner(
    owners: np.ndarray, size: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Return each owner's top ``size`` distinct ``nodes`` by ``scores``, along with any other columns in ``values``.

    Ties go to the smaller node id. For duplicate (owner, node) pairs, the first occurrence is kept.
    """
    owner_codes, distinct_owners = pd.factorize(owners)
    pair_keys, order = np.unique(
        owner_codes << 32 | pd.factorize(values["nodes"], sort=True)[0],
        return_index=True,
    )
    # Entries are now sorted by owner and node, so a stable sort by owner and score breaks ties by node.
    ranks = np.unique(-values["scores"][order], return_inverse=True)[1]
    order = order[np.argsort(pair_keys >> 32 << 32 | ranks, kind="stable")]
    counts = np.bincount(pair_keys >> 32)
    order = order[
        np.arange(len(order)) - lengths_to_offsets(counts)[:-1].repeat(counts) < size
    ]
    offsets = lengths_to_offsets(np.minimum(counts, size))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in values.items()
    }
    return pa.record_batch({"owner": distinct_owners, **list_columns})


def merge_candidates(
    existing: DataFrame | None, candidates: DataFrame, size: int, n_blocks: int
) -> DataFrame:
    """Merge candidates into each owner's list and keep the top ``size``. ``fresh`` flags newly added nodes."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k: list[pa.RecordBatch] = []
        for batch in batches:
            parts = [*top_k, batch]
            owners = np.concatenate(
                [
                    part["owner"].to_numpy()[get_parent_indices(part["nodes"])]
                    for part in parts
                ]
            )
            values = {
                name: np.concatenate(
                    [
                        part[name].flatten().to_numpy(zero_copy_only=False)
                        for part in parts
                    ]
                )
                for name in ("nodes", "scores", "fresh")
            }
            existing_first = np.argsort(values["fresh"], kind="stable")
            top_k = [
                top_k_per_owner(
                    owners[existing_first],
                    size,
                    **{name: part[existing_first] for name, part in values.items()},
                )
            ]
        yield from top_k

    def with_fresh_flag(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(
            "owner",
            "nodes",
            "scores",
            array_repeat(lit(is_new), F.size("nodes")).alias("fresh"),
        )

    combined = (
        with_fresh_flag(candidates, True)
        if existing is None
        else with_fresh_flag(existing, False).union(with_fresh_flag(candidates, True))
    )
    return materialise_step(
        map_batches(
            repartition_by_block(combined, "owner", n_blocks),
            merge_partition,
            f"{SCORED_LIST_SCHEMA}, fresh array<boolean>",
        )
    )
