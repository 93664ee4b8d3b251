"""Shared utilities for the two BPE operators: vocabulary loading, pair merging and result caching."""

import heapq
import os
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from textwarden.llm.batches import lengths_to_offsets

# Limit the file size because the vocabulary is sent to every executor.
MAX_VOCABULARY_BYTES = 64 << 20

MAX_CACHE_ENTRIES = 300_000
MAX_CACHED_LENGTH = 48

# Vectorised merging handles one pair per piece per step. Its cost is quadratic in length, so longer pieces use a heap.
MAX_VECTORISED_LENGTH = 128

_NO_MERGE = np.iinfo(np.int32).max


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the local path in ``TOKENIZER_DIR``."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a single vocabulary file from any Spark-supported file system after validating its size."""
    file_df = spark.read.format("binaryFile").load(path)
    sizes = file_df.select("length").take(2)
    if len(sizes) != 1 or sizes[0].length > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is not one file of at most {MAX_VOCABULARY_BYTES:,} bytes"
        )
    return bytes(file_df.select("content").first().content)


class PairMerger:
    """Merges adjacent token ids, lowest rank first and leftmost on ties, until no merge rule applies.

    ``merges`` maps a pair of token ids to its merge rank and the resulting token id.
    """

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        pairs, results = (
            np.array(list(part), np.int64).reshape(-1, 2)
            for part in (merges, merges.values())
        )
        self._pairs = pd.Index(pairs[:, 0] << 32 | pairs[:, 1])
        self._ranks = np.append(results[:, 0], _NO_MERGE).astype(np.int32)
        self._id_of_rank = np.zeros(results[:, 0].max(initial=0) + 1, np.int32)
        self._id_of_rank[results[:, 0]] = results[:, 1]

    def merge(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated, non-empty pieces and return the merged ids and their offsets."""
        lengths = np.diff(offsets)
        finished = [
            (
                np.array([piece]),
                np.array(
                    [
                        self._merge_long(
                            ids[offsets[piece] : offsets[piece + 1]].tolist()
                        )
                    ]
                ),
            )
            for piece in np.flatnonzero(lengths > MAX_VECTORISED_LENGTH)
        ]
        # Stack equal-length pieces as matrix rows. Each merge moves a row to the next narrower matrix.
        max_len = lengths[lengths <= MAX_VECTORISED_LENGTH].max(initial=0)
        pieces = np.empty(0, np.int64)
        rows = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len), np.int32)
        for width in range(max_len, 0, -1):
            new_pieces = np.flatnonzero(lengths == width)
            if len(new_pieces):
                new_rows = ids[offsets[new_pieces, None] + np.arange(width)]
                new_ranks = np.full(new_rows.shape, _NO_MERGE, np.int32)
                new_ranks[:, :-1] = self._rank(new_rows[:, :-1], new_rows[:, 1:])
                pieces = np.append(pieces, new_pieces)
                rows = np.vstack([rows.reshape(-1, width), new_rows])
                ranks = np.vstack([ranks.reshape(-1, width), new_ranks])
            if len(pieces):
                best_pos = ranks.argmin(axis=1)
                active = ranks[np.arange(len(best_pos)), best_pos] != _NO_MERGE
                finished.append((pieces[~active], rows[~active]))
                pieces, (rows, ranks) = pieces[active], self._merge_at(
                    rows[active], ranks[active], best_pos[active]
                )
        for pieces, rows in finished:
            lengths[pieces] = rows.shape[1]
        offsets = lengths_to_offsets(lengths)
        merged = np.empty(offsets[-1], np.int32)
        for pieces, rows in finished:
            merged[offsets[pieces, None] + np.arange(rows.shape[1])] = rows
        return merged, offsets

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_at(
        self, rows: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row. ``ranks`` holds each adjacent pair's rank, with ``_NO_MERGE`` in the last column."""
        n_rows, width = rows.shape
        keep_mask = np.ones(rows.size, bool)
        keep_mask[np.arange(n_rows) * width + positions + 1] = False
        rows = rows.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        merged_idx = np.arange(n_rows) * (width - 1) + positions
        rows[merged_idx], ranks[merged_idx] = (
            self._id_of_rank[ranks[merged_idx]],
            _NO_MERGE,
        )
        changed_idx = np.append(
            merged_idx[positions > 0] - 1, merged_idx[positions < width - 2]
        )
        ranks[changed_idx] = self._rank(rows[changed_idx], rows[changed_idx + 1])
        return rows.reshape(n_rows, width - 1), ranks.reshape(n_rows, width - 1)

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(key, 1 << 32): rank
            for key, rank in zip(self._pairs.tolist(), self._ranks.tolist())
        }

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply merges to a single piece in O(n log n) using a heap and a linked list."""
        get_rank, size = self._rank_of_pair.get, len(ids)
        heap = sorted(
            (rank, pos)
            for pos, pair in enumerate(pairwise(ids))
            if (rank := get_rank(pair)) is not None
        )
        # The trailing None is a sentinel for both ends of the list. Like a removed token, it never matches a pair.
        tokens = [*ids, None]
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_idx[left]
            if get_rank((tokens[left], tokens[right])) != rank:
                continue
            tokens[left], tokens[right] = int(self._id_of_rank[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for first, second in ((prev_idx[left], left), (left, next_idx[left])):
                if (rank := get_rank((tokens[first], tokens[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return [token for token in tokens if token is not None]


class PieceCache:
    """Caches ``compute`` results for short pieces. Cleared when full, since frequent pieces are soon cached again."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute, self._known = compute, {}

    def results(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each piece, computing only the distinct cache misses in a single call."""
        encoded = pieces.dictionary_encode()
        keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        values = np.fromiter(map(self._known.get, keys), object, len(keys))
        miss_idx = np.flatnonzero(pd.isna(values))
        uncached = encoded.dictionary.take(miss_idx)
        computed = self._compute(uncached)
        values[miss_idx] = computed.to_numpy(zero_copy_only=False)
        if len(self._known) >= MAX_CACHE_ENTRIES:
            self._known.clear()
        is_cacheable = (
            pc.binary_length(uncached[:MAX_CACHE_ENTRIES]).to_numpy()
            <= MAX_CACHED_LENGTH
        )
        self._known.update(
            compress(zip(keys[miss_idx], values[miss_idx]), is_cacheable)
        )
        return pa.array(values, computed.type).take(encoded.indices)
