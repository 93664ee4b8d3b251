"""Text embeddings computed by mean-pooling word vectors."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    split,
)

from textwarden.cluster import map_cogroups, materialise
from textwarden.operators.features import FeatureBlock, assemble_features, numeric_block
from textwarden.operators.sparse import SparseRows
from textwarden.operators.vocabulary import count_vocabulary_terms

# Every Python worker holds its own copy of a broadcast table, in both single and double precision.
MAX_BROADCAST_BYTES = 256 * 2**20
BYTES_PER_ELEMENT = 4 + 8

# Tables too large to broadcast are joined to the texts in chunks of this many rows. Must be a power of two.
CHUNK_ROWS = 1024

# Maps a batch of texts to embeddings, given a lookup that covers at least the tokens they use.
Pooling = Callable[["Lookup", pa.Array], SparseRows]


class TextEncoder(ABC):
    """Encodes cleaned text as a ``width``-dimensional vector. Saved models record the ``name`` of their encoder."""

    name: str
    width: int

    @abstractmethod
    def block(
        self, df: DataFrame, text_col: Column | str
    ) -> tuple[DataFrame, FeatureBlock]:
        """Return ``df`` with any columns the embedding requires, and the embedding's feature block."""

    def encode(
        self, df: DataFrame, text_col: Column | str = "cleaned_text"
    ) -> DataFrame:
        """Add the embedding as the dense vector column ``features``."""
        prepared_df, block = self.block(df, text_col)
        return prepared_df.select(
            *df.columns, assemble_features(block).alias("features")
        )


class WordVectors(TextEncoder):
    """Averages a text's word vectors from a table of ``token`` and ``embedding``, giving zeros if no token matches.

    Tokens without a vector of exactly ``width`` finite values are skipped. The table size is estimated first: a small
    table is broadcast to avoid shuffling the texts, and a large one is joined. Both strategies give identical results.
    """

    name = "mean word vector"

    def __init__(
        self,
        df: DataFrame,
        width: int,
        unit_length: bool = False,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.width, self.unit_length = width, unit_length
        # Also drops nulls and NaNs: array_contains is null for an array containing a null, and NaN sorts above infinity.
        self._table = df.select("token", "embedding").filter(
            f"size(embedding) = {width} AND NOT array_contains(embedding, float('-inf'))"
            " AND array_max(embedding) < float('inf')"
        )
        num_bytes = (
            df.agg(F.sum(octet_length("token") + BYTES_PER_ELEMENT * width)).first()[0]
            or 0
        )
        sc = df.sparkSession.sparkContext
        self._lookup = (
            sc.broadcast(Lookup.of(self._table.toArrow(), width))
            if num_bytes <= max_bytes
            else None
        )

    def block(
        self, df: DataFrame, text_col: Column | str
    ) -> tuple[DataFrame, FeatureBlock]:
        lookup, pooling = self._lookup, self.pooling()
        if lookup is None:
            return self._joined(df, text_col), numeric_block("_embedding", self.width)
        return df, FeatureBlock(
            text_col, lambda texts: pooling(lookup.value, texts), dense=True
        )

    def pooling(self) -> Pooling:
        """Return the pooling function that executors run under both the broadcast and join strategies."""
        return partial(Lookup.means, unit_length=self.unit_length)

    def _joined(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Add ``_embedding`` by cogrouping each chunk of rows with the vectors of its tokens.

        Each vector is shuffled once per chunk instead of once per occurrence. This avoids join key skew: the most
        frequent token has no more rows than the thousands of others that appear in every chunk.
        """
        width, pooling = self.width, self.pooling()

        def pool_chunk(chunk: pa.Table, vectors: pa.Table) -> pa.Table:
            embeddings = pooling(
                Lookup.of(vectors, width), chunk["_text"].combine_chunks()
            )
            return chunk.drop_columns(["_chunk", "_text"]).append_column(
                "_embedding", embeddings.value_lists()
            )

        chunk_id = shiftright(
            monotonically_increasing_id(), CHUNK_ROWS.bit_length() - 1
        )
        chunked_df = materialise(
            df.withColumns({"_chunk": chunk_id, "_text": coalesce(text_col, lit(""))})
        )
        tokens_df = chunked_df.select(
            "_chunk", explode(split("_text", " ")).alias("token")
        )
        vectors_df = tokens_df.distinct().join(self._table.hint("merge"), "token")
        schema = df.withColumn("_embedding", lit(None).cast("array<double>")).schema
        return map_cogroups(chunked_df, vectors_df, ["_chunk"], pool_chunk, schema)


@dataclass(frozen=True)
class Lookup:
    """An in-memory lookup table of word vectors in their stored precision, sorted by token."""

    tokens: pa.Array
    stored: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Self:
        table = table.sort_by("token")
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        return cls(
            table["token"].combine_chunks().cast(pa.string()),
            values.reshape(table.num_rows, width),
        )

    @cached_property
    def vectors(self) -> np.ndarray:
        return self.stored.astype(float)

    @cached_property
    def _rows(self) -> dict[str, int]:
        return {token: row_idx for row_idx, token in enumerate(self.tokens.to_pylist())}

    def of_words(self, text: str) -> np.ndarray:
        """Return the vectors of a text's in-vocabulary words, in order of appearance."""
        return self.vectors[
            [self._rows[word] for word in text.split() if word in self._rows]
        ]

    def means(self, texts: pa.Array, unit_length: bool) -> SparseRows:
        counts = count_vocabulary_terms(texts, self.tokens)
        sums = counts.dot(self.vectors)
        divisors = (
            np.linalg.norm(sums, axis=1)
            if unit_length
            else counts.row_sums(counts.values)
        )
        return SparseRows.from_dense(
            sums / np.where(divisors > 0, divisors, 1)[:, None]
        )
