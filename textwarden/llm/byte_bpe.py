"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file.

``pretokens`` finds the pre-token boundaries for a whole slice of texts at once. These become the offsets of a zero-copy
Arrow array over the original bytes. Only distinct pre-tokens are looked up in the cache or merged.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textwarden.cluster import apply_arrow_udf, map_batches
from textwarden.llm.batches import (
    SLICE_BYTES,
    decode_code_points,
    split_at_offsets,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_slices,
    find_word_ends,
)
from textwarden.llm.frames import unique_column_name, whole_text
from textwarden.llm.merging import PairMerger, PieceCache, read_vocabulary_file
from textwarden.llm.pretokens import PreTokeniser

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "decoded": "binary",
}


class ByteBpeCodec:
    """Byte-level BPE codec for Arrow arrays. A rank file has one line per token: its base64 bytes and its id."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.strip().splitlines())
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        self._merger = PairMerger(
            {
                (ids[a], ids[b]): (rank, rank)
                for a, b, rank in splits
                if a in ids and b in ids
            }
        )
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        # A pre-token found in the vocabulary maps directly to that token, even if no merge sequence produces it.
        vocab_tokens = pa.array(list(filter(None, ids)), pa.large_binary())
        self._unreachable = vocab_tokens.filter(
            np.diff(self._merge(vocab_tokens)[1]) > 1
        )
        self._unreachable_ids = np.array(
            [ids[token] for token in self._unreachable.to_pylist()], np.int32
        )
        id_to_token = {rank: token for token, rank in ids.items()}
        # The extra entry after the last id is the fallback for out-of-vocabulary ids.
        tokens = [
            id_to_token.get(rank, "\N{REPLACEMENT CHARACTER}".encode())
            for rank in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = np.array(list(map(len, tokens)), np.int32)
        self._pre_tokeniser = PreTokeniser()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        # Pre-tokens never cross the end of a word, so very long texts are split there and encoded in chunks.
        data, text_offsets = get_bytes_and_offsets(texts)
        ends = find_word_ends(data) if len(data) > SLICE_BYTES else text_offsets
        chunk_offsets = np.union1d(
            text_offsets, ends[np.diff(ends // SLICE_BYTES, prepend=0) > 0]
        )
        chunks = split_at_offsets(data, chunk_offsets)
        encoded = pa.chunked_array(
            [self._encode_slice(chunks[rows]) for rows in iter_text_slices(chunks)],
            pa.list_(pa.int32()),
        )
        encoded = encoded.combine_chunks()
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(chunk_offsets, text_offsets)),
            encoded.values,
        )

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        starts = self._pre_tokeniser.boundaries(
            decode_code_points(data), np.searchsorted(char_offsets, text_offsets)
        )
        offsets = np.append(char_offsets[starts], len(data))
        id_bytes, piece_offsets = get_bytes_and_offsets(
            self._cache.results(split_at_offsets(data, offsets))
        )
        ids = id_bytes.view(np.int32)
        return pa.ListArray.from_arrays(
            piece_offsets[np.searchsorted(offsets, text_offsets)] // ids.itemsize, ids
        )

    def offsets(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Return the starting byte offset of each token within its text."""
        ids, row_offsets = self._flatten(token_ids)
        starts = lengths_to_offsets(self._lengths[ids])
        return pa.ListArray.from_arrays(
            row_offsets,
            (
                starts[:-1] - starts[row_offsets[:-1]].repeat(np.diff(row_offsets))
            ).astype(np.int32),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, row_offsets = self._flatten(token_ids)
        data, offsets = get_bytes_and_offsets(self._tokens.take(ids))
        return split_at_offsets(data, offsets[row_offsets]).cast(pa.binary())

    def _flatten(self, token_ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        unknown_id = len(self._tokens) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        row_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return np.where((ids < 0) | (ids > unknown_id), unknown_id, ids), row_offsets

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._packed_ids)

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(pieces)
        return self._merger.merge(self._byte_ids[data], offsets)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed into a binary value."""
        ids, offsets = self._merge(pieces)
        overrides = split_at_offsets(
            self._unreachable_ids, np.arange(len(self._unreachable) + 1) * ids.itemsize
        )
        return pc.coalesce(
            overrides.take(pc.index_in(pieces, self._unreachable)),
            split_at_offsets(ids, offsets * ids.itemsize),
        )


def _load(spark: SparkSession, ranks_path: str) -> Broadcast[ByteBpeCodec]:
    return spark.sparkContext.broadcast(
        ByteBpeCodec(read_vocabulary_file(spark, ranks_path))
    )


def encode(
    docs: DataFrame,
    ranks_path: str,
    keep_cols: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("token_ids", "token_offsets"),
) -> DataFrame:
    """Encode each ``text`` in full. Returns one row per input row, with ``keep_cols`` followed by ``outputs``.

    - ``token_ids``: the token ids. Special tokens are not recognised; their strings are encoded as ordinary text.
    - ``token_offsets``: the starting byte offset of each token, for mapping token ranges back to the text.
    - ``decoded``: the bytes that the ids decode to, for round-trip validation during encoding.

    A null or empty text has no tokens. Duplicate rows are preserved. An output replaces a column of the same name in
    ``keep_cols``. There is no shuffle, and results are streamed from Python one slice at a time.
    """
    codec = _load(docs.sparkSession, ranks_path)
    passthrough = docs.select(*keep_cols).drop(*outputs)
    output_fields = StructType.fromDDL(
        ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    )
    schema = StructType([*passthrough.schema, *output_fields])

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        converters = {
            "token_ids": lambda ids: ids,
            "token_offsets": codec.value.offsets,
            "decoded": codec.value.decode,
        }
        for batch in batches:
            for rows in iter_text_slices(batch.columns[-1]):
                *passthrough_arrays, texts = batch[rows].columns
                ids = codec.value.encode(texts)
                yield pa.record_batch(
                    [*passthrough_arrays, *(converters[name](ids) for name in outputs)],
                    schema.names,
                )

    return map_batches(
        docs.select(
            *passthrough.columns,
            whole_text().alias(unique_column_name(passthrough, "text")),
        ),
        encode_texts,
        schema,
    )


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    A null list decodes to empty bytes. A null or unknown id decodes to U+FFFD.
    """
    codec = _load(tokens.sparkSession, ranks_path)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return codec.value.decode(token_ids)

    return tokens.withColumn(
        "decoded", apply_arrow_udf(decode_ids, "binary", "token_ids")
    )
