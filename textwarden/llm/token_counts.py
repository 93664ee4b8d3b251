"""BPE token counting with a fast path for single-token pre-tokens.

Before the corpus is read, BPE is run on every vocabulary string to find those that encode to exactly one token.
Vocabulary membership alone is not enough, because a lower-rank merge may split a string differently. A pre-token in
this verified set is counted as 1 by a set lookup, and only the remaining pre-tokens go through BPE merging.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from textwarden.llm.batches import (
    split_at_offsets,
    lengths_to_offsets,
    get_bytes_and_offsets,
    with_text_udf_columns,
    find_word_ends,
)
from textwarden.llm.merging import PairMerger, PieceCache, read_vocabulary_file

# The byte-level pre-tokeniser's built-in split pattern.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + index: value
    for index, value in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))
}

# Latin characters are non-combining and have the same properties in every Unicode version in use.
_LATIN_END = 0x250
_LATIN_WORD_PATTERN = re.compile(f"[ \n]?[!-~\xa1-{chr(_LATIN_END - 1)}]+")


class TokenCounter:
    """Counts tokens using a byte-level BPE definition in the ``tokenizers`` JSON format.

    Text is counted word by word, with each word including its leading whitespace. A pre-token must therefore never
    span a word and its trailing whitespace. This holds for the usual split patterns and is validated on a sample.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._pattern = regex.compile(_get_pretoken_pattern(config))
        self._normaliser = tokenizer.normalizer
        self._pre_tokeniser = tokenizer.pre_tokenizer
        self._latin = [
            self._normalise(chr(code_point)) for code_point in range(_LATIN_END)
        ]
        self._check_words_are_independent()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        vocabulary = model["vocab"]
        word_suffix = (model.get("end_of_word_suffix") or "").encode()
        merges = enumerate(
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = PairMerger(
            {
                (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                for rank, (a, b) in merges
            }
        )
        token_to_id = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): vocabulary[token]
            for token in vocabulary.keys() - special_tokens
        }
        self._inner_ids = np.array(
            [token_to_id[bytes([value])] for value in range(256)], np.int32
        )
        self._final_ids = np.array(
            [token_to_id[bytes([value]) + word_suffix] for value in range(256)],
            np.int32,
        )
        candidates = pa.array(
            [
                token.removesuffix(word_suffix)
                for token in token_to_id
                if token.endswith(word_suffix)
            ],
            pa.binary(),
        )
        self.whole_tokens = candidates.filter(self._merged_lengths(candidates) == 1)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. A special token, such as end-of-text, counts as one."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_ends(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cumulative_counts = lengths_to_offsets(
            self._cache.results(split_at_offsets(data, word_offsets)).to_numpy()
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._count_words)

    def _count_words(self, words: pa.Array) -> pa.Array:
        split_words = list(
            map(
                self._split,
                words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            )
        )
        pieces_by_word = pa.array(split_words, pa.list_(pa.binary()))
        pieces = pieces_by_word.flatten()
        needs_merge = pc.and_not(pieces.is_valid(), pc.is_in(pieces, self.whole_tokens))
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[needs_merge.to_numpy(zero_copy_only=False)] = self._merged_lengths(
            pieces.filter(needs_merge)
        )
        return pa.array(
            np.diff(lengths_to_offsets(token_counts)[pieces_by_word.offsets.to_numpy()])
        )

    def _split(self, word: str) -> list[str | None]:
        """Split a word into pre-tokens, with None for each special token.

        Latin words bypass the ``tokenizers`` library because its per-character alignment tracking is slow.
        """
        segments = self._special.split(word)
        if len(segments) == 1 and _LATIN_WORD_PATTERN.fullmatch(word):
            return self._pattern.findall(word.translate(self._latin))
        return [
            piece for segment in segments for piece in self._pre_tokens(segment)
        ] + [None] * (len(segments) - 1)

    def _normalise(self, text: str) -> str:
        return (
            text if self._normaliser is None else self._normaliser.normalize_str(text)
        )

    def _pre_tokens(self, text: str) -> list[str]:
        pieces = self._pre_tokeniser.pre_tokenize_str(self._normalise(text))
        return [
            piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1").decode()
            for piece, _ in pieces
        ]

    def _merged_lengths(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(pieces)
        token_ids = self._inner_ids[data]
        last_byte_indices = offsets[1:] - 1
        token_ids[last_byte_indices] = self._final_ids[data[last_byte_indices]]
        return np.diff(self._merger.merge(token_ids, offsets)[1])

    def _check_words_are_independent(self) -> None:
        words = [
            "It's",
            " one,",
            "  two.",
            "\n\nThree",
            " 45",
            " \t(six)!",
            "\nend",
            " ",
        ]
        if self._pre_tokens("".join(words)) != [
            piece for word in words for piece in self._pre_tokens(word)
        ]:
            raise ValueError(
                "this tokenizer's pre-tokens depend on the neighbouring words"
            )


def _get_pretoken_pattern(config: dict) -> str:
    """Return the regex that matches pre-tokens. Raise ValueError if the tokenizer cannot be counted correctly."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalisers = _steps(config["normalizer"], "normalizers")
    whitespace_pattern = {"Regex": r"\s+"}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            (token["normalized"] and normalisers) or re.search(r"\s", token["content"])
            for token in added_tokens
        )
        and all(
            step["type"] in ("NFC", "Lowercase")
            or step.get("pattern") == whitespace_pattern
            for step in normalisers
        )
    )
    match _steps(config["pre_tokenizer"], "pretokenizers"):
        case [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ] if is_supported:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if is_supported:
            return pattern
    raise ValueError(
        "only byte-level BPE tokenizers with one split pattern are supported"
    )


def _steps(component_config: dict | None, sequence_key: str) -> list[dict]:
    return (
        component_config.get(sequence_key, [component_config])
        if component_config
        else []
    )


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, using the tokenizer defined in a ``.json`` file.

    No BOS or EOS token is added and nothing is truncated. Null or empty text has 0 tokens. All rows, including
    duplicates, and all other columns are preserved; an existing ``n_tokens`` is overwritten. No shuffle is needed.
    """
    spark = docs_df.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(read_vocabulary_file(spark, tokenizer_path).decode())
    )

    def count_batch_tokens(texts: pa.Array) -> list[tuple[int]]:
        return list(zip(broadcast_counter.value.count(texts).tolist()))

    return with_text_udf_columns(docs_df, count_batch_tokens, "n_tokens bigint")
