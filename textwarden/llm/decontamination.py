"""Benchmark decontamination with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A to Z are lowercased, and each run of non-alphanumeric ASCII
characters collapses to one space. Every 13-word n-gram of an item becomes a pattern in an automaton that scans each
document in a single pass. Matches are mapped to word indices, then to character offsets in the original text.

Every task holds the automaton in memory, so its size is capped. A benchmark that exceeds the cap is split into shards,
each with its own scan of the corpus. Sharding does not change the result.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from textwarden.cluster import materialise
from textwarden.llm.batches import with_text_udf_columns
from textwarden.llm.frames import left_join_as_struct, document_key, whole_text

WINDOW_WORDS = 13

# A document is contaminated if at least 1/N of its words match the benchmark.
CONTAMINATION_RATIO_DENOMINATOR = 20

# Each pattern byte takes about 50 bytes of memory in the automaton.
MAX_PATTERN_BYTES = 4 << 20

# Items are split into passages of this many n-grams, so a very long item can be distributed across shards.
_WINDOWS_PER_PASSAGE = 256

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTE_NORMALISATION_TABLE = bytes(
    code if re.match(_WORD_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_MATCH_SCHEMA = f"items array<string>, spans {_SPANS_TYPE}"


def _normalise(text: bytes) -> bytes:
    """Return the normalised words joined by single spaces, with a leading and a trailing space."""
    return b" ".join([b"", *text.translate(_BYTE_NORMALISATION_TABLE).split(), b""])


class NgramScanner:
    """Matches texts against the n-grams of (item id, passage) pairs. The automaton is built lazily on first use."""

    def __init__(self, passages: Sequence[tuple[str | None, str]], window_words: int):
        self._passages = passages
        self._window_words = window_words

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_pattern = defaultdict(set)
        for item_id, passage in self._passages:
            words = _normalise(passage.encode()).split()
            for start in range(max(len(words) - self._window_words, 0) + 1):
                item_ids_by_pattern[
                    b" ".join([b"", *words[start : start + self._window_words], b""])
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            automaton.add_word(
                pattern.decode("latin-1"),
                (pattern.count(b" ") - 1, frozenset(item_ids - {None})),
            )
        automaton.make_automaton()
        return automaton

    def scan(
        self, text: bytes, prior_matches: dict | None = None
    ) -> tuple[int, int, list[str], list[tuple]]:
        """Return the word count, matched word count, item ids and spans of a text, merged with ``prior_matches``."""
        normalised = _normalise(text)
        n_words = normalised.count(b" ") - 1
        item_sets, ranges = set(), []
        position, word_idx = 0, 0
        for end, (size, item_ids) in (
            self._automaton.iter(normalised.decode("latin-1")) if self._passages else ()
        ):
            position, word_idx = end, word_idx + normalised.count(b" ", position, end)
            item_sets.add(item_ids)
            _merge_span(ranges, word_idx - size, word_idx)
        if prior_matches:
            item_sets.add(frozenset(prior_matches["items"]))
            unmerged, ranges = (
                ranges
                + [
                    (span["first_word"], span["end_word"])
                    for span in prior_matches["spans"]
                ],
                [],
            )
            for start, end in sorted(unmerged, key=lambda word_range: word_range[1]):
                _merge_span(ranges, start, end)
        spans = _add_source_offsets(text, ranges) if ranges else []
        return (
            n_words,
            sum(end - start for start, end in ranges),
            sorted(frozenset().union(*item_sets)),
            spans,
        )


def _merge_span(ranges: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a word range, merging overlapping or adjacent ranges. Ranges must arrive sorted by ``end``."""
    while ranges and ranges[-1][1] >= start:
        start = min(start, ranges.pop()[0])
    ranges.append((start, end))


def _add_source_offsets(
    text: bytes, ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    is_char_start = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    in_word = (
        np.frombuffer(text.translate(_BYTE_NORMALISATION_TABLE), np.uint8) != ord(" ")
    )[is_char_start]
    char_starts, char_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    return [
        (start, end, int(char_starts[start]), int(char_ends[end - 1]))
        for start, end in ranges
    ]


def _passages(
    benchmark: DataFrame, text_columns: Sequence[str], window_words: int
) -> DataFrame:
    """Split items into overlapping passages that cover every n-gram. Returns ``item_id`` and ``passage``."""
    texts = explode(array(*map(whole_text, text_columns))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts)
    items = items.select(
        "item_id", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
    )
    starts = sequence(
        lit(1),
        greatest(F.size("words") - window_words + 1, lit(1)),
        lit(_WINDOWS_PER_PASSAGE),
    )
    length = _WINDOWS_PER_PASSAGE + window_words - 1
    passages = transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )
    return (
        items.select("item_id", explode(passages).alias("passage"))
        .filter(col("passage") != "")
        .distinct()
    )


def _scan_documents(
    docs: DataFrame, passages: DataFrame, window_words: int, *prior_matches: Column
) -> DataFrame:
    scanner = docs.sparkSession.sparkContext.broadcast(
        NgramScanner(list(map(tuple, passages.collect())), window_words)
    )

    def scan_batch(texts: pa.Array, *prior_arrays: pa.Array) -> list[tuple]:
        columns = (
            column.to_pylist()
            for column in (texts.cast(pa.large_binary()), *prior_arrays)
        )
        return list(map(scanner.value.scan, *columns))

    return with_text_udf_columns(
        docs,
        scan_batch,
        f"n_words bigint, n_hit bigint, {_MATCH_SCHEMA}",
        *prior_matches,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Annotate each row of ``docs`` (``doc_id``, ``text``) with its n-gram overlap with ``benchmark``.

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram.
    - ``items``: the sorted ``item_id`` strings of the matching items.
    - ``spans``: the matched ranges, as word indices and character offsets in the original text (0-based, end-exclusive).
    - ``contaminated``: whether at least 5% of the words match.

    N-grams are built separately for each of ``text_columns``, such as a question and an answer. A text shorter than
    ``window_words`` is a single pattern, and a null or wordless text yields none. A duplicate ``item_id`` is listed
    once; an item with a null id matches but is not listed. A null document has no words. All rows are preserved, and
    the new columns overwrite existing columns with the same names.
    """
    passages = materialise(_passages(benchmark, text_columns, window_words))
    # Each passage byte appears in at most ``window_words`` patterns.
    pattern_bytes = (
        passages.agg(F.sum(octet_length("passage"))).first()[0] or 0
    ) * window_words
    n_shards = max(math.ceil(pattern_bytes / max_pattern_bytes), 1)
    final_shard, *prior_shards = (
        passages.filter(pmod(xxhash64("*"), lit(n_shards)) == i)
        for i in range(n_shards)
    )
    if prior_shards:
        keyed = docs.select(document_key().alias("key"), "text")
        hits = (
            _scan_documents(keyed, shard, window_words).select("key", "items", "spans")
            for shard in prior_shards
        )
        hits = reduce(DataFrame.union, map(materialise, hits)).filter(
            F.size("spans") > 0
        )
        matches = hits.groupBy("key").agg(
            *(flatten(collect_set(name)).alias(name) for name in ("items", "spans"))
        )
        docs, matches_column = left_join_as_struct(docs, document_key(), matches)
        scanned = _scan_documents(
            docs, final_shard, window_words, col(matches_column)
        ).drop(matches_column)
    else:
        scanned = _scan_documents(docs, final_shard, window_words)
    n_hit = col("n_hit")
    return scanned.withColumn(
        "contaminated",
        (n_hit > 0) & (CONTAMINATION_RATIO_DENOMINATOR * n_hit >= col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    flagged = find_contamination(
        docs.select(struct("*").alias("row"), "doc_id", "text"), benchmark, text_columns
    )
    return flagged.filter(~col("contaminated")).select("row.*")
