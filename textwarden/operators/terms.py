"""N-gram counting over a column of space-separated tokens. A term is an n-gram of one or more words."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    split,
    zip_with,
)

from textwarden.cluster import map_batches, materialise, split_batch

# Target input size per task. Most n-grams are distinct keys, so counting needs about 40x the text size in memory.
COUNTING_BYTES = 4 * 2**20

# Maximum text size per batch summary. Smaller batches make frequent and rare terms harder to tell apart.
SUMMARY_BYTES = 16 * 2**20


def term_counts(
    documents: DataFrame, words: Column | str, longest: int = 1
) -> DataFrame:
    """Return each ``term`` of up to ``longest`` words with its ``total_count`` and document frequency (``doc_count``).

    Sorting a document's terms identifies the first occurrence of each, so both counts are simple sums. This allows
    map-side aggregation: even a term found in every document shuffles only one row per task. When ``longest`` is
    above 1, the input is first materialised and, if its size requires more tasks, repartitioned.
    """
    texts = documents.select(words).toDF("words")
    if longest > 1:
        texts = materialise(texts)
        num_partitions = math.ceil(
            (texts.agg(F.sum(octet_length("words"))).first()[0] or 0) / COUNTING_BYTES
        )
        if num_partitions > texts.rdd.getNumPartitions():
            texts = texts.repartition(num_partitions)
    tokens = col("tokens")
    ngrams = [tokens]
    for offset in range(1, longest):
        shifted_tokens = F.slice(tokens, offset + 1, F.size(tokens))
        ngrams.append(
            zip_with(
                ngrams[-1],
                shifted_tokens,
                lambda prefix, token: concat(prefix, lit(" "), token),
            )
        )
    is_first_occurrence = ~col("term").eqNullSafe(get("terms", col("place") - 1))
    return (
        texts.select(array_remove(split("words", " "), "").alias("tokens"))
        .select(sort_array(concat(*ngrams)).alias("terms"))
        .select("terms", posexplode_outer("terms").alias("place", "term"))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(
            count("*").alias("total_count"),
            count_if(is_first_occurrence).alias("doc_count"),
        )
    )


def estimate_frequent_terms(
    documents: DataFrame, words: Column | str, longest: int, size: int, tolerance: float
) -> DataFrame:
    """Return the top ``size`` terms by ``estimated_count``, in one pass that shuffles only locally frequent terms.

    Estimates never overcount, and undercount by at most ``tolerance`` times the total number of term occurrences:
    a batch drops a term only if its count is at most that fraction of the batch's own total.
    """

    def compute_threshold(counts: np.ndarray) -> int:
        top_k_threshold = max(count_at_rank(counts, size) - 1, 0)
        return min(top_k_threshold, int(counts.sum() * tolerance))

    return (
        summarise_batches(documents, words, longest, compute_threshold)
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(F.sum("count").alias("estimated_count"))
        .orderBy(desc("estimated_count"), "term")
        .limit(size)
    )


def summarise_batches(
    documents: DataFrame,
    words: Column | str,
    longest: int,
    threshold_fn: Callable[[np.ndarray], int],
) -> DataFrame:
    """Return, per Arrow batch, each ``term`` whose ``count`` exceeds the batch's threshold (the ``cut_off`` column).

    Each batch also emits one sentinel row with a null term, so that thresholds can be summed across batches.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts
            for batch in batches
            for texts in split_batch(batch, batch.num_rows, SUMMARY_BYTES)
        ):
            frequent_terms, threshold = _summarise_term_counts(
                texts, longest, threshold_fn
            )
            for output_batch in (
                frequent_terms,
                pa.RecordBatch.from_pylist([{}], frequent_terms.schema),
            ):
                yield output_batch.append_column(
                    "cut_off", pa.repeat(threshold, output_batch.num_rows)
                )

    return map_batches(
        documents.select(words),
        summarise_partition,
        "term string, count bigint, cut_off bigint",
    )


def count_at_rank(counts: np.ndarray, rank: int) -> int:
    """Return the ``rank``-th highest count, or 0 if there are at most ``rank`` counts."""
    return int(np.partition(counts, -rank)[-rank]) if len(counts) > rank else 0


def extract_ngrams(texts: pa.Array, longest: int) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Return the row index and term of every n-gram occurrence in a batch of texts."""
    token_rows, tokens = _tokenise(texts)
    row_indices = [token_rows]
    terms = [tokens]
    ngrams = tokens
    for offset in range(1, longest):
        ngrams = pc.binary_join_element_wise(ngrams[:-1], tokens[offset:], " ")
        within_row = token_rows[:-offset] == token_rows[offset:]
        row_indices.append(token_rows[offset:][within_row])
        terms.append(ngrams.filter(within_row))
    return np.concatenate(row_indices), pa.chunked_array(terms)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    token_lists = pc.split_pattern(texts.cast(pa.string()), " ")
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(tokens, "")
    return pc.list_parent_indices(token_lists).filter(
        non_empty
    ).to_numpy(), tokens.filter(non_empty)


def _summarise_term_counts(
    texts: pa.RecordBatch, longest: int, threshold_fn: Callable[[np.ndarray], int]
) -> tuple[pa.RecordBatch, int]:
    """Return the terms and counts that exceed the batch's threshold, along with that threshold.

    Most terms are rare, so they are counted as integer codes and only the frequent ones are decoded to strings. An
    n-gram's code combines the ID of its last token with the index of its prefix among the distinct (n-1)-grams.
    """
    dictionary, token_ids, is_row_start = _dictionary_encode_words(texts)
    base = max(len(dictionary), 1)
    codes = [np.arange(len(dictionary))]
    counts = [np.bincount(token_ids, minlength=len(dictionary)).astype(np.int32)]
    prefix_indices = token_ids
    for offset in range(1, longest):
        within_row = (prefix_indices[:-1] >= 0) & ~is_row_start[offset:]
        ngram_codes = prefix_indices[:-1][within_row].astype(np.int64)
        ngram_codes *= base
        ngram_codes += token_ids[offset:][within_row]
        unique_codes, code_counts = np.unique(ngram_codes, return_counts=True)
        codes.append(unique_codes)
        counts.append(code_counts.astype(np.int32))
        if offset + 1 < longest:
            prefix_indices = np.full(len(within_row), -1, np.int32)
            prefix_indices[within_row] = np.searchsorted(unique_codes, ngram_codes)

    def decode_ngrams(n: int, indices: np.ndarray) -> pa.Array:
        if n == 1:
            return dictionary.take(indices)
        prefixes, last_token_ids = np.divmod(codes[n - 1][indices], base)
        return pc.binary_join_element_wise(
            decode_ngrams(n - 1, prefixes), dictionary.take(last_token_ids), " "
        )

    all_counts = np.concatenate(counts)
    threshold = threshold_fn(all_counts)
    terms = pa.concat_arrays(
        [
            decode_ngrams(n, np.flatnonzero(ngram_counts > threshold))
            for n, ngram_counts in enumerate(counts, 1)
        ]
    )
    return (
        pa.record_batch(
            {
                "term": terms,
                "count": all_counts[all_counts > threshold].astype(np.int64),
            }
        ),
        threshold,
    )


def _dictionary_encode_words(
    texts: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the word dictionary, each token's index in it, and a mask marking the first token of each text."""
    encoded_chunks, is_row_start = [], []
    for chunk in split_batch(texts):
        token_rows, tokens = _tokenise(chunk.column(0))
        encoded_chunks.append(tokens.dictionary_encode())
        is_row_start.append(np.diff(token_rows, prepend=-1) > 0)
    encoded_tokens = (
        pa.chunked_array(encoded_chunks).unify_dictionaries().combine_chunks()
    )
    return (
        encoded_tokens.dictionary,
        encoded_tokens.indices.to_numpy(),
        np.concatenate(is_row_start),
    )
