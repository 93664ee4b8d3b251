"""Fit a bounded vocabulary of the most frequent terms, and build count and TF-IDF vectors from it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc

from textwarden.cluster import create_local_df, map_batches, split_batch
from textwarden.operators.features import FeatureBlock, explode_sparse_vector
from textwarden.operators.sparse import SparseRows
from textwarden.operators.terms import (
    summarise_batches,
    count_at_rank,
    extract_ngrams,
    term_counts,
)

# Multiple of the vocabulary size that sets how many candidates each batch emits and how many are counted exactly.
CANDIDATE_FACTOR = 4


@dataclass(frozen=True)
class Vocabulary:
    """Terms of up to ``longest`` words in index order, with their inverse document frequencies (IDF).

    The vectorisers take a column of tokens separated by single spaces and ignore out-of-vocabulary terms.
    """

    terms: Sequence[str]
    idf: np.ndarray
    longest: int

    def __len__(self) -> int:
        return len(self.terms)

    def counts(self, words: Column | str) -> FeatureBlock:
        """Return a feature block of term counts."""
        terms = pa.array(self.terms, pa.string())
        longest = self.longest
        return FeatureBlock(
            words,
            lambda texts: count_vocabulary_terms(texts, terms, longest),
            dense=False,
        )

    def tfidf(self, words: Column | str) -> FeatureBlock:
        """Return a feature block of L2-normalised TF-IDF weights (term count times IDF)."""
        encode_counts = self.counts(words).encode
        idf = self.idf

        def encode(texts: pa.Array) -> SparseRows:
            counts = encode_counts(texts)
            return replace(
                counts, values=counts.values * idf[counts.slots]
            ).unit_length()

        return FeatureBlock(words, encode, dense=False)

    def long_form(self, documents: DataFrame, key: str) -> DataFrame:
        """Explode ``features`` built from this vocabulary into rows of ``key``, ``idx``, ``term`` and ``value``."""
        term_lookup = create_local_df(
            documents.sparkSession, enumerate(self.terms), "idx int, term string"
        )
        return (
            documents.select(key, explode_sparse_vector())
            .join(broadcast(term_lookup), "idx")
            .select(key, "idx", "term", "value")
        )


@dataclass(frozen=True)
class FittedVocabulary(Vocabulary):
    """A vocabulary with the term and document counts of the corpus it was fitted on."""

    total_counts: Sequence[int]
    doc_counts: Sequence[int]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with one row per term."""
        rows = zip(
            self.terms, range(len(self)), self.total_counts, self.doc_counts, self.idf
        )
        return create_local_df(
            spark,
            rows,
            "term string, idx int, total_count bigint, doc_count bigint, idf double",
        )


def fit_vocabulary(
    documents: DataFrame, words: Column | str, size: int, longest: int = 1
) -> FittedVocabulary:
    """Select the exact top ``size`` terms by frequency, breaking ties and assigning indices in lexicographic order.

    The IDF is ``ln((1 + documents) / (1 + doc_count)) + 1``. When ``longest`` is above 1, the input is scanned more
    than once, so materialise it first if it is expensive to compute.
    """
    top_terms = (
        _top_terms_from_candidates(documents, words, size, longest)
        if longest > 1
        else None
    )
    if top_terms is None:
        top_terms = (
            term_counts(documents, words, longest)
            .orderBy(desc("total_count"), "term")
            .limit(size)
            .toArrow()
        )
    terms, total_counts, doc_counts = (
        column.to_pylist() for column in top_terms.sort_by("term").columns
    )
    idf = np.log((1 + documents.count()) / (1 + np.array(doc_counts))) + 1
    return FittedVocabulary(terms, idf, longest, total_counts, doc_counts)


def count_vocabulary_terms(
    texts: pa.Array, terms: pa.Array, longest: int = 1
) -> SparseRows:
    """Count the occurrences of each of ``terms`` in each text of a batch."""
    row_indices, ngrams = extract_ngrams(texts, longest)
    term_ids = pc.index_in(ngrams, terms).fill_null(-1).to_numpy()
    return SparseRows.from_occurrences(
        row_indices[term_ids >= 0], term_ids[term_ids >= 0], len(texts), len(terms)
    )


def _top_terms_from_candidates(
    documents: DataFrame, words: Column | str, size: int, longest: int
) -> pa.Table | None:
    """Return the exact top terms without shuffling rare ones, or None if the counts are too uniform to verify them.

    Most bigrams and trigrams are rare, and a full count shuffles several times the corpus size. Instead, each batch
    reports only how far its frequent terms exceed its threshold. A term's count is at most its total excess plus the
    sum of all thresholds, which gives an upper bound for every term outside the candidate set. The candidates are
    counted exactly, and their top terms are the global top terms if they all exceed that bound.
    """
    max_candidates = CANDIDATE_FACTOR * size
    # The null-term sentinel rows aggregate to the sum of all batch thresholds, which sorts first.
    excess = coalesce(col("count") - col("cut_off"), col("cut_off"))
    summary = (
        summarise_batches(
            documents,
            words,
            longest,
            lambda counts: count_at_rank(counts, max_candidates),
        )
        .groupBy("term")
        .agg(F.sum(excess).alias("excess"))
        .orderBy(col("term").isNotNull(), desc("excess"), "term")
        .limit(1 + max_candidates)
        .toArrow()
        .to_pydict()
    )
    if len(summary["term"]) <= size:
        return None
    threshold_sum, *excesses = summary["excess"]
    candidates = summary["term"][1:]
    exact_counts = _count_terms_exactly(documents, words, pa.array(candidates), longest)
    top_terms = exact_counts.sort_by(
        [("total_count", "descending"), ("term", "ascending")]
    ).slice(0, size)
    upper_bound = threshold_sum + (
        excesses[-1] if len(candidates) == max_candidates else 0
    )
    return (
        top_terms
        if threshold_sum == 0 or top_terms["total_count"][-1].as_py() > upper_bound
        else None
    )


def _count_terms_exactly(
    documents: DataFrame, words: Column | str, terms: pa.Array, longest: int
) -> pa.Table:
    """Return total and document counts for ``terms`` only. Each task emits one row per term, whatever its input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts, doc_counts = np.zeros((2, len(terms)), np.int64)
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            counts = count_vocabulary_terms(chunk.column(0), terms, longest)
            total_counts += np.bincount(counts.slots, counts.values, len(terms)).astype(
                np.int64
            )
            doc_counts += np.bincount(counts.slots, minlength=len(terms))
        yield pa.record_batch(
            {"term": terms, "total": total_counts, "holders": doc_counts}
        )

    partial_counts = map_batches(
        documents.select(words),
        count_partition,
        "term string, total bigint, holders bigint",
    )
    aggregations = F.sum("total").alias("total_count"), F.sum("holders").alias(
        "doc_count"
    )
    return partial_counts.groupBy("term").agg(*aggregations).toArrow()
