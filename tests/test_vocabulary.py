"""Tests for term counts, vocabularies and TF-IDF weights against a pure Python reference."""

from collections import Counter

import numpy as np
import pytest

from textwarden.cluster import create_local_df
from textwarden.operators import vocabulary
from textwarden.operators.features import assemble_features
from textwarden.operators.terms import estimate_frequent_terms, term_counts
from textwarden.operators.vocabulary import fit_vocabulary
from textwarden.plans.grid_corpus import grid_ngram_counts, grid_vocabulary_approx


def documents(spark, texts, partitions=4):
    return create_local_df(spark, enumerate(texts), "id int, words string").repartition(
        partitions, "id"
    )


def extract_ngrams(text, max_n=3):
    words = text.split()
    return [
        " ".join(words[start : start + n])
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    ]


def exact_term_counts(texts):
    return Counter(term for text in texts for term in extract_ngrams(text))


def generate_skewed_texts():
    rng = np.random.default_rng(1)
    return [
        " ".join(f"w{rank}" for rank in rng.zipf(1.3, rng.integers(60)))
        for _ in range(800)
    ]


def assert_exact_top_terms(vocab, texts, vocab_size):
    totals = exact_term_counts(texts)
    doc_counts = Counter(term for text in texts for term in set(extract_ngrams(text)))
    top_terms = sorted(
        sorted(totals, key=lambda term: (-totals[term], term))[:vocab_size]
    )
    expected = [(term, totals[term], doc_counts[term]) for term in top_terms]
    assert list(zip(vocab.terms, vocab.total_counts, vocab.doc_counts)) == expected


def test_ngrams_overlap_but_do_not_cross_document_boundaries(spark):
    counts_df = term_counts(
        documents(spark, ["aa aa aa", "", "aa bb"], partitions=1), "words", 3
    )
    expected = [
        ("aa", 4, 2),
        ("aa aa", 2, 1),
        ("aa aa aa", 1, 1),
        ("aa bb", 1, 1),
        ("bb", 1, 1),
    ]
    assert sorted(counts_df.collect()) == expected


def test_tfidf_weights_on_small_corpus(spark):
    vocab = fit_vocabulary(
        documents(spark, ["aa bb aa", "aa cc", "bb cc dd"]), "words", 10
    )
    np.testing.assert_allclose(
        vocab.idf, [1.287682, 1.287682, 1.287682, 1.693147], atol=1e-6
    )
    df = (
        documents(spark, ["aa bb aa", "bb cc dd zz", "zz", ""])
        .orderBy("id")
        .select(assemble_features(vocab.tfidf("words")))
    )
    expected = [
        [0.894427, 0.447214, 0, 0],
        [0, 0.517856, 0.517856, 0.680919],
        [0] * 4,
        [0] * 4,
    ]
    np.testing.assert_allclose(
        [row[0].toArray() for row in df.collect()], expected, atol=1e-6
    )


def test_skewed_corpus_yields_exact_top_terms_without_full_count(spark, monkeypatch):
    monkeypatch.delattr(vocabulary, "term_counts")
    texts = generate_skewed_texts()
    assert_exact_top_terms(
        fit_vocabulary(documents(spark, texts), "words", 40, longest=3), texts, 40
    )


def test_uniform_corpus_falls_back_to_full_count(spark):
    rng = np.random.default_rng(2)
    texts = [
        " ".join(f"w{rank}" for rank in rng.integers(2000, size=30)) for _ in range(400)
    ]
    assert_exact_top_terms(
        fit_vocabulary(documents(spark, texts), "words", 40, longest=3), texts, 40
    )


@pytest.mark.parametrize("texts", [[], ["", ""]])
def test_empty_corpus_yields_empty_vocabulary(spark, texts):
    vocab = fit_vocabulary(documents(spark, texts), "words", 10, longest=3)
    assert vocab.to_table(spark).count() == 0
    assert (
        documents(spark, ["aa"])
        .select(assemble_features(vocab.tfidf("words")))
        .first()[0]
        .size
        == 0
    )


def assert_within_error(estimates, totals, vocab_size, max_error):
    assert len(estimates) == vocab_size
    assert all(
        0 <= totals[term] - estimate <= max_error
        for term, estimate in estimates.items()
    )
    max_omitted_count = max(
        count for term, count in totals.items() if term not in estimates
    )
    assert max_omitted_count <= min(totals[term] for term in estimates) + max_error


def test_estimates_undercount_within_error_bound(spark):
    texts, error = generate_skewed_texts(), 0.002
    totals = exact_term_counts(texts)
    estimates = dict(
        estimate_frequent_terms(
            documents(spark, texts, partitions=8), "words", 3, 100, error
        ).collect()
    )
    assert_within_error(estimates, totals, 100, error * totals.total())
    assert any(estimate < totals[term] for term, estimate in estimates.items())


def test_approximate_grid_vocabulary_is_within_error_bound(spark, data_dir):
    totals = Counter(
        dict(grid_ngram_counts(spark, data_dir).select("term", "total_count").collect())
    )
    assert_within_error(
        dict(grid_vocabulary_approx(spark, data_dir).collect()),
        totals,
        5000,
        totals.total() / 500_000,
    )
