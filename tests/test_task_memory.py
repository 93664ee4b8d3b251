"""Tests that a task's working set stays bounded regardless of input row count or text size."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, lit

from textwarden.cluster import SLICE_BYTES, SLICE_ROWS, split_batch
from textwarden.models.network import Layer, Network
from textwarden.operators import terms, vocabulary
from textwarden.operators.features import FeatureBlock, assemble_features, dense_values
from textwarden.operators.scaling import Scaler
from textwarden.operators.sparse import SparseRows


def test_split_batch_preserves_rows_and_order_within_size_limits():
    texts = ["a"] * 30 + ["b" * 500, None] + ["c" * 40] * 9
    chunks = list(
        split_batch(pa.record_batch({"text": texts}), max_rows=8, max_bytes=100)
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(
        chunk.num_rows == 1 or (chunk.num_rows <= 8 and chunk.nbytes <= 100)
        for chunk in chunks
    )


@pytest.mark.parametrize("longest", [1, 2, 3, 4])
@pytest.mark.parametrize(
    "texts",
    [
        [None, ""],
        ["aa"],
        ["aa  bb", "cc"],
        ["", *(f"é{n % 7} w{n // 500} é{n % 3} aa aa" for n in range(3000)), None],
    ],
    ids=["no word", "one word", "short texts", "several slices"],
)
def test_summary_contains_exactly_the_terms_above_threshold(texts, longest):
    docs = [(text or "").split() for text in texts]
    ngram_sizes = range(1, longest + 1)
    counts = Counter(
        " ".join(doc[i : i + n])
        for doc in docs
        for n in ngram_sizes
        for i in range(len(doc) - n + 1)
    )
    for threshold in (0, 100):
        summary, _ = terms._summarise_term_counts(
            pa.record_batch({"words": texts}), longest, lambda _: threshold
        )
        expected = sorted(
            (term, count) for term, count in counts.items() if count > threshold
        )
        assert sorted(zip(*summary.to_pydict().values())) == expected


def test_fit_vocabulary_bounds_peak_memory_on_full_batch(spark, monkeypatch):
    ranks = np.random.default_rng(1).zipf(1.2, (10_000, 100)) % 50_000
    batch = pa.record_batch(
        {"words": [" ".join(f"word{rank}" for rank in row) for row in ranks.tolist()]}
    )
    peak_bytes = []

    def map_batches_locally(df, func, schema):
        tracemalloc.start()
        results = list(func(iter([batch])))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return spark.createDataFrame(pa.Table.from_batches(results), schema)

    concat_sizes = []
    concat = terms.pc.binary_join_element_wise
    monkeypatch.setattr(
        terms.pc,
        "binary_join_element_wise",
        lambda *args: concat_sizes.append(len(args[0])) or concat(*args),
    )
    for module in (terms, vocabulary):
        monkeypatch.setattr(module, "map_batches", map_batches_locally)
    assert (
        len(
            vocabulary.fit_vocabulary(
                spark.createDataFrame(pa.table(batch)), "words", 50, 3
            )
        )
        == 50
    )
    assert len(peak_bytes) == 2 and max(peak_bytes) < 80 * ranks.size
    assert max(concat_sizes) < ranks.size / 10


def test_features_are_encoded_in_bounded_slices(spark):
    def encode(texts):
        return SparseRows.from_dense(
            np.array([[len(text), texts.nbytes] for text in texts.to_pylist()])
        )

    df = spark.range(0, 3000, 1, 1).withColumn(
        "features",
        assemble_features(FeatureBlock(expr("repeat('a', id)"), encode, True)),
    )
    rows = df.select("id", dense_values()[0], dense_values()[1]).collect()
    assert len(rows) == 3000
    assert all(
        length == row_id and slice_bytes <= SLICE_BYTES
        for row_id, length, slice_bytes in rows
    )


def test_vectors_are_scored_in_bounded_slices(spark):
    class SliceCheckingNetwork(Network):
        def log_odds(self, rows):
            return super().log_odds(rows) * (len(rows) <= SLICE_ROWS)

    network = SliceCheckingNetwork(
        [Layer(np.ones((1, 1)), np.zeros(1))], Scaler.identity(1)
    )
    df = spark.range(0, 3000, 1, 1).withColumn(
        "features", array_to_vector(array(col("id") / 1000))
    )
    expected = 1 / (1 + np.exp(-np.arange(3000) / 1000))
    np.testing.assert_allclose(
        network.score(df).select("probability").toArrow()["probability"], expected
    )


def test_ngram_counting_scales_partitions_with_text_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(terms, "COUNTING_BYTES", 100)
    counts_df = terms.term_counts(spark.range(0, 220, 1, 1), lit("aa bb"), 3)
    counts_df.explain()
    assert "RoundRobinPartitioning(11)" in capsys.readouterr().out
    assert sorted(counts_df.collect()) == [
        ("aa", 220, 220),
        ("aa bb", 220, 220),
        ("bb", 220, 220),
    ]
