"""Test the string kernel against an n-gram set reference and the fitted model against held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_random_text,
    write_tables,
)
from textwarden.cluster import create_local_df
from textwarden.llm import jobs
from textwarden.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    extract_hashed_ngrams,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζηθ"}
LABELLED_ROWS = [
    (seed, generate_random_text(seed, 12, ALPHABETS[lang]), lang)
    for seed, lang in enumerate(list(ALPHABETS) * 8)
]


def create_labelled_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, text string, lang string")


def kernel(left_texts, right_texts) -> np.ndarray:
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + size]
            for size in range(1, 5)
            for start in range(len(text) + 3 - size)
        }

    return np.array(
        [
            [
                len(a & b) / (len(a) * len(b)) ** 0.5
                for b in map(extract_ngrams, right_texts)
            ]
            for a in map(extract_ngrams, left_texts)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_labelled_df(
            spark,
            [*LABELLED_ROWS, (90, None, "xx"), (91, "123", "xx"), (92, "abc", None)],
        )
    )


def test_model_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(model):
    _, texts, langs = zip(*LABELLED_ROWS)
    targets = np.array(langs)[:, None] == np.array(list(ALPHABETS))
    test_texts = [
        generate_random_text(100 + n_words, n_words, alphabet)
        for alphabet in ALPHABETS.values()
        for n_words in (2, 10, 30)
    ]
    expected_scores = kernel(test_texts, texts) @ np.linalg.solve(
        kernel(texts, texts) + 0.1 * np.eye(len(texts)), targets
    )
    predicted, scores = zip(*model.predict(pa.array(test_texts)))
    assert list(predicted) == [
        list(ALPHABETS)[lang_index] for lang_index in expected_scores.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        scores, expected_scores.max(axis=1).clip(0, 1), atol=0.005
    )


def test_extracts_all_ngrams_from_very_long_text():
    long_ngrams, short_ngrams = (
        extract_hashed_ngrams(
            pa.array(["a" * run_length + "xyz" + "b" * run_length + "end"])
        )
        for run_length in (2**20 - 2, 4)
    )
    assert long_ngrams.equals(short_ngrams)


def test_labels_edge_case_texts_as_known_language_or_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 345 !!!", "ΑΒΓΔ ΕΖΗΘ"]
    result = identify_languages(
        documents(spark, texts).withColumn("score", lit("x")), model
    ).cache()
    for text, lang, score in zip(
        texts,
        collect_column_by_doc_id(result, "lang_pred"),
        collect_column_by_doc_id(result, "score"),
        strict=True,
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in ALPHABETS and 0 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert lang == "el"


def test_filter_drops_unidentified_documents_and_preserves_other_rows(spark, model):
    texts = [
        generate_random_text(50, 20, ALPHABETS["aa"]),
        None,
        "1 2 3",
        generate_random_text(51, 20, "абвгдежз"),
    ]
    docs = documents(spark, texts).withColumns(
        {name: lit(name) for name in ("score", "lang_pred", "row")}
    )
    assert (
        drop_unidentified(docs.union(docs), model).collect()
        == docs.where("doc_id = 0").collect() * 2
    )


def test_learns_all_languages_from_small_sample_with_duplicates_and_null_ids(spark):
    rows = [
        *LABELLED_ROWS,
        *LABELLED_ROWS,
        *((None, text, lang) for _, text, lang in LABELLED_ROWS),
    ]
    small_model = fit_language_model(
        create_labelled_df(spark, rows), rows_per_language=4, landmarks=6
    )
    test_texts = [
        generate_random_text(60, 30, alphabet) for alphabet in ALPHABETS.values()
    ]
    assert [lang for lang, _ in small_model.predict(pa.array(test_texts))] == list(
        ALPHABETS
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert collect_column_by_doc_id(
        identify_languages(documents(spark, ["abc"]), empty_model), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    ground_truth = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pandas()
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in ground_truth.doc_id]
    )
    masked_df = spark.createDataFrame(
        ground_truth.assign(lang=ground_truth.lang.mask(held_out, "hidden"))
    )
    result = jobs.document_languages(
        spark, write_tables(tmp_path, documents=masked_df)
    ).cache()
    predicted = np.array(collect_column_by_doc_id(result, "lang_pred"))
    assert collect_column_by_doc_id(result, "held_out") == held_out.tolist()
    assert "hidden" not in predicted
    assert (predicted == ground_truth.lang)[held_out].mean() > 0.97
