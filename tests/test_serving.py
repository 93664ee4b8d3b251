"""Tests for loading, validating and explaining a saved phishing model."""

import math
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import assert_same_rows, derive_data_dir, run_sql, read_arrow_table
from textwarden.cluster import create_local_df
from textwarden.detectors import phishing
from textwarden.detectors.phishing import PhishingDetector
from textwarden.operators.embeddings import WordVectors
from textwarden.plans import serving
from textwarden.plans.email_corpus_sql import MESSAGES, sparse_feature_entries
from textwarden.plans.posts_sql import SERVED_VOCABULARY
from textwarden.sources.store import current_version_path, new_version, read_published
from textwarden.streaming.jobs import email_serve_stream

# Each case filters rows out of one of the served model's tables.
CORRUPTION_CASES = {
    "a lost term": ("served_features", pc.field("slot") != 50),
    "a lost embedding dimension": (
        "served_features",
        pc.field("feature") != "embed_dim_95",
    ),
    "a lost hidden unit": (
        "served_units",
        (pc.field("layer") != 2) | (pc.field("unit") != 0),
    ),
}


@pytest.mark.parametrize(
    ("table", "kept"), CORRUPTION_CASES.values(), ids=CORRUPTION_CASES
)
def test_dimension_mismatch_is_reported_and_blocks_scoring(
    spark, tiny_dir, tmp_path, table, kept
):
    corrupt_dir = derive_data_dir(
        tmp_path / "data",
        tiny_dir,
        **{table: read_arrow_table(tiny_dir, table).filter(kept)},
    )
    assert not serving.served_model_manifest(spark, corrupt_dir).first().widths_agree
    with pytest.raises(ValueError, match="widths disagree"):
        serving.email_serve_batch(spark, corrupt_dir, f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()


def test_served_model_is_saved_with_manifest(spark, tiny_dir, tmp_path):
    manifest_df = serving.served_model_manifest(spark, tiny_dir, str(tmp_path))
    assert_same_rows(read_published(spark, f"{tmp_path}/model/manifest"), manifest_df)
    reloaded_metrics_df = serving.served_metrics(spark, tiny_dir, f"{tmp_path}/model")
    assert_same_rows(reloaded_metrics_df, serving.served_metrics(spark, tiny_dir))


def test_catalog_rejects_embedding_dimension_mismatch(spark, tiny_dir):
    mismatched_vectors = WordVectors(
        create_local_df(
            spark, [("word", [1.0])], "token string, embedding array<float>"
        ),
        1,
    )
    with pytest.raises(ValueError, match="3102 feature names for 3007 slots"):
        replace(
            PhishingDetector.load(spark, tiny_dir).featuriser,
            word_vectors=mismatched_vectors,
        ).catalog(spark)


def test_export_preserves_scores_and_requires_all_artifacts(spark, tiny_dir, tmp_path):
    model_dir = str(tmp_path)
    PhishingDetector.load(spark, tiny_dir).export(spark, model_dir)
    reloaded_scores_df = serving.email_score_corpus(
        spark, tiny_dir, model_dir=model_dir
    )
    assert_same_rows(
        reloaded_scores_df, serving.email_score_corpus(spark, tiny_dir), tolerance=0
    )

    complete_version = Path(current_version_path(spark, model_dir))
    with new_version(spark, model_dir) as path:
        Path(path).mkdir()
        Path(path, "manifest").symlink_to(complete_version / "manifest")
    with pytest.raises(FileNotFoundError, match="lacks: classifier, features"):
        PhishingDetector.load(spark, tiny_dir, model_dir)


@pytest.mark.parametrize("job", [serving.cleaner_mismatch, email_serve_stream])
def test_verdicts_match_when_word_vectors_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, job
):
    with_broadcast_df = job(spark, awkward_dir)
    monkeypatch.setattr(phishing, "WordVectors", partial(WordVectors, max_bytes=0))
    assert_same_rows(job(spark, awkward_dir), with_broadcast_df, tolerance=0)


def test_score_samples_compares_with_expected_verdicts(spark, tiny_dir):
    # Both messages are synthetic.
    samples = [
        (
            1,
            "PHISHING",
            "URGENT: invoice overdue",
            "Confirm the password at https://pay.invalid to claim a prize!",
        ),
        (
            2,
            "LEGITIMATE",
            "Meeting notes",
            "Thanks for the review. The agenda, draft and slides are attached.",
        ),
    ]
    samples_df = create_local_df(
        spark, samples, "sample_id int, expected string, subject string, body string"
    )
    scored_df = serving.score_samples(
        PhishingDetector.load(spark, tiny_dir), samples_df, "sample_id"
    )
    assert sorted(
        scored_df.select("sample_id", "agrees", "url_count", "urgency_flag").collect()
    ) == [
        (1, True, 1, True),
        (2, True, 0, False),
    ]


def test_expected_verdict_agreement_rate_equals_accuracy(spark, tiny_dir):
    verdicts = serving.email_expected_verdicts(spark, tiny_dir).toPandas()
    metrics_df = serving.served_metrics(spark, tiny_dir)
    assert (len(verdicts), verdicts["agrees"].mean()) == pytest.approx(
        metrics_df.select("n", "accuracy").first()
    )


def test_permutation_importance_approximates_all_pairs_accuracy_drop(spark, tiny_dir):
    labels = (
        read_arrow_table(tiny_dir, "email_corpus")
        .to_pandas()
        .set_index("email_id")
        .query("label in (0, 1)")["label"]
    )
    features = (
        read_arrow_table(tiny_dir, "served_features")
        .to_pandas()
        .set_index("slot")
        .sort_index()
    )
    entries = run_sql(
        tiny_dir, sparse_feature_entries(MESSAGES, SERVED_VOCABULARY)
    ).to_pandas()
    unscaled = entries.pivot(index="id", columns="slot", values="value")
    unscaled = unscaled.reindex(labels.index, columns=features.index).fillna(0)
    inputs = ((unscaled - features["centre"]) / features["spread"]).to_numpy()
    num_emails = len(labels)
    units = (
        read_arrow_table(tiny_dir, "served_units")
        .to_pandas()
        .sort_values("unit")
        .groupby("layer")
    )
    hidden1, hidden2, output = (
        (np.stack(layer["weights"]).T, layer["bias"].to_numpy()) for _, layer in units
    )

    def predict(z):
        return (
            np.maximum(np.maximum(z, 0) @ hidden2[0] + hidden2[1], 0) @ output[0]
            + output[1]
        )[..., 0] > 0

    importances = (
        serving.served_permutation_importance(spark, tiny_dir)
        .toPandas()
        .set_index("slot")
        .sort_index()
    )
    assert list(importances["feature"]) == list(features["feature"])
    assert (importances["importance"][unscaled.nunique() == 1] == 0).all()
    preactivations = inputs @ hidden1[0] + hidden1[1]
    for slot in importances["importance"].abs().nlargest(50).index.union(range(6)):
        permuted_preds = predict(
            preactivations
            + (inputs[:, None, slot] - inputs[:, slot])[..., None] * hidden1[0][slot]
        )
        accuracy_drop = (predict(preactivations) == labels).mean() - (
            permuted_preds == labels.to_numpy()
        ).mean()
        tolerance = (
            2
            * math.sqrt((permuted_preds != predict(preactivations)).mean() / num_emails)
            + 1 / num_emails
        )
        assert importances["importance"][slot] == pytest.approx(
            accuracy_drop, abs=tolerance
        )

    top_df = (
        serving.served_top_features(spark, tiny_dir)
        .where("ranking = 'signed'")
        .drop("ranking", "rank")
    )
    assert_same_rows(
        top_df,
        pa.Table.from_pandas(importances.nlargest(20, "importance").reset_index()),
    )
