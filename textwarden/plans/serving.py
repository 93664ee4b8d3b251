"""Batch scoring and evaluation jobs for a saved phishing model.

Jobs load the served model from ``data_dir`` unless ``model_dir`` points to a model exported by a training job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textwarden.cluster import new_scratch_path, create_local_df, materialise, spread
from textwarden.detectors.phishing import (
    SERVED_MODEL_NAME,
    PhishingDetector,
    count_features_by_kind,
    signals_array,
)
from textwarden.functions.cleaning import cleaners_may_differ, clean_email, clean_post
from textwarden.functions.signals import display_signals
from textwarden.functions.verdicts import (
    EMAIL_CLASSES,
    email_verdict,
    has_valid_label,
    prediction,
)
from textwarden.models.artifacts import ExportedModel, export_network_units
from textwarden.models.importance import permutation_importance, top_features
from textwarden.operators import evaluation
from textwarden.plans.email_corpus import EMAIL_KEY, sample_for_explanation
from textwarden.plans.posts import form_answers, once_per_post, read_accepted
from textwarden.registry import job
from textwarden.sources.store import publish_table
from textwarden.sources.tables import read_table, read_table_repartitioned


def score_samples(
    detector: PhishingDetector, samples_df: DataFrame, key_column: str
) -> DataFrame:
    """Score the samples and return their expected and predicted verdicts, along with their signals.

    ``samples_df`` must contain ``key_column``, ``expected``, ``subject`` and ``body``. Pass a few hand-written rows to
    smoke-test a model before a large run.
    """
    scored_df = detector.score(samples_df).select(
        key_column, "expected", *email_verdict(), *display_signals("subject", "body")
    )
    return scored_df.withColumn("agrees", col("verdict") == col("expected"))


@job
def email_serve_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the non-blank form posts and publish one row per post with its verdict, percentages and signals."""
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    responses_df = once_per_post(
        form_answers(detector, read_accepted(spark, data_dir)).drop("posted_at")
    )
    return publish_table(
        responses_df,
        f"{output_dir or new_scratch_path(spark, 'serving')}/post_verdicts",
    )


@job
def email_score_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify every email in the corpus, using the training cleaner, and publish the verdicts."""
    scored_df = PhishingDetector.load(spark, data_dir, model_dir).score(
        read_table_repartitioned(spark, data_dir, "email_corpus")
    )
    verdicts_df = scored_df.select("email_id", *email_verdict())
    return publish_table(
        verdicts_df,
        f"{output_dir or new_scratch_path(spark, 'serving')}/email_verdicts",
    )


@job
def email_expected_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each labelled email's expected verdict, predicted verdict and signals for error analysis."""
    emails_df = read_table_repartitioned(spark, data_dir, "email_corpus").filter(
        has_valid_label()
    )
    samples_df = emails_df.withColumn("expected", EMAIL_CLASSES.verdict(col("label")))
    return score_samples(
        PhishingDetector.load(spark, data_dir, model_dir), samples_df, "email_id"
    )


@job
def cleaner_mismatch(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find emails whose cleaned text shows training/serving skew, and score both versions of the text."""
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    candidates_df = read_table_repartitioned(spark, data_dir, "email_corpus").filter(
        cleaners_may_differ("body")
    )
    cleaned_df = candidates_df.select(
        "email_id",
        signals_array().alias("signals"),
        clean_email("body", detector.featuriser.stop_words).alias("training_text"),
        clean_post("body", detector.featuriser.stop_words).alias("serving_text"),
    )
    # Materialise before filtering, or predicate pushdown would evaluate the cleaning expressions twice.
    mismatched_df = materialise(cleaned_df).filter(
        col("training_text") != col("serving_text")
    )
    for stage in ("training", "serving"):
        scored_df = detector.classifier.score(
            detector.featuriser.vectorise(mismatched_df, f"{stage}_text")
        )
        mismatched_df = scored_df.select(
            *mismatched_df.columns, prediction().alias(f"{stage}_prediction")
        )
    return mismatched_df.drop("signals")


@job
def served_model_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish a ``manifest`` with the model's name, its feature counts by kind and whether its dimensions match.

    The manifest is written to the model directory and supersedes any earlier one. If ``model_dir`` is omitted, the
    served model is first exported from its tables to ``model`` under ``output_dir``.
    """
    if model_dir is None:
        model_dir = f"{output_dir or new_scratch_path(spark, 'serving')}/model"
        features_df, units_df = (
            read_table(spark, data_dir, name)
            for name in ("served_features", "served_units")
        )
        export_network_units(
            model_dir,
            units_df,
            count_features_by_kind(features_df, SERVED_MODEL_NAME),
            {"features": features_df},
        )
    exported_model = ExportedModel.open(spark, model_dir, ["features"])
    features_df = exported_model.table("features")
    counts_df = count_features_by_kind(features_df, exported_model.manifest.best_model)
    counts_row = counts_df.first()
    scaled_count = features_df.dropna(subset=["centre", "spread"]).count()
    widths_agree = (
        scaled_count == counts_row.total_features
        and exported_model.classifier_takes(counts_row.total_features)
    )
    manifest_df = create_local_df(spark, [counts_row], counts_df.schema).withColumn(
        "widths_agree", lit(widths_agree)
    )
    return publish_table(manifest_df, f"{model_dir}/manifest")


@job
def served_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 on all labelled emails, with phishing as the positive class."""
    outcomes_df = _count_detector_outcomes(spark, data_dir, model_dir)
    return evaluation.with_metrics(
        outcomes_df.select(evaluation.total().alias("n"), "*")
    )


@job
def served_confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the labelled emails by true and predicted class."""
    return evaluation.confusion_matrix(
        _count_detector_outcomes(spark, data_dir, model_dir)
    )


@job
def served_classification_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report per-class precision, recall and F1, with overall accuracy and the macro and weighted averages."""
    return evaluation.classification_report(
        _count_detector_outcomes(spark, data_dir, model_dir), EMAIL_CLASSES
    )


@job
def served_permutation_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the drop in accuracy when each feature is permuted, using the same sample as ``email_sample``."""
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    emails_df = spread(
        sample_for_explanation(read_table(spark, data_dir, "email_corpus"))
    )
    features_df = detector.featuriser.transform(emails_df)
    catalog = detector.featuriser.layout.catalog(spark)
    return permutation_importance(detector.classifier, features_df, EMAIL_KEY, catalog)


@job
def served_top_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the model's top 20 features by signed and by absolute permutation importance."""
    return top_features(served_permutation_importance(spark, data_dir, model_dir))


def _count_detector_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    emails_df = read_table_repartitioned(spark, data_dir, "email_corpus").filter(
        has_valid_label()
    )
    return evaluation.count_outcomes(
        PhishingDetector.load(spark, data_dir, model_dir).score(emails_df)
    )
