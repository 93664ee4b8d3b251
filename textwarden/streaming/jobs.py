"""Streaming jobs that score incoming messages.

Each job loads its model once, processes all available input and returns its output table. Rerunning with the same
``output_dir`` processes only new files; with ``follow``, the job keeps polling for them. The phishing jobs use the
currently served model unless ``model_dir`` points to an exported one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when, xxhash64
from pyspark.sql.types import StructType

from textwarden.cluster import collect_bounded, new_scratch_path
from textwarden.detectors.news import NewsDetector, NewsFeaturiser
from textwarden.detectors.phishing import PhishingDetector
from textwarden.functions.cleaning import clean_post
from textwarden.functions.verdicts import email_verdict, has_valid_label, news_verdict
from textwarden.operators.embeddings import TextEncoder
from textwarden.operators.evaluation import (
    CONFUSION_OUTCOMES,
    confusion_matrix,
    count_outcomes,
)
from textwarden.plans.loading import CORPUS_SCHEMAS, parse_corpus_records
from textwarden.plans.news_corpus import read_articles
from textwarden.plans.news_models import fit_logistic_detector
from textwarden.plans.posts import FORM_DECIMALS, accept, form_answers
from textwarden.registry import job
from textwarden.sources import csv
from textwarden.sources.corpus_files import read_raw_records
from textwarden.sources.store import is_published
from textwarden.sources.tables import FILES_PER_BATCH, stream_table
from textwarden.streaming.sinks import (
    AppendTable,
    KeyedTable,
    RunningCounts,
    run_stream,
    utc_day,
)

_VERDICT_SCHEMA = "prediction int, verdict string, confidence double, phishing_prob double, legit_prob double"
_POST_VERDICT_SCHEMA = f"post_id bigint, posted_at timestamp, {_VERDICT_SCHEMA}"
_FORM_RESPONSE_SCHEMA = f"{_POST_VERDICT_SCHEMA}, url_count int, urgency_flag boolean, exclamation_count int, uppercase_ratio double"
_RECORD_VERDICT_SCHEMA = f"file_id bigint, id bigint, {_VERDICT_SCHEMA}, status string"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_NEWS_VERDICT_SCHEMA = "item_id bigint, received_at timestamp, verdict string, confidence double, prob_real double, prob_fake double"


@job
def email_serve_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append a response for each accepted form post, without deduplication: a post delivered twice gets two."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    verdicts_table = AppendTable(spark, f"{output_dir}/verdicts", _FORM_RESPONSE_SCHEMA)

    def process_batch(posts_df: DataFrame, batch_id: int) -> None:
        verdicts_table.append(form_answers(detector, accept(posts_df)), batch_id)

    run_stream(
        stream_table(spark, data_dir, "form_posts"), process_batch, output_dir, follow
    )
    return verdicts_table.read()


@job
def email_files_score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
    watch_dir: str | None = None,
) -> DataFrame:
    """Classify each record of the email CSV files in ``watch_dir``, or in the ``csv_files`` table if it is not set.

    Each batch writes its verdicts (``status=accepted``) and quarantined records (``status=rejected``) together.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    results_table = AppendTable(
        spark, f"{output_dir}/verdicts", _RECORD_VERDICT_SCHEMA, partition_by=["status"]
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        records_df = (
            _parse_watched_files(files_df, watch_dir)
            if watch_dir
            else parse_corpus_records(files_df, "email")
        )
        scored_df = detector.score(csv.with_status(records_df))
        verdict = when(col("status") == csv.ACCEPTED, struct(*email_verdict()))
        audit_cols = ("file_id", "file_name", "record_no", "record", "reason", "status")
        results_table.append(
            scored_df.withColumn("outcome", verdict).select(
                "id", "outcome.*", *audit_cols
            ),
            batch_id,
        )

    if watch_dir:
        reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        stream_df = (
            reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
            .load(watch_dir)
            .select("path")
        )
    else:
        stream_df = stream_table(spark, data_dir, "csv_files").filter(
            col("corpus") == "email"
        )
    run_stream(stream_df, process_batch, output_dir, follow)
    return results_table.read().filter(col("status") == csv.ACCEPTED).drop("status")


@job
def news_score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Classify each incoming news item with the saved model in ``model_dir``.

    Without ``model_dir``, the first run fits a logistic model and saves it in ``output_dir`` for all later runs.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    featuriser = NewsFeaturiser.read(spark, data_dir, encoder)
    if model_dir is None:
        model_dir = f"{output_dir}/model"
        if not is_published(spark, model_dir):
            fit_logistic_detector(read_articles(spark, data_dir), featuriser).export(
                spark, model_dir
            )
    detector = NewsDetector.load(spark, model_dir, featuriser)
    verdicts_table = AppendTable(spark, f"{output_dir}/verdicts", _NEWS_VERDICT_SCHEMA)

    def process_batch(news_df: DataFrame, batch_id: int) -> None:
        verdicts_table.append(
            detector.score(news_df).select("item_id", "received_at", *news_verdict()),
            batch_id,
        )

    run_stream(
        stream_table(spark, data_dir, "news_inbox"), process_batch, output_dir, follow
    )
    return verdicts_table.read()


@job
def email_verdict_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a table with exactly one verdict per post, regardless of duplicate or late deliveries."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    verdicts_table = _post_verdicts_table(spark, output_dir)

    def process_batch(posts_df: DataFrame, batch_id: int) -> None:
        verdicts_table.upsert(
            accept(posts_df), partial(_classify_posts, detector), batch_id
        )

    run_stream(
        stream_table(spark, data_dir, "form_posts"), process_batch, output_dir, follow
    )
    return verdicts_table.read()


@job
def verdict_daily_counts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain post counts by UTC day and verdict. Each post counts once, on its event date, even if it arrives late.

    Each batch counts only the verdicts it inserted, so duplicate deliveries and batch replays do not change the totals.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    verdicts_table = _post_verdicts_table(spark, output_dir)
    counts = RunningCounts(
        spark, f"{output_dir}/daily_counts", "day date, verdict string, n_posts bigint"
    )

    def process_batch(posts_df: DataFrame, batch_id: int) -> None:
        batch_writes = verdicts_table.upsert(
            accept(posts_df), partial(_classify_posts, detector), batch_id
        )
        grouped_verdicts = verdicts_table.read(batch_writes).groupBy(
            utc_day("posted_at").alias("day"), "verdict"
        )
        counts.add(grouped_verdicts.agg(count("*").alias("n_posts")), batch_id)

    run_stream(
        stream_table(spark, data_dir, "form_posts"), process_batch, output_dir, follow
    )
    return counts.read()


@job
def served_confusion_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the model's confusion matrix from a stream of labelled emails."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    detector = PhishingDetector.load(spark, data_dir, model_dir)
    zero_counts = [(*outcome, 0) for outcome in CONFUSION_OUTCOMES.values()]
    counts = RunningCounts(
        spark,
        f"{output_dir}/confusion_matrix",
        "label int, prediction int, n bigint",
        zero_counts,
    )

    def process_batch(emails_df: DataFrame, batch_id: int) -> None:
        counts.add(
            confusion_matrix(count_outcomes(detector.score(emails_df))), batch_id
        )

    stream_df = (
        stream_table(spark, data_dir, "email_corpus")
        .filter(has_valid_label())
        .select("subject", "body", "label")
    )
    run_stream(stream_df, process_batch, output_dir, follow)
    return counts.read()


def _parse_watched_files(paths_df: DataFrame, watch_dir: str) -> DataFrame:
    """Read and parse the email CSV files listed in ``paths_df``. Large files are read in splits."""
    paths = collect_bounded(paths_df, FILES_PER_BATCH, "a batch of files")[
        "path"
    ].to_pylist()
    raw_df = read_raw_records(paths_df.sparkSession, watch_dir, paths)
    parsed_df = csv.parse_records(
        raw_df, StructType.fromDDL(CORPUS_SCHEMAS[("email",)])
    )
    return parsed_df.withColumn("file_id", xxhash64("file_name"))


def _post_verdicts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/verdicts",
        _POST_VERDICT_SCHEMA,
        key="post_id",
        time="posted_at",
    )


def _classify_posts(detector: PhishingDetector, posts: DataFrame) -> DataFrame:
    return detector.score(posts, clean_post).select(
        "post_id", "posted_at", *email_verdict(FORM_DECIMALS)
    )
