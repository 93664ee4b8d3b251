"""Jobs that combine the fake and real news sources into one labelled, cleaned and embedded corpus."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from textwarden.cluster import new_scratch_path, spread
from textwarden.detectors.news import SENTENCE_WIDTH, NewsFeaturiser
from textwarden.functions.cleaning import clean_news
from textwarden.functions.text import (
    concat_title_and_text,
    null_to_empty,
    strip_dateline,
)
from textwarden.operators.embeddings import TextEncoder
from textwarden.operators.encoders import AttentionEncoder
from textwarden.operators.features import dense_values
from textwarden.operators.ordering import shuffle
from textwarden.operators.sampling import train_test_split_column
from textwarden.registry import job
from textwarden.sources.store import publish_table
from textwarden.sources.tables import read_stop_words, read_table

SOURCE_LABELS = {"fake_articles": 1, "real_articles": 0}

# Article IDs are only unique within a source, so the label is part of the key.
ARTICLE_KEY = ("article_id", "label")

TEST_FRACTION = Fraction(1, 5)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the raw articles from both sources, labelled by source."""
    source_dfs = (
        read_table(spark, data_dir, name).withColumn("label", lit(label))
        for name, label in SOURCE_LABELS.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def article_text() -> Column:
    """Concatenate the title and text, then strip the dateline.

    A title containing only letters and spaces matches as part of the dateline and is stripped with it.
    """
    return strip_dateline(concat_title_and_text("title", "text"))


def embed_articles(articles_df: DataFrame, featuriser: NewsFeaturiser) -> DataFrame:
    """Return the ``label``, ``article_id`` and sentence embedding (``features``) of each raw article."""
    return featuriser.transform(spread(articles_df), article_text()).select(
        "label", "article_id", "features"
    )


def article_split_column(articles_df: DataFrame) -> Column:
    """Build the ``side`` column for an 80/20 train/test split, stratified by label."""
    return train_test_split_column(
        articles_df, ARTICLE_KEY, TEST_FRACTION, stratify_by="label"
    )


@job
def news_label_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sources into one corpus, filling null titles and texts and concatenating them."""
    articles_df = read_articles(spark, data_dir).fillna("", ["title", "text"])
    full_text = concat_title_and_text("title", "text").alias("full_text")
    return articles_df.select(
        "label", "article_id", "title", "text", "subject", "published", full_text
    )


@job
def news_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the articles from 0 in a reproducible random order that mixes the two sources."""
    return shuffle(
        read_articles(spark, data_dir).select("label", "article_id"), ARTICLE_KEY
    )


@job
def news_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's assignment in the stratified 80/20 train/test split used by the news models."""
    articles_df = read_articles(spark, data_dir)
    return articles_df.select("label", "article_id", article_split_column(articles_df))


@job
def news_strip_datelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the leading agency dateline from the full text and the body text to prevent label leakage."""
    body_text = strip_dateline(null_to_empty("text")).alias("body_text")
    return read_articles(spark, data_dir).select(
        "label", "article_id", article_text().alias("full_text"), body_text
    )


@job
def news_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each article to the lower-case content words used as encoder input."""
    cleaned_text = clean_news(article_text(), read_stop_words(spark, data_dir))
    return spread(read_articles(spark, data_dir)).select(
        "label", "article_id", cleaned_text.alias("cleaned_text")
    )


@job
def news_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Compute and publish an L2-normalised embedding of each article for downstream classifiers."""
    features_df = embed_articles(
        read_articles(spark, data_dir), NewsFeaturiser.read(spark, data_dir, encoder)
    )
    embeddings_df = features_df.select(
        "label", "article_id", dense_values().alias("embedding")
    )
    return publish_table(
        embeddings_df, f"{output_dir or new_scratch_path(spark, 'news')}/embeddings"
    )


@job
def news_embeddings_pretrained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Embed each article with a user-supplied pretrained sentence model, encoding its passages in batches.

    If ``encoder`` is omitted, it is loaded from the ``encoder_vectors`` and ``encoder_units`` tables in ``data_dir``.
    """
    if encoder is None:
        vectors_df, units_df = (
            read_table(spark, data_dir, name)
            for name in ("encoder_vectors", "encoder_units")
        )
        encoder = AttentionEncoder(vectors_df, units_df, SENTENCE_WIDTH)
    return news_embeddings(spark, data_dir, output_dir, encoder)
