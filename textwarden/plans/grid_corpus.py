"""Jobs that prepare the mixed news corpus and build the four feature sets used in the grid experiment."""

from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, replace

from textwarden.cluster import materialise, spread
from textwarden.detectors.news import read_encoder
from textwarden.functions.cleaning import clean_news
from textwarden.functions.text import concat_title_and_text, extract_term_words
from textwarden.functions.verdicts import has_valid_label
from textwarden.operators.embeddings import TextEncoder
from textwarden.operators.features import (
    assemble_features,
    dense_values,
    sparse_columns,
)
from textwarden.operators.ordering import with_row_number
from textwarden.operators.sampling import train_test_split_column
from textwarden.operators.terms import estimate_frequent_terms, term_counts
from textwarden.operators.vocabulary import FittedVocabulary, fit_vocabulary
from textwarden.registry import job
from textwarden.sources.tables import read_stop_words, read_table

VOCABULARY_SIZE = 5000
MAX_NGRAM_LENGTH = 3

# Maximum error of an approximate count, as a fraction of all term occurrences.
COUNT_ERROR_TOLERANCE = 1 / 500_000

TEST_FRACTION = Fraction(1, 4)


def has_text() -> Column:
    """Return a filter for articles with non-null text. Empty strings pass the filter."""
    return col("text").isNotNull()


def with_clean_text(
    df: DataFrame, raw_text: Column | str, stop_words: Collection[str]
) -> DataFrame:
    """Add ``cleaned_text`` (the encoder input) and ``words`` (the tokens used to build n-grams)."""
    return df.withColumn("cleaned_text", clean_news(raw_text, stop_words)).withColumn(
        "words", extract_term_words("cleaned_text")
    )


def clean_articles(articles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the ID, label, ``cleaned_text`` and ``words`` of each article with non-null text. Datelines are kept."""
    cleaned_articles = with_clean_text(
        spread(articles).filter(has_text()),
        concat_title_and_text("title", "text"),
        stop_words,
    )
    return cleaned_articles.select("article_id", "cleaned_text", "label", "words")


def article_split_column(articles: DataFrame) -> Column:
    """Return the ``side`` column for an unstratified 75/25 train/test split of the labelled articles."""
    return train_test_split_column(
        articles.filter(has_valid_label()), ["article_id"], TEST_FRACTION
    )


@dataclass(frozen=True)
class MixedCorpus:
    """The materialised cleaned articles and a vocabulary fitted on all of them, including unlabelled ones."""

    articles: DataFrame
    vocabulary: FittedVocabulary
    stop_words: Collection[str]

    @classmethod
    def of(cls, articles: DataFrame, stop_words: Collection[str]) -> Self:
        """Clean raw articles and fit the vocabulary."""
        cleaned_articles = materialise(clean_articles(articles, stop_words))
        return cls(
            cleaned_articles,
            fit_vocabulary(
                cleaned_articles, "words", VOCABULARY_SIZE, MAX_NGRAM_LENGTH
            ),
            stop_words,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the corpus from ``data_dir``, clean it and fit its vocabulary."""
        return cls.of(
            read_table(spark, data_dir, "mixed_articles"),
            read_stop_words(spark, data_dir),
        )

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Add term counts as ``features`` to cleaned rows."""
        return df.withColumn(
            "features", assemble_features(self.vocabulary.counts("words"))
        )

    def with_tfidf(self, df: DataFrame) -> DataFrame:
        """Add L2-normalised TF-IDF weights as ``features`` to cleaned rows."""
        return df.withColumn(
            "features", assemble_features(self.vocabulary.tfidf("words"))
        )

    def with_hybrid(self, df: DataFrame, encoder: TextEncoder) -> DataFrame:
        """Add the TF-IDF weights concatenated with the sentence embedding as ``features`` to cleaned rows."""
        prepared_df, embedding = encoder.block(df, "cleaned_text")
        return prepared_df.select(
            *df.columns,
            assemble_features(self.vocabulary.tfidf("words"), embedding).alias(
                "features"
            ),
        )


@job
def grid_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop articles with null text, concatenate title and text, and add a zero-based row number ordered by ID."""
    articles = read_table(spark, data_dir, "mixed_articles").filter(has_text())
    full_text_df = articles.select(
        "article_id", concat_title_and_text("title", "text").alias("full_text"), "label"
    )
    return with_row_number(full_text_df, ["article_id"]).select(
        "article_id", "row_no", "full_text", "label"
    )


@job
def grid_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 25% of the labelled articles to the test set, using the same split for every feature set."""
    articles = read_table(spark, data_dir, "mixed_articles").filter(
        has_text() & has_valid_label()
    )
    # The null check scans the text column, so materialise the result to avoid a rescan on every pass over the IDs.
    labelled_articles = materialise(articles.select("article_id", "label"))
    return labelled_articles.select(
        "article_id", "label", article_split_column(labelled_articles)
    )


@job
def grid_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each article's title and text to lower-case tokens without stop words."""
    return _read_cleaned_articles(spark, data_dir).drop("words")


@job
def grid_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of every unigram, bigram and trigram."""
    counts = term_counts(
        _read_cleaned_articles(spark, data_dir), "words", MAX_NGRAM_LENGTH
    )
    n_words = length("term") - length(replace("term", lit(" "))) + 1
    return counts.select("term", n_words.alias("n_words"), "total_count", "doc_count")


@job
def grid_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent n-grams of one to three words, each with its index and IDF."""
    return MixedCorpus.read(spark, data_dir).vocabulary.to_table(spark)


@job
def grid_vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5,000 most frequent terms in one pass, without materialising data or shuffling rare terms."""
    return estimate_frequent_terms(
        _read_cleaned_articles(spark, data_dir),
        "words",
        MAX_NGRAM_LENGTH,
        VOCABULARY_SIZE,
        COUNT_ERROR_TOLERANCE,
    )


@job
def grid_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts for each article, with one row per vocabulary term it contains."""
    corpus = MixedCorpus.read(spark, data_dir)
    counts = corpus.vocabulary.long_form(
        corpus.with_counts(corpus.articles), "article_id"
    )
    return counts.select(
        "article_id", "idx", "term", col("value").cast("bigint").alias("n")
    )


@job
def grid_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each article, with one row per vocabulary term it contains."""
    corpus = MixedCorpus.read(spark, data_dir)
    weights = corpus.vocabulary.long_form(
        corpus.with_tfidf(corpus.articles), "article_id"
    )
    return weights.withColumnRenamed("value", "weight")


@job
def grid_embeddings(
    spark: SparkSession, data_dir: str, encoder: TextEncoder | None = None
) -> DataFrame:
    """Encode each article as an L2-normalised sentence embedding."""
    vectors = (encoder or read_encoder(spark, data_dir)).encode(
        _read_cleaned_articles(spark, data_dir)
    )
    return vectors.select("article_id", "label", dense_values().alias("embedding"))


@job
def grid_hybrid_features(
    spark: SparkSession, data_dir: str, encoder: TextEncoder | None = None
) -> DataFrame:
    """Concatenate each article's TF-IDF weights and sentence embedding into one sparse vector."""
    corpus = MixedCorpus.read(spark, data_dir)
    hybrid_features = corpus.with_hybrid(
        corpus.articles, encoder or read_encoder(spark, data_dir)
    )
    return hybrid_features.select("article_id", *sparse_columns())


def _read_cleaned_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_articles(
        read_table(spark, data_dir, "mixed_articles"), read_stop_words(spark, data_dir)
    )
