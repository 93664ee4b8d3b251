"""Jobs that build the phishing feature matrix and its scaler parameters from labelled emails."""

from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from textwarden.cluster import (
    run_concurrently,
    new_scratch_path,
    create_local_df,
    materialise,
    spread,
)
from textwarden.detectors.phishing import (
    BODY_PREFIX_CHARS,
    WORD_VECTOR_WIDTH,
    EmailFeaturiser,
    FeatureLayout,
    read_word_vectors,
    with_model_inputs,
)
from textwarden.functions.cleaning import clean_email
from textwarden.functions.signals import model_signals
from textwarden.functions.verdicts import has_valid_label
from textwarden.operators.embeddings import WordVectors
from textwarden.operators.features import (
    assemble_features,
    dense_values,
    sparse_columns,
)
from textwarden.operators.sampling import sample, train_test_split_column
from textwarden.operators.scaling import Scaler
from textwarden.operators.vocabulary import FittedVocabulary, fit_vocabulary
from textwarden.registry import job
from textwarden.sources.store import publish_table
from textwarden.sources.tables import (
    SCHEMAS,
    read_stop_words,
    read_table,
    read_table_repartitioned,
)

EMAIL_KEY = ("email_id",)

VOCABULARY_SIZE = 3000
TEST_FRACTION = Fraction(1, 5)

# Sample size for model explanations; each sampled email is scored about 1,000 times.
EXPLANATION_ROWS = 2000


def email_split_column(emails: DataFrame) -> Column:
    """Return the ``side`` column for an 80/20 train/test split of the labelled emails, stratified by label."""
    return train_test_split_column(
        emails.filter(has_valid_label()), EMAIL_KEY, TEST_FRACTION, stratify_by="label"
    )


def sample_for_explanation(emails: DataFrame) -> DataFrame:
    """Sample the labelled emails used for model explanations."""
    return sample(emails.filter(has_valid_label()), EMAIL_KEY, EXPLANATION_ROWS)


@dataclass(frozen=True)
class EmailCorpus:
    """The raw emails, their materialised signals and cleaned text, and a featuriser fitted on the full corpus."""

    raw: DataFrame
    inputs: DataFrame
    featuriser: EmailFeaturiser

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        opening_characters: int = BODY_PREFIX_CHARS,
    ) -> Self:
        """Read the corpus from ``data_dir``, clean it and fit its vocabulary."""
        raw = read_table(spark, data_dir, "email_corpus")
        stop_words = read_stop_words(spark, data_dir)
        tasks = [
            lambda: _clean_and_fit_vocabulary(raw, stop_words),
            lambda: read_word_vectors(spark, data_dir),
        ]
        (inputs, vocabulary), word_vectors = run_concurrently(spark, tasks)
        featuriser = EmailFeaturiser(
            stop_words, word_vectors, FeatureLayout(vocabulary), opening_characters
        )
        return cls(raw, inputs, featuriser)

    @property
    def layout(self) -> FeatureLayout:
        """The mapping from vector indices to features."""
        return self.featuriser.layout

    def features(self) -> DataFrame:
        """Return ``email_id``, ``label`` and the unscaled ``features`` for every email."""
        return self.featuriser.vectorise(self.inputs).select(
            "email_id", "label", "features"
        )


@job
def email_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used by the phishing jobs, replacing null strings with ``''``."""
    emails = read_table(spark, data_dir, "email_corpus")
    return emails.select("email_id", "receiver", "subject", "body", "label").fillna("")


@job
def email_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six structural signals of each email from its raw subject and body."""
    return read_table_repartitioned(spark, data_dir, "email_corpus").select(
        "email_id", *model_signals("subject", "body")
    )


@job
def email_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the labelled emails to the test set, stratified by label."""
    emails = read_table(spark, data_dir, "email_corpus")
    return emails.filter(has_valid_label()).select(
        "email_id", "label", email_split_column(emails)
    )


@job
def email_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 2,000 labelled emails for explaining the served model."""
    return sample_for_explanation(read_table(spark, data_dir, "email_corpus")).select(
        "email_id", "label"
    )


@job
def email_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each body to lower-case tokens without stop words, as used for model training."""
    cleaned_text = clean_email("body", read_stop_words(spark, data_dir))
    return read_table_repartitioned(spark, data_dir, "email_corpus").select(
        "email_id", cleaned_text.alias("cleaned_text")
    )


@job
def email_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the 3,000 most frequent words across all bodies and write them with their IDF for later scoring."""
    vocabulary = _fit_vocabulary(email_clean_text(spark, data_dir)).to_table(spark)
    return publish_table(
        vocabulary.coalesce(1),
        f"{output_dir or new_scratch_path(spark, 'email')}/vocabulary",
    )


@job
def email_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each body, with one row per vocabulary term it contains."""
    cleaned_emails = materialise(email_clean_text(spark, data_dir))
    vocabulary = _fit_vocabulary(cleaned_emails)
    weights = cleaned_emails.withColumn(
        "features", assemble_features(vocabulary.tfidf("cleaned_text"))
    )
    return vocabulary.long_form(weights, "email_id").withColumnRenamed(
        "value", "weight"
    )


@job
def email_word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the word vectors of each cleaned body's prefix to produce the embedding used as model input."""
    return _mean_word_vectors(
        spark, data_dir, substring("cleaned_text", 1, BODY_PREFIX_CHARS)
    )


@job
def email_body_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the word vectors of each full cleaned body, for use cases that need more than the prefix."""
    return _mean_word_vectors(spark, data_dir, col("cleaned_text"))


@job
def email_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opening_characters: int = BODY_PREFIX_CHARS,
) -> DataFrame:
    """Write each email's signals, TF-IDF weights and mean word vector as one sparse, unscaled row."""
    features = EmailCorpus.read(spark, data_dir, opening_characters).features()
    matrix = features.select("email_id", "label", *sparse_columns())
    return publish_table(
        matrix, f"{output_dir or new_scratch_path(spark, 'email')}/features"
    )


@job
def email_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature name and type for every index of the feature matrix."""
    layout = FeatureLayout(_fit_vocabulary(email_clean_text(spark, data_dir)))
    # The feature dimension does not depend on the contents of the word vector table, so skip reading it.
    empty_vectors = WordVectors(
        create_local_df(spark, [], SCHEMAS["word_vectors"]), WORD_VECTOR_WIDTH
    )
    return EmailFeaturiser(
        read_stop_words(spark, data_dir), empty_vectors, layout
    ).catalog(spark)


@job
def email_scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each feature's mean and standard deviation on the labelled emails, and write them with its IDF for scoring."""
    corpus = EmailCorpus.read(spark, data_dir)
    scaler_params = corpus.layout.to_table(spark, Scaler.fit(corpus.features()))
    return publish_table(
        scaler_params.coalesce(1),
        f"{output_dir or new_scratch_path(spark, 'email')}/scaling",
    ).drop("idf")


def _fit_vocabulary(cleaned_emails: DataFrame) -> FittedVocabulary:
    return fit_vocabulary(cleaned_emails, "cleaned_text", VOCABULARY_SIZE)


def _clean_and_fit_vocabulary(
    emails: DataFrame, stop_words: Collection[str]
) -> tuple[DataFrame, FittedVocabulary]:
    inputs = with_model_inputs(spread(emails), stop_words).select(
        "email_id", "label", "signals", "cleaned_text"
    )
    inputs = materialise(inputs)
    return inputs, _fit_vocabulary(inputs)


def _mean_word_vectors(spark: SparkSession, data_dir: str, text: Column) -> DataFrame:
    vectors = read_word_vectors(spark, data_dir).encode(
        email_clean_text(spark, data_dir), text
    )
    return vectors.select("email_id", dense_values().alias("embedding"))
