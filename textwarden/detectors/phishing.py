"""Phishing detector. Its features are structural signals, TF-IDF weights and a mean word embedding, in that order."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, substring

from textwarden.cluster import collect_bounded, run_concurrently, create_local_df
from textwarden.functions.cleaning import Cleaner, clean_email
from textwarden.functions.signals import SIGNAL_NAMES, model_signals
from textwarden.models.artifacts import ExportedModel, export_model
from textwarden.models.base import MAX_SLOTS, Classifier
from textwarden.models.network import Network
from textwarden.operators.embeddings import TextEncoder, WordVectors
from textwarden.operators.features import assemble_features, numeric_block
from textwarden.operators.scaling import Scaler
from textwarden.operators.vocabulary import Vocabulary
from textwarden.sources.tables import read_stop_words, read_table

WORD_VECTOR_WIDTH = 96

# By default only this many leading characters of the cleaned body are embedded, because the served model was trained
# that way. Signals and TF-IDF weights always use the whole body.
BODY_PREFIX_CHARS = 1000

# Sentinel prefix length: embed the whole body.
WHOLE_BODY = 0

TERM_PREFIX = "tfidf_"
EMBEDDING_PREFIX = "embed_dim_"

SERVED_MODEL_NAME = "Neural Network (MLP)"


def read_word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    """Read the pretrained word vectors from ``data_dir``."""
    return WordVectors(read_table(spark, data_dir, "word_vectors"), WORD_VECTOR_WIDTH)


def signals_array() -> Column:
    """Return the signals of ``subject`` and ``body`` as a single ``array<double>`` column."""
    return array(*model_signals("subject", "body"))


def with_model_inputs(
    messages: DataFrame, stop_words: Collection[str], cleaner: Cleaner = clean_email
) -> DataFrame:
    """Add the featuriser's input columns, ``signals`` and ``cleaned_text``, derived from ``subject`` and ``body``."""
    return messages.withColumns(
        {"signals": signals_array(), "cleaned_text": cleaner("body", stop_words)}
    )


def count_features_by_kind(features: DataFrame, model_name: str) -> DataFrame:
    """Return a single-row manifest with the model name and the number of features of each kind."""
    is_term = col("feature").startswith(TERM_PREFIX)
    is_embedding = col("feature").startswith(EMBEDDING_PREFIX)
    conditions = {
        "total_features": lit(True),
        "metadata_features": ~is_term & ~is_embedding,
        "tfidf_features": is_term,
        "embedding_dims": is_embedding,
    }
    counts = (
        count_if(condition).cast("int").alias(name)
        for name, condition in conditions.items()
    )
    return features.agg(lit(model_name).alias("best_model"), *counts)


@dataclass(frozen=True)
class FeatureLayout:
    """Maps each slot (index) of the feature vector to its feature."""

    vocabulary: Vocabulary
    embedding_width: int = WORD_VECTOR_WIDTH

    @classmethod
    def from_table(cls, features: DataFrame) -> tuple[Self, Scaler]:
        """Load the layout and scaler from a model's feature table. Raise ``ValueError`` on an unexpected layout."""
        table = (
            collect_bounded(features, MAX_SLOTS, "the model's list of features")
            .sort_by("slot")
            .to_pandas()
        )
        terms = table[table["feature"].str.startswith(TERM_PREFIX)]
        layout = cls(
            Vocabulary(
                terms["feature"].str.removeprefix(TERM_PREFIX).tolist(),
                terms["idf"].to_numpy(),
                1,
            )
        )
        if list(zip(table["slot"], table["feature"])) != list(enumerate(layout.names)):
            raise ValueError(
                f"the model's widths disagree: its {len(table)} slots are not {len(SIGNAL_NAMES)} signals, "
                f"{len(terms)} terms and {layout.embedding_width} embedding dimensions, in that order"
            )
        return layout, Scaler(table["centre"].to_numpy(), table["spread"].to_numpy())

    def to_table(self, spark: SparkSession, scaler: Scaler) -> DataFrame:
        """Return one row per slot with its feature name, IDF (1 for non-term features) and scaling parameters."""
        self.check_width(scaler.width)
        idf = (
            [1.0] * len(SIGNAL_NAMES)
            + self.vocabulary.idf.tolist()
            + [1.0] * self.embedding_width
        )
        rows = zip(range(self.width), self.names, idf, scaler.centre, scaler.spread)
        return create_local_df(
            spark,
            rows,
            "slot int, feature string, idf double, centre double, spread double",
        )

    @property
    def first_term_slot(self) -> int:
        """The index of the first TF-IDF feature."""
        return len(SIGNAL_NAMES)

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        return self.first_term_slot + len(self.vocabulary) + self.embedding_width

    @property
    def types(self) -> dict[str, str]:
        """A mapping from feature name to feature type, in slot order."""
        return {
            **dict.fromkeys(SIGNAL_NAMES, "Metadata"),
            **{f"{TERM_PREFIX}{term}": "TF-IDF" for term in self.vocabulary.terms},
            **{
                f"{EMBEDDING_PREFIX}{dimension}": "Word Embedding"
                for dimension in range(self.embedding_width)
            },
        }

    @property
    def names(self) -> list[str]:
        """The feature names, in slot order."""
        return list(self.types)

    def check_width(self, width: int) -> None:
        """Raise ``ValueError`` unless the number of feature names equals ``width``."""
        if len(self.names) != width:
            raise ValueError(
                f"the model's widths disagree: {len(self.names)} feature names for {width} slots"
            )

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot, with columns ``slot``, ``feature`` and ``feature_type``."""
        rows = (
            (slot, *name_and_type)
            for slot, name_and_type in enumerate(self.types.items())
        )
        return create_local_df(
            spark, rows, "slot int, feature string, feature_type string"
        )


@dataclass(frozen=True)
class EmailFeaturiser:
    """Converts a subject and a body into a sparse, unscaled feature vector."""

    stop_words: Collection[str]
    word_vectors: TextEncoder
    layout: FeatureLayout
    opening_characters: int = BODY_PREFIX_CHARS

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the feature catalog, after validating the layout against the size of an assembled vector."""
        empty_message = create_local_df(
            spark, [("", "")], "subject string, body string"
        )
        self.layout.check_width(self.transform(empty_message).first().features.size)
        return self.layout.catalog(spark)

    def transform(
        self, messages: DataFrame, cleaner: Cleaner = clean_email
    ) -> DataFrame:
        """Add ``features`` to rows with ``subject`` and ``body``."""
        inputs = with_model_inputs(messages, self.stop_words, cleaner)
        return self.vectorise(inputs).select(*messages.columns, "features")

    def vectorise(self, inputs: DataFrame, text: str = "cleaned_text") -> DataFrame:
        """Add ``features`` to rows that already have ``signals`` and a cleaned text column."""
        text_to_embed = (
            text
            if self.opening_characters == WHOLE_BODY
            else substring(text, 1, self.opening_characters)
        )
        prepared, embedding = self.word_vectors.block(inputs, text_to_embed)
        features = assemble_features(
            numeric_block("signals", len(SIGNAL_NAMES)),
            self.layout.vocabulary.tfidf(text),
            embedding,
        )
        return prepared.select(*inputs.columns, features.alias("features"))


@dataclass(frozen=True)
class PhishingDetector:
    """A named classifier, bundled with the featuriser and scaler it was trained with."""

    name: str
    featuriser: EmailFeaturiser
    scaler: Scaler
    classifier: Classifier

    def __post_init__(self) -> None:
        self.featuriser.layout.check_width(self.scaler.width)
        self.featuriser.layout.check_width(self.classifier.width)

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> Self:
        """Load the export in ``model_dir``, or by default the served model (``served_features``, ``served_units``).

        Stop words and word vectors are read from ``data_dir``. No corpus is read. A model with a missing artifact or
        mismatched dimensions fails at load time, before any scoring.
        """

        def load_artifacts() -> (
            tuple[str, FeatureLayout, int | None, Scaler, Classifier]
        ):
            if model_dir is None:
                layout, scaler = FeatureLayout.from_table(
                    read_table(spark, data_dir, "served_features")
                )
                network = Network.from_units(
                    read_table(spark, data_dir, "served_units"), scaler
                )
                return SERVED_MODEL_NAME, layout, None, scaler, network
            exported = ExportedModel.open(spark, model_dir, ["features"])
            layout, scaler = FeatureLayout.from_table(exported.table("features"))
            manifest = exported.manifest
            return (
                manifest.best_model,
                layout,
                manifest.opening_characters,
                scaler,
                exported.classifier(scaler),
            )

        loaders = [
            load_artifacts,
            lambda: read_stop_words(spark, data_dir),
            lambda: read_word_vectors(spark, data_dir),
        ]
        (name, layout, prefix_chars, scaler, classifier), stop_words, word_vectors = (
            run_concurrently(spark, loaders)
        )
        prefix_chars = BODY_PREFIX_CHARS if prefix_chars is None else prefix_chars
        return cls(
            name,
            EmailFeaturiser(stop_words, word_vectors, layout, prefix_chars),
            scaler,
            classifier,
        )

    def export(self, spark: SparkSession, folder: str) -> None:
        """Export the classifier, vocabulary, IDF, scaler and manifest to ``folder``, replacing any previous export."""
        features = self.featuriser.layout.to_table(spark, self.scaler)
        prefix_chars = lit(self.featuriser.opening_characters)
        manifest = count_features_by_kind(features, self.name).withColumn(
            "opening_characters", prefix_chars
        )
        export_model(folder, self.classifier, manifest, {"features": features})

    def score(self, messages: DataFrame, cleaner: Cleaner = clean_email) -> DataFrame:
        """Add ``probability``, the predicted probability that the message is phishing."""
        return self.classifier.score(self.featuriser.transform(messages, cleaner)).drop(
            "features"
        )
