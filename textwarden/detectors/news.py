"""Fake-news detection pipeline: text cleaning, embedding and classification."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from textwarden.cluster import run_concurrently, create_local_df
from textwarden.functions.cleaning import clean_news
from textwarden.models.artifacts import ExportedModel, export_model
from textwarden.models.base import Classifier
from textwarden.operators.embeddings import TextEncoder, WordVectors
from textwarden.operators.scaling import Scaler
from textwarden.sources.tables import read_stop_words, read_table

SENTENCE_WIDTH = 384


def read_encoder(spark: SparkSession, data_dir: str) -> WordVectors:
    """Load the default sentence encoder, which mean-pools a text's ``encoder_vectors`` and L2-normalises the result."""
    return WordVectors(
        read_table(spark, data_dir, "encoder_vectors"), SENTENCE_WIDTH, unit_length=True
    )


@dataclass(frozen=True)
class NewsFeaturiser:
    """Converts raw news text to a sentence embedding."""

    stop_words: Collection[str]
    encoder: TextEncoder

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, encoder: TextEncoder | None = None
    ) -> Self:
        """Load the stop words from ``data_dir``, along with the default encoder unless ``encoder`` is given."""
        loaders = [
            lambda: read_stop_words(spark, data_dir),
            lambda: encoder or read_encoder(spark, data_dir),
        ]
        return cls(*run_concurrently(spark, loaders))

    @property
    def width(self) -> int:
        """The dimension of the feature vector."""
        return self.encoder.width

    def transform(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Add a ``features`` column with the embedding of the cleaned text."""
        return self.encoder.encode(df, clean_news(text_col, self.stop_words))


@dataclass(frozen=True)
class NewsDetector:
    """A named sentence-embedding classifier and the featuriser it was trained with."""

    name: str
    featuriser: NewsFeaturiser
    classifier: Classifier

    def score(self, df: DataFrame, text_col: Column | str = "text") -> DataFrame:
        """Add a ``probability`` column with the predicted probability that the text is fake."""
        return self.classifier.score(self.featuriser.transform(df, text_col)).drop(
            "features"
        )

    def export(self, spark: SparkSession, model_dir: str) -> None:
        """Publish the classifier to ``model_dir``. The stop words and encoder are not fitted, so are not exported."""
        manifest_rows = [
            (self.name, self.featuriser.width, self.featuriser.encoder.name)
        ]
        manifest_df = create_local_df(
            spark,
            manifest_rows,
            "best_model string, total_features int, encoder string",
        )
        export_model(model_dir, self.classifier, manifest_df)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, featuriser: NewsFeaturiser
    ) -> Self:
        """Load the current export from ``model_dir``, failing on an encoder or feature dimension mismatch."""
        exported = ExportedModel.open(spark, model_dir)
        if exported.manifest.encoder != featuriser.encoder.name:
            raise ValueError(
                f"the model needs the encoder {exported.manifest.encoder!r}"
            )
        return cls(
            exported.manifest.best_model,
            featuriser,
            exported.classifier(Scaler.identity(featuriser.width)),
        )
