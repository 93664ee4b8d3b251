"""Training set preparation and the base interfaces for fitting, scoring and persisting classifiers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from textwarden.cluster import apply_arrow_udf, materialise, split_batch
from textwarden.functions.verdicts import has_valid_label
from textwarden.operators.ordering import random_key
from textwarden.operators.scaling import Scaler
from textwarden.operators.sparse import SparseRows

# Every training step has a fixed per-task overhead, so small training sets use few shards, with at least
# MIN_SHARD_ROWS each where possible. Beyond SMALL_SHARDS, shards are added only once the others reach MAX_SHARD_ROWS.
FEWEST_SHARDS, SMALL_SHARDS = 4, 8
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 2000, 25_000

# Size limits checked before a saved model is collected to the driver.
MAX_SLOTS, MAX_PARAMETERS = 1_000_000, 32_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``features``, shuffled into shards and materialised for reuse across learners.

    A row's shard and position depend only on its key and the row count. A seeded learner therefore produces the same
    model regardless of cluster size or input order, and every shard is an unbiased sample.
    """

    rows: DataFrame
    key: Sequence[str]
    size: int
    shards: int
    scaler: Scaler

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_columns: Sequence[str],
        num_features: int,
        standardise: bool = False,
    ) -> Self:
        """Build a training set from the rows labelled 0 or 1. With ``standardise``, fit a feature scaler on them."""
        labelled_df = df.filter(has_valid_label())
        num_rows = labelled_df.count()
        return cls.from_stored(
            write_shards(labelled_df, key_columns, num_features, num_rows),
            key_columns,
            num_rows,
            num_features,
            standardise,
        )

    @classmethod
    def from_stored(
        cls,
        sharded_df: DataFrame,
        key_columns: Sequence[str],
        num_rows: int,
        num_features: int,
        standardise: bool,
    ) -> Self:
        """Build a training set from ``num_rows`` rows that ``write_shards`` has sharded for that row count."""
        scaler = (
            Scaler.fit(sharded_df) if standardise else Scaler.identity(num_features)
        )
        return cls(
            sharded_df, key_columns, num_rows, _compute_num_shards(num_rows), scaler
        )

    @property
    def width(self) -> int:
        """The number of features per vector."""
        return self.scaler.width


def write_shards(
    df: DataFrame,
    key_columns: Sequence[str],
    num_features: int,
    num_training_rows: int,
    *extra_columns: Column,
) -> DataFrame:
    """Materialise the keys, ``label``, ``features`` and ``extra_columns`` in shuffled shards.

    The number of shards is derived from ``num_training_rows``.
    """
    if not num_training_rows:
        raise ValueError("there is no row labelled 0 or 1 to train on")
    # With class and feature counts in the metadata, Spark ML runs no jobs to infer them and accepts a missing class.
    annotated_df = df.select(
        *(name for name in key_columns if name != "label"),
        col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": num_features}}
        ),
        random_key(key_columns, "training").alias("draw"),
        *extra_columns,
    )
    return materialise(
        annotated_df.repartition(
            _compute_num_shards(num_training_rows), "draw"
        ).sortWithinPartitions("draw")
    )


def _compute_num_shards(num_rows: int) -> int:
    return max(
        FEWEST_SHARDS,
        min(num_rows // MIN_SHARD_ROWS, SMALL_SHARDS),
        math.ceil(num_rows / MAX_SHARD_ROWS),
    )


class Classifier(ABC):
    """A fitted model that takes unscaled ``features`` and applies the scaling used in training."""

    @property
    @abstractmethod
    def width(self) -> int:
        """The number of input features."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of class 1."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, without its scaler, to a path that does not exist yet."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        """Load a model written by ``save``."""


class ArrayClassifier(Classifier):
    """A model backed by a few bounded-size arrays that are serialised in the task closure."""

    @abstractmethod
    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""

    def score(self, df: DataFrame) -> DataFrame:
        def predict_probability(vectors: pa.Array) -> pa.Array:
            batches = split_batch(pa.record_batch({"features": vectors}))
            log_odds = [
                self.log_odds(SparseRows.from_vectors(batch["features"], self.width))
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate(log_odds)))

        return df.withColumn(
            "probability", apply_arrow_udf(predict_probability, "double", "features")
        )


class Learner(Protocol):
    """An estimator that holds the hyperparameters for one model type."""

    def fit(self, training_set: TrainingSet) -> Classifier:
        """Train a model on the cluster."""


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
