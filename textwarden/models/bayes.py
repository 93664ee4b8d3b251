"""Gaussian naive Bayes, fitted from per-class moments computed in a single pass over sparse vectors."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from textwarden.cluster import collect_bounded, create_local_df
from textwarden.models.base import MAX_SLOTS, ArrayClassifier, TrainingSet
from textwarden.operators.scaling import Moments, Scaler, compute_class_moments
from textwarden.operators.sparse import SparseRows

# Fraction of the largest feature variance that is added to every variance to keep it non-zero.
VARIANCE_SMOOTHING = 1e-9

_SCHEMA = "label int, slot int, prior double, mean double, variance double"


@dataclass(frozen=True)
class ClassDensity:
    """A class prior and the class-conditional Gaussian of each scaled feature."""

    prior: float
    mean: np.ndarray
    variance: np.ndarray

    def log_density(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the log density of each value at its feature index, up to a constant shared by all classes."""
        return -0.5 * (
            np.log(self.variance)[indices]
            + (values - self.mean[indices]) ** 2 / self.variance[indices]
        )


@dataclass(frozen=True)
class GaussianBayes(ArrayClassifier):
    """A Gaussian naive Bayes model with one density per class seen in training."""

    classes: Mapping[int, ClassDensity]
    scaler: Scaler

    @classmethod
    def from_moments(cls, class_moments: Mapping[int, Moments], scaler: Scaler) -> Self:
        """Build a model over scaled features from the per-class moments of the unscaled features."""
        pooled_moments = Moments.pooled(class_moments.values())
        squared_scale = scaler.spread**2
        smoothing = VARIANCE_SMOOTHING * (
            (pooled_moments.variance / squared_scale).max() or 1
        )
        classes = {
            label: ClassDensity(
                moments.count / pooled_moments.count,
                (moments.mean - scaler.centre) / scaler.spread,
                moments.variance / squared_scale + smoothing,
            )
            for label, moments in class_moments.items()
        }
        return cls(classes, scaler)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row per label and feature."""
        rows = (
            (label, feature_index, density.prior, mean, variance)
            for label, density in self.classes.items()
            for feature_index, (mean, variance) in enumerate(
                zip(density.mean, density.variance)
            )
        )
        return create_local_df(spark, rows, _SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        table = collect_bounded(
            spark.read.schema(_SCHEMA).parquet(path),
            2 * MAX_SLOTS,
            "the naive Bayes model",
        )
        classes = {
            int(label): ClassDensity(
                group["prior"].iloc[0],
                group["mean"].to_numpy(),
                group["variance"].to_numpy(),
            )
            for label, group in table.sort_by("slot").to_pandas().groupby("label")
        }
        return cls(classes, scaler)

    @property
    def width(self) -> int:
        return min(len(density.mean) for density in self.classes.values())

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        if len(self.classes) == 1:
            return np.full(len(rows), np.inf if 1 in self.classes else -np.inf)
        # Score an all-zero vector as the baseline, then correct for the few entries stored in each sparse row.
        baseline = self._evidence(np.arange(self.width), np.zeros(self.width))
        corrections = rows.row_sums(
            self._evidence(rows.slots, rows.values) - baseline[rows.slots]
        )
        return (
            np.log(self.classes[1].prior / self.classes[0].prior)
            + baseline.sum()
            + corrections
        )

    def _evidence(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.scaler.centre[indices]) / self.scaler.spread[indices]
        return self.classes[1].log_density(indices, scaled) - self.classes[
            0
        ].log_density(indices, scaled)


@dataclass(frozen=True)
class BayesLearner:
    """Estimates priors from class frequencies, and the per-class mean and population variance of each feature."""

    def fit(self, training_set: TrainingSet) -> GaussianBayes:
        return GaussianBayes.from_moments(
            compute_class_moments(training_set.rows), training_set.scaler
        )
