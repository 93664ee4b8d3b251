"""Per-feature summary statistics and standard scaling for the ``features`` column."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from textwarden.cluster import map_batches
from textwarden.functions.verdicts import has_valid_label
from textwarden.operators.sparse import SparseRows

DENSE_CHUNK_ROWS = 256

# Salt each class into up to this many groups so that a single task does not merge all of its partial summaries.
NUM_SALTS = 256


@dataclass(frozen=True)
class Moments:
    """Row count and per-feature mean, population variance, minimum and maximum."""

    count: int
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls,
        count: int,
        mean: np.ndarray,
        variance: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Self:
        """Create moments, removing floating-point error from the mean and variance of constant features."""
        is_constant = low == high
        return cls(
            count,
            np.where(is_constant, low, mean),
            np.where(is_constant, 0, variance),
            low,
            high,
        )

    @classmethod
    def pooled(cls, partials: Collection[Self]) -> Self:
        """Merge partial moments into the moments of the combined rows."""
        count = sum(part.count for part in partials)
        mean = sum(part.count * part.mean for part in partials) / count
        variance = (
            sum(
                part.count * (part.variance + (part.mean - mean) ** 2)
                for part in partials
            )
            / count
        )
        low = np.min([part.low for part in partials], axis=0)
        high = np.max([part.high for part in partials], axis=0)
        return cls.of(count, mean, variance, low, high)


def compute_class_moments(df: DataFrame) -> dict[int, Moments]:
    """Compute the moments of each class present in a single pass, with each task emitting one summary per class."""
    salted_df = df.filter(has_valid_label()).withColumn(
        "salt", spark_partition_id() % NUM_SALTS
    )
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        col("features")
    )
    partials = defaultdict(list)
    for label, _, (count, *vectors) in sorted(
        salted_df.groupBy("label", "salt").agg(summary).collect()
    ):
        mean, sample_variance, low, high = (vector.toArray() for vector in vectors)
        partials[label].append(
            Moments.of(count, mean, sample_variance * (count - 1) / count, low, high)
        )
    if not partials:
        raise ValueError("no row is labelled 0 or 1")
    return {label: Moments.pooled(moments) for label, moments in partials.items()}


@dataclass(frozen=True)
class Scaler:
    """Standardises each feature as ``(value - centre) / spread``.

    Centring would make a sparse vector dense and about twenty times larger. Models therefore take unscaled vectors and
    apply the scaling within their own computations; only ``transform`` writes out scaled values.
    """

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def identity(cls, width: int) -> Self:
        """Return a no-op scaler."""
        return cls(np.zeros(width), np.ones(width))

    @classmethod
    def from_moments(cls, moments: Moments) -> Self:
        """Create a scaler from the mean and population standard deviation. Constant features are divided by 1."""
        return cls(
            moments.mean, np.where(moments.variance > 0, np.sqrt(moments.variance), 1)
        )

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit a scaler on the labelled rows."""
        return cls.from_moments(Moments.pooled(compute_class_moments(df).values()))

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.centre)

    def scale(self, rows: SparseRows, dtype: type = float) -> np.ndarray:
        """Scale a small batch of rows and return a dense matrix."""
        matrix = rows.to_dense(dtype)
        matrix -= self.centre.astype(dtype)
        matrix /= self.spread.astype(dtype)
        return matrix

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Return the ``key`` column and the scaled ``features`` as a dense ``array<double>``."""

        def scale_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, DENSE_CHUNK_ROWS):
                    chunk = batch.slice(start, DENSE_CHUNK_ROWS)
                    scaled = self.scale(
                        SparseRows.from_vectors(chunk["features"], self.width)
                    )
                    yield pa.record_batch(
                        {
                            key: chunk[key],
                            "features": SparseRows.from_dense(scaled).value_lists(),
                        }
                    )

        schema = (
            f"{key} {df.schema[key].dataType.simpleString()}, features array<double>"
        )
        return map_batches(df.select(key, "features"), scale_batches, schema)
