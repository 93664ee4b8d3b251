"""A fully connected ReLU network with a single output, the log-odds of class 1."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from textwarden.cluster import collect_bounded, create_local_df
from textwarden.models.base import MAX_PARAMETERS, ArrayClassifier
from textwarden.operators.scaling import Scaler
from textwarden.operators.sparse import SparseRows, deterministic_matmul

UNITS_SCHEMA = "layer int, unit int, bias double, weights array<double>"

MAX_LAYERS = 100


@dataclass(frozen=True)
class Layer:
    """A dense layer. ``weights`` has one row per input and one column per unit."""

    weights: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class NetworkShape:
    """Per-layer statistics of a units table: the unit count and the minimum and maximum weight count per unit."""

    units: list[int]
    fewest_weights: list[int]
    most_weights: list[int]

    @classmethod
    def of(cls, units_df: DataFrame) -> Self:
        """Compute the shape without collecting the weights to the driver."""
        layers_df = units_df.groupBy("layer").agg(
            count("*"), F.min(size("weights")), F.max(size("weights"))
        )
        _, *stats = (
            collect_bounded(layers_df, MAX_LAYERS, "the list of layers")
            .sort_by("layer")
            .columns
        )
        return cls(*(stat.to_pylist() for stat in stats))

    def fits(self, width: int) -> bool:
        """Return whether the first layer has ``width`` inputs and each later layer matches the previous one's size."""
        return self.fewest_weights == self.most_weights == [width, *self.units][:-1]

    @property
    def parameters(self) -> int:
        """An upper bound on the number of weights and biases."""
        return sum(
            num_units * (num_weights + 1)
            for num_units, num_weights in zip(self.units, self.most_weights)
        )


@dataclass(frozen=True)
class Network(ArrayClassifier):
    """A feed-forward network over scaled inputs. With no hidden layers, this is logistic regression."""

    layers: Sequence[Layer]
    scaler: Scaler

    @classmethod
    def from_units(cls, units_df: DataFrame, scaler: Scaler) -> Self:
        """Build a network from one row per unit, validating its shape against the scaler's feature count."""
        shape = NetworkShape.of(units_df)
        if not shape.fits(scaler.width) or shape.units[-1:] != [1]:
            raise ValueError(
                f"the model's widths disagree: {scaler.width} features, {shape}"
            )
        if shape.parameters > MAX_PARAMETERS:
            raise ValueError(f"the network has more than {MAX_PARAMETERS:,} parameters")
        table = (
            units_df.select("layer", "unit", "bias", "weights")
            .toArrow()
            .sort_by("unit")
        )
        layers = []
        for layer_id in sorted(table["layer"].unique().to_pylist()):
            layer_table = table.filter(pc.field("layer") == layer_id)
            weights = (
                pc.list_flatten(layer_table["weights"])
                .to_numpy()
                .reshape(layer_table.num_rows, -1)
            )
            layers.append(Layer(weights.T.copy(), layer_table["bias"].to_numpy()))
        return cls(layers, scaler)

    def to_units(self, spark: SparkSession) -> DataFrame:
        """Return one row per unit, with layers numbered from 1 and units from 0."""
        rows = (
            (layer_id, unit_id, bias, weights)
            for layer_id, layer in enumerate(self.layers, 1)
            for unit_id, (bias, weights) in enumerate(
                zip(layer.biases, layer.weights.T)
            )
        )
        return create_local_df(spark, rows, UNITS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_units(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        return cls.from_units(spark.read.schema(UNITS_SCHEMA).parquet(path), scaler)

    @property
    def width(self) -> int:
        return len(self.layers[0].weights)

    @cached_property
    def input_layer(self) -> Layer:
        """The first layer with feature scaling folded in, so that it accepts sparse, unscaled vectors."""
        weights = self.layers[0].weights / self.scaler.spread[:, None]
        return Layer(weights, self.layers[0].biases - self.scaler.centre @ weights)

    def first_sums(self, features: SparseRows) -> np.ndarray:
        """Compute the first layer's pre-activations for each row."""
        return features.dot(self.input_layer.weights) + self.input_layer.biases

    def log_odds_after(self, pre_activations: np.ndarray) -> np.ndarray:
        """Complete the forward pass from the first layer's pre-activations and return the log-odds."""
        for layer in self.layers[1:]:
            pre_activations = (
                deterministic_matmul(np.maximum(pre_activations, 0), layer.weights)
                + layer.biases
            )
        return pre_activations[:, 0]

    def log_odds(self, features: SparseRows) -> np.ndarray:
        return self.log_odds_after(self.first_sums(features))
