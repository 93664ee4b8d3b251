"""Data-parallel training of a ReLU network; Spark ML's multilayer perceptron only supports sigmoid activations.

Each pass is one Spark job, in which every shard starts from the same weights and runs Adam on its own rows. The
shards' weights are then averaged (McMahan et al. 2017, "Communication-Efficient Learning of Deep Networks from
Decentralized Data"). A few such passes replace hundreds of full-batch gradient steps. Tasks are stateless between
passes, so a failed task can simply be retried.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textwarden.models.base import TrainingSet, sigmoid
from textwarden.models.network import Layer, Network
from textwarden.operators.ordering import SEED
from textwarden.operators.reduction import sum_partitions
from textwarden.operators.scaling import Scaler
from textwarden.operators.sparse import SparseRows

# Small shards run several epochs per pass to reach roughly this many optimiser steps.
MIN_STEPS_PER_PASS = 20


@dataclass(frozen=True)
class NetworkLearner:
    """Selects the number of passes by early stopping, then retrains on all rows for at most ``max_epochs`` epochs.

    The early-stopping run holds out about ``validation_share`` of the rows, regardless of dataset size. It stops once
    ``patience`` consecutive passes have improved the validation loss by less than ``tolerance``. Continuing until the
    training loss converges would overfit.
    """

    hidden: Sequence[int]
    max_epochs: int
    learning_rate: float = 0.003
    batch_rows: int = 200
    l2_penalty: float = 1e-4
    tolerance: float = 1e-3
    patience: int = 2
    validation_share: float = 0.1
    seed: int = SEED

    def fit(self, train: TrainingSet) -> Network:
        layer_sizes = (train.width, *self.hidden, 1)
        steps_per_epoch = math.ceil(train.size / train.shards / self.batch_rows)
        epochs_per_pass = min(
            math.ceil(MIN_STEPS_PER_PASS / steps_per_epoch), self.max_epochs
        )
        trainer = _LocalTraining(self, layer_sizes, train.scaler, epochs_per_pass)
        train_df = train.rows.select("draw", "label", "features")

        params = _initialise_parameters(layer_sizes, self.seed)
        for pass_idx in range(self._best_passes(trainer, train_df, params)):
            params, _ = trainer.run_pass(train_df, params, pass_idx, held_back=0)
        return Network(_unpack_layers(params.astype(float), layer_sizes), train.scaler)

    def _best_passes(
        self, trainer: "_LocalTraining", train_df: DataFrame, params: np.ndarray
    ) -> int:
        params, _ = trainer.run_pass(train_df, params, 0, self.validation_share)
        best_num_passes = 1
        best_loss = math.inf
        stalled_passes = 0
        for pass_idx in range(1, self.max_epochs // trainer.epochs + 1):
            # Each pass evaluates its initial weights, which avoids a separate validation job.
            params, val_loss = trainer.run_pass(
                train_df, params, pass_idx, self.validation_share
            )
            stalled_passes = (
                0 if val_loss < best_loss - self.tolerance else stalled_passes + 1
            )
            if val_loss <= best_loss:
                best_num_passes, best_loss = pass_idx, val_loss
            if stalled_passes == self.patience:
                break
        return best_num_passes


@dataclass(frozen=True)
class _LocalTraining:
    """Per-shard training for one pass. All weights and biases are stored in a single flat parameter array."""

    settings: NetworkLearner
    sizes: Sequence[int]
    scaler: Scaler
    epochs: int

    def run_pass(
        self, train_df: DataFrame, params: np.ndarray, pass_idx: int, held_back: float
    ) -> tuple[np.ndarray, float]:
        """Return the new averaged parameters and the loss of ``params`` on the ``held_back`` validation fraction."""
        totals = sum_partitions(
            train_df, partial(self._train_shard, params, pass_idx, held_back)
        )
        train_count, val_count, loss_sum = totals[:3]
        return params + totals[3:] / max(train_count, 1), float(
            loss_sum / max(val_count, 1)
        )

    def _train_shard(
        self,
        initial_params: np.ndarray,
        pass_idx: int,
        held_back: float,
        batches: Iterator[pa.RecordBatch],
    ) -> np.ndarray:
        """Return the training count, validation count and summed validation loss, then the row-weighted update."""
        initial_network = Network(
            _unpack_layers(initial_params, self.sizes), self.scaler
        )
        optimiser = _AdamOptimiser(initial_params.copy(), self.settings.learning_rate)
        rng = np.random.default_rng([self.settings.seed, pass_idx])
        stats = np.zeros(3, np.float32)
        for batch in batches:
            features = SparseRows.from_vectors(batch["features"], self.sizes[0])
            labels = batch["label"].to_numpy()
            is_validation = batch["draw"].to_numpy() / 2.0**64 + 0.5 < held_back
            train_idx = np.flatnonzero(~is_validation)
            val_idx = np.flatnonzero(is_validation)
            log_odds = initial_network.log_odds(features.take(val_idx))
            losses = np.logaddexp(0, log_odds) - labels[val_idx] * log_odds
            stats += len(train_idx), len(val_idx), losses.sum()
            for batch_idx in self._mini_batches(train_idx, rng):
                inputs = self.scaler.scale(features.take(batch_idx), np.float32)
                optimiser.step(
                    self._gradient(
                        optimiser.parameters,
                        inputs,
                        labels[batch_idx].astype(np.float32),
                    )
                )
        return np.concatenate(
            [stats, (optimiser.parameters - initial_params) * stats[0]]
        )

    def _mini_batches(
        self, indices: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        if len(indices):
            for _ in range(self.epochs):
                yield from np.array_split(
                    rng.permutation(indices),
                    math.ceil(len(indices) / self.settings.batch_rows),
                )

    def _gradient(
        self, params: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the batch's mean log loss plus its L2 penalty term by backpropagation."""
        layers = _unpack_layers(params, self.sizes)
        activations = [inputs]
        for layer in layers[:-1]:
            activations.append(
                np.maximum(activations[-1] @ layer.weights + layer.biases, 0)
            )
        errors = (
            sigmoid(activations[-1] @ layers[-1].weights + layers[-1].biases)
            - labels[:, None]
        ) / len(labels)
        grad = params * (self.settings.l2_penalty / len(labels))
        for layer, layer_grad, activation in reversed(
            list(zip(layers, _unpack_layers(grad, self.sizes), activations))
        ):
            layer_grad.weights[:] += activation.T @ errors
            layer_grad.biases[:] = errors.sum(axis=0)
            if activation is not inputs:
                errors = (errors @ layer.weights.T) * (activation > 0)
        return grad


class _AdamOptimiser:
    """Kingma and Ba 2015, "Adam: A Method for Stochastic Optimization", with the paper's decay rates."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self.parameters = params
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._mean_square = np.zeros_like(params)

    def step(self, grad: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (grad - self._mean)
        self._mean_square += 0.001 * (grad * grad - self._mean_square)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._mean_square) + 1e-8)


def _initialise_parameters(layer_sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return a flat parameter array with Glorot uniform initialisation (Glorot and Bengio 2010)."""
    rng = np.random.default_rng(seed)
    layer_params = [
        rng.uniform(-1, 1, (fan_in + 1) * fan_out) * math.sqrt(6 / (fan_in + fan_out))
        for fan_in, fan_out in pairwise(layer_sizes)
    ]
    return np.concatenate(layer_params, dtype=np.float32)


def _unpack_layers(params: np.ndarray, layer_sizes: Sequence[int]) -> list[Layer]:
    """Split a flat parameter array into layers whose weights and biases are views of it."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(layer_sizes):
        matrix = params[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append(Layer(matrix[:-1], matrix[-1]))
        offset += matrix.size
    return layers
