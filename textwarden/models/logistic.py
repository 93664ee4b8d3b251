"""Logistic regression trained with Spark ML."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors

from textwarden.models.base import TrainingSet
from textwarden.models.network import Layer, Network

# The solver runs one job per iteration, so each task needs enough rows to justify its scheduling overhead.
MIN_TASK_ROWS = 10_000


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises half the squared L2 norm of the weights plus ``loss_weight`` times the summed log loss.

    The intercept is not penalised. ``loss_weight`` is the inverse regularisation strength, usually called C.
    """

    loss_weight: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-7

    def fit(self, train: TrainingSet) -> Network:
        df = train.rows.coalesce(max(2, train.size // MIN_TASK_ROWS))
        features_col = "features"
        scaler = train.scaler
        # Centring only affects the intercept, so scale without centring to keep the vectors sparse.
        if (scaler.spread != 1).any():
            factors = Vectors.dense(1 / scaler.spread)
            features_col = "divided"
            df = ElementwiseProduct(
                scalingVec=factors, inputCol="features", outputCol=features_col
            ).transform(df)
        model = LogisticRegression(
            featuresCol=features_col,
            regParam=1 / (self.loss_weight * train.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(df)
        weights = model.coefficients.toArray()
        intercept = model.intercept + weights @ (scaler.centre / scaler.spread)
        if np.isinf(intercept):
            # On single-class training data, Spark ML predicts class 1 regardless of the actual label.
            intercept = np.inf if train.rows.first().label == 1 else -np.inf
        return Network([Layer(weights[:, None], np.array([intercept]))], scaler)
