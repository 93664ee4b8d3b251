"""Random forest classifier trained with Spark ML."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from textwarden.cluster import apply_arrow_udf, new_scratch_path, get_shared_dir
from textwarden.models.base import Classifier, TrainingSet
from textwarden.models.tree_arrays import TreeArrays
from textwarden.operators.ordering import SEED
from textwarden.operators.scaling import Scaler
from textwarden.operators.sparse import SparseRows

# The maximum tree depth that Spark ML supports.
MAX_TREE_DEPTH = 30

# Spark ML serialises a forest for every job and deserialises it in every task, with several objects per node. Forests
# above this node count are instead broadcast once, as arrays. Both paths produce the same probabilities.
MAX_SHIPPED_NODES = 250_000

_ARTIFACT_FORMATS = {"metadata": "text", "treesMetadata": "parquet", "data": "parquet"}


@dataclass(frozen=True)
class Forest(Classifier):
    """An ensemble of equally weighted trees. No scaler is needed, as scaling preserves the order of feature values."""

    model: RandomForestClassificationModel
    loaded_from: str | None = None

    @property
    def width(self) -> int:
        return self.model.numFeatures

    def score(self, df: DataFrame) -> DataFrame:
        if self._is_large:
            return self._score_by_arrays(df)
        model = self.model
        df = model.transform(df, {model.rawPredictionCol: "", model.predictionCol: ""})
        return df.withColumn("probability", vector_to_array(df["probability"])[1])

    def save(self, spark: SparkSession, path: str) -> None:
        if not self._is_large:
            self.model.save(path)
            return
        # Have the executors copy the files used for scoring, to avoid serialising the trees a second time.
        for artifact, file_format in _ARTIFACT_FORMATS.items():
            spark.read.load(f"{self._stored}/{artifact}", file_format).write.save(
                f"{path}/{artifact}", file_format
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        return cls(RandomForestClassificationModel.load(path), path)

    @property
    def _is_large(self) -> bool:
        return self.model.totalNumNodes > MAX_SHIPPED_NODES

    @cached_property
    def _stored(self) -> str:
        """The path of the saved model. A newly trained forest is first written to the shared directory."""
        if self.loaded_from:
            return self.loaded_from
        path = new_scratch_path(SparkSession.active(), "forest")
        self.model.save(path)
        return path

    @cached_property
    def _trees(self) -> Broadcast:
        spark = SparkSession.active()
        return spark.sparkContext.broadcast(TreeArrays.read(spark, self._stored))

    def _score_by_arrays(self, df: DataFrame) -> DataFrame:
        broadcast_trees = self._trees
        num_features = self.width

        def predict_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_trees.value.probabilities(
                    SparseRows.from_vectors(vectors, num_features)
                )
            )

        return df.withColumn(
            "probability", apply_arrow_udf(predict_probability, "double", "features")
        )


@dataclass(frozen=True)
class ForestLearner:
    """Trains each tree on a bootstrap sample, considering sqrt(number of features) candidates at every split.

    Trees are limited only by depth, so model size grows with the training row count, which ``Holdout`` can cap.
    """

    trees: int
    max_depth: int = MAX_TREE_DEPTH
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> Forest:
        # Deep trees cache each row's node ID between levels and checkpoint to the shared directory to truncate lineage.
        get_shared_dir(training_set.rows.sparkSession)
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.seed,
        )
        return Forest(estimator.fit(training_set.rows))
