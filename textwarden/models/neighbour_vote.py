"""k-nearest neighbours (k-NN) classification with uniform vote weights."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, monotonically_increasing_id

from textwarden.cluster import create_local_df, materialise
from textwarden.models.base import Classifier, TrainingSet
from textwarden.operators.neighbours import NeighbourIndex
from textwarden.operators.scaling import Scaler

_SETTINGS_SCHEMA = "k int, identity array<string>, width int"


@dataclass(frozen=True)
class KnnClassifier(Classifier):
    """A k-NN model backed by its training data, which stays distributed both during scoring and on disk."""

    index: NeighbourIndex

    @property
    def width(self) -> int:
        return self.index.width

    def score(self, df: DataFrame) -> DataFrame:
        # Materialise first, because a recomputed partition could assign different row IDs.
        queries_df = materialise(df.withColumn("_query", monotonically_increasing_id()))
        votes_df = aggregate_votes(self.index.search(queries_df, "_query"), "_query")
        return queries_df.join(votes_df.hint("merge"), "_query").drop("_query")

    def save(self, spark: SparkSession, path: str) -> None:
        self.index.candidates.write.parquet(f"{path}/candidates")
        settings = [(self.index.k, list(self.index.identity), self.width)]
        create_local_df(spark, settings, _SETTINGS_SCHEMA).write.json(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        k, id_cols, width = (
            spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings").first()
        )
        return cls(
            NeighbourIndex.build(
                spark.read.parquet(f"{path}/candidates"), id_cols, width, k
            )
        )


@dataclass(frozen=True)
class KnnLearner:
    """Builds an exact k-NN classifier. Distance ties are broken by the lowest key."""

    k: int

    def fit(self, train: TrainingSet) -> KnnClassifier:
        return KnnClassifier(
            NeighbourIndex.build(
                train.rows.drop("draw"), train.key, train.width, self.k
            )
        )


def aggregate_votes(neighbours_df: DataFrame, key_col: str) -> DataFrame:
    """Compute ``probability`` for each query as the fraction of its neighbours with label 1."""
    return neighbours_df.groupBy(key_col).agg(avg("label").alias("probability"))
