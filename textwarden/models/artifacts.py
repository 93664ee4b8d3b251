"""Export and load model artifacts: a classifier, its manifest and any supporting tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from textwarden import filesystem
from textwarden.cluster import run_concurrently
from textwarden.models.base import Classifier
from textwarden.models.bayes import GaussianBayes
from textwarden.models.forest import Forest
from textwarden.models.neighbour_vote import KnnClassifier
from textwarden.models.network import Network, NetworkShape
from textwarden.operators.scaling import Scaler
from textwarden.sources.store import current_version_path, new_version

CLASSIFIER_KINDS: dict[str, type[Classifier]] = {
    "network": Network,
    "naive_bayes": GaussianBayes,
    "forest": Forest,
    "neighbours": KnnClassifier,
}

# The manifest fields required to load a model.
_MANIFEST_SCHEMA = "best_model string, total_features int, kind string, encoder string, opening_characters int"


def export_model(
    model_dir: str,
    classifier: Classifier,
    manifest_df: DataFrame,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Atomically publish a model to ``model_dir``, replacing any previous version.

    ``manifest_df`` is a single row with at least ``best_model`` and ``total_features``; ``tables`` must be small.
    """
    kind = next(
        name
        for name, classifier_cls in CLASSIFIER_KINDS.items()
        if isinstance(classifier, classifier_cls)
    )
    _publish(
        model_dir,
        kind,
        partial(classifier.save, manifest_df.sparkSession),
        manifest_df,
        tables,
    )


def export_network_units(
    model_dir: str,
    units_df: DataFrame,
    manifest_df: DataFrame,
    tables: Mapping[str, DataFrame],
) -> None:
    """Like ``export_model``, but for a network given as a table of units, which is written without validation."""
    _publish(model_dir, "network", units_df.write.parquet, manifest_df, tables)


def _publish(
    model_dir: str,
    kind: str,
    save_fn: Callable[[str], None],
    manifest_df: DataFrame,
    tables: Mapping[str, DataFrame] | None,
) -> None:
    spark = manifest_df.sparkSession
    with new_version(spark, model_dir) as path:
        write_tasks = [
            partial(save_fn, f"{path}/classifier"),
            partial(
                manifest_df.withColumn("kind", lit(kind)).write.json, f"{path}/manifest"
            ),
            *(
                partial(df.coalesce(1).write.parquet, f"{path}/{name}")
                for name, df in (tables or {}).items()
            ),
        ]
        run_concurrently(spark, write_tasks)


@dataclass(frozen=True)
class ExportedModel:
    """A single version of an exported model."""

    spark: SparkSession
    path: str
    manifest: Row

    @classmethod
    def open(
        cls, spark: SparkSession, model_dir: str, required_tables: Sequence[str] = ()
    ) -> Self:
        """Open the current version in ``model_dir``. Raise FileNotFoundError if an artifact is missing."""
        path = current_version_path(spark, model_dir)
        if missing := {"classifier", "manifest", *required_tables}.difference(
            filesystem.list_names(spark, path)
        ):
            raise FileNotFoundError(
                f"the model in {path} lacks: {', '.join(sorted(missing))}"
            )
        return cls(
            spark,
            path,
            spark.read.schema(_MANIFEST_SCHEMA).json(f"{path}/manifest").first(),
        )

    def table(self, name: str) -> DataFrame:
        """Read a table that was exported with the classifier."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def classifier_takes(self, num_features: int) -> bool:
        """Return whether the classifier accepts ``num_features`` inputs and, for a network, its layer shapes match."""
        if self.manifest.kind == "network":
            return NetworkShape.of(self.table("classifier")).fits(num_features)
        return self._load(Scaler.identity(num_features)).width == num_features

    def classifier(self, scaler: Scaler) -> Classifier:
        """Load the classifier and validate that its feature count matches the manifest and the scaler."""
        classifier = self._load(scaler)
        feature_counts = {
            "manifest": self.manifest.total_features,
            "features": scaler.width,
            "classifier": classifier.width,
        }
        if len(set(feature_counts.values())) > 1:
            raise ValueError(f"the model's widths disagree: {feature_counts}")
        return classifier

    def _load(self, scaler: Scaler) -> Classifier:
        return CLASSIFIER_KINDS[self.manifest.kind].load(
            self.spark, f"{self.path}/classifier", scaler
        )
