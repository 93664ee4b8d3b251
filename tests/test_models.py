"""Tests for model training, persistence and explainability on small numeric datasets."""

import time

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import fit_reference_logistic, logistic, create_features_df
from textwarden.models import forest, network_training
from textwarden.models.base import TrainingSet
from textwarden.models.bayes import BayesLearner
from textwarden.models.forest import ForestLearner
from textwarden.models.logistic import LogisticLearner
from textwarden.models.neighbour_vote import KnnLearner
from textwarden.models.network import Network
from textwarden.models.network_training import NetworkLearner
from textwarden.operators.reduction import sum_partitions
from textwarden.operators.scaling import Scaler
from textwarden.operators.sparse import SparseRows

LEARNERS = {
    "logistic": LogisticLearner(),
    "bayes": BayesLearner(),
    "forest": ForestLearner(trees=10, max_depth=6),
    "neighbours": KnnLearner(5),
    "network": NetworkLearner(hidden=(16,), max_epochs=100),
}

parametrize_learners = pytest.mark.parametrize(
    "learner", LEARNERS.values(), ids=LEARNERS
)


def make_blobs(num_rows=600):
    """Generate two overlapping classes. Features 0 and 1 are informative, 2 is sparse noise and 3 is constant."""
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=num_rows)
    noise = rng.normal(size=(num_rows, 3))
    return (
        np.column_stack(
            [
                noise[:, :2] + labels[:, None] * [3, 1] + [0, 2],
                noise[:, 2] > 1,
                np.ones(num_rows),
            ]
        ),
        labels,
    )


def train_test_split_column():
    return when(col("id") % 4 == 0, "test").otherwise("train").alias("side")


def probabilities(classifier, df):
    return (
        classifier.score(df)
        .select("id", "probability")
        .toPandas()
        .sort_values("id")["probability"]
        .to_numpy()
    )


@parametrize_learners
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(spark, learner, label):
    df = create_features_df(spark, make_blobs(12)[0], [label] * 12)
    assert set(probabilities(learner.fit(TrainingSet.of(df, ["id"], 4)), df) > 0.5) == {
        label
    }


def test_training_requires_labelled_rows(spark):
    with pytest.raises(ValueError, match="no row labelled"):
        TrainingSet.of(create_features_df(spark, np.eye(2), [2, -1]), ["id"], 2)


@pytest.mark.parametrize("standardise", [False, True])
def test_logistic_regression_matches_reference_solution(spark, standardise):
    matrix, labels = make_blobs()
    df = create_features_df(spark, matrix, labels, sparse=True)
    train = TrainingSet.of(df, ["id"], 4, standardise)
    scaled = (matrix - train.scaler.centre) / train.scaler.spread
    weights, intercept = fit_reference_logistic(scaled, labels, loss_weight=0.05)
    fitted = LogisticLearner(loss_weight=0.05).fit(train)
    np.testing.assert_allclose(
        probabilities(fitted, df), logistic(scaled @ weights + intercept), atol=1e-4
    )


def test_network_trains_on_every_row(spark):
    # Each row has its own one-hot feature, so without regularisation its weights change only if the row is trained on.
    df = create_features_df(spark, np.eye(300), np.arange(300) % 2, sparse=True)
    network = NetworkLearner(hidden=(32,), max_epochs=1, l2_penalty=0).fit(
        TrainingSet.of(df, ["id"], 300)
    )
    sizes = (300, 32, 1)
    initial_layers = network_training._unpack_layers(
        network_training._initialise_parameters(sizes, 42), sizes
    )
    assert (network.layers[0].weights != initial_layers[0].weights).any(axis=1).all()


def test_forest_uses_tree_count_and_seed_and_is_limited_only_by_depth(spark):
    rng = np.random.default_rng(6)
    train = TrainingSet.of(
        create_features_df(spark, rng.random((8000, 4)), rng.integers(2, size=8000)),
        ["id"],
        4,
    )
    shallow, deep = (
        ForestLearner(trees=3, max_depth=depth).fit(train).model for depth in (4, 30)
    )
    assert [tree.depth for tree in shallow.trees] == [4, 4, 4]
    assert (deep.getNumTrees, deep.getSeed(), deep.getMaxBins()) == (3, 42, 32)
    assert all(tree.numNodes > 2 * 1024 for tree in deep.trees)


@pytest.mark.parametrize(("sparse", "classes"), [(False, 2), (True, 2), (False, 1)])
def test_large_forest_scores_identically_without_per_task_serialisation(
    spark, monkeypatch, sparse, classes
):
    matrix, labels = make_blobs()
    train = TrainingSet.of(
        create_features_df(spark, matrix.round(), labels % classes, sparse=sparse),
        ["id"],
        4,
    )
    fitted = ForestLearner(trees=20).fit(train)
    # Split thresholds fall halfway between integers, as do half of these values.
    df = create_features_df(spark, (2 * matrix).round() / 2, sparse=sparse)
    expected = probabilities(fitted, df)
    monkeypatch.setattr(forest, "MAX_SHIPPED_NODES", 0)
    monkeypatch.setattr(fitted.model, "transform", None)
    np.testing.assert_array_equal(probabilities(fitted, df), expected)


def test_large_forest_is_serialised_once_across_scoring_save_and_reload(
    spark, tmp_path, monkeypatch
):
    df = create_features_df(spark, *make_blobs())
    fitted = LEARNERS["forest"].fit(TrainingSet.of(df, ["id"], 4))
    expected = probabilities(fitted, df)
    save_calls, save = [], type(fitted.model).save
    monkeypatch.setattr(forest, "MAX_SHIPPED_NODES", 0)
    monkeypatch.setattr(
        type(fitted.model), "save", lambda *args: save_calls.append(args) or save(*args)
    )
    np.testing.assert_array_equal(probabilities(fitted, df), expected)
    fitted.save(spark, f"{tmp_path}/forest")
    reloaded = forest.Forest.load(spark, f"{tmp_path}/forest", Scaler.identity(4))
    assert reloaded.model.toDebugString == fitted.model.toDebugString
    for classifier in (fitted, reloaded):
        np.testing.assert_array_equal(probabilities(classifier, df), expected)
    assert len(save_calls) == 1


def test_backpropagation_matches_finite_differences():
    (matrix, labels), sizes, penalty = make_blobs(20), (4, 5, 3, 1), 0.1
    learner = NetworkLearner(sizes[1:-1], max_epochs=1, l2_penalty=penalty)
    scaler = Scaler.identity(4)

    def loss(flat_params):
        layers = network_training._unpack_layers(flat_params, sizes)
        log_odds = Network(layers, scaler).log_odds(SparseRows.from_dense(matrix))
        squared_norm = sum((layer.weights**2).sum() for layer in layers)
        return (
            (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            + penalty * squared_norm / 2
        ) / len(labels)

    params = network_training._initialise_parameters(sizes, seed=0).astype(float)
    gradient = network_training._LocalTraining(learner, sizes, scaler, 1)._gradient(
        params, matrix, labels
    )
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_sum_partitions_with_multi_level_tree_reduction(spark):
    def summarise(batches):
        return np.array([1, sum(batch["id"].to_numpy().sum() for batch in batches)])

    assert sum_partitions(spark.range(0, 8, 1, 11), summarise, fan_in=3).tolist() == [
        11,
        28,
    ]
