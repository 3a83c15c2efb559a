"""Tests that trees and forests split correctly and produce the same model however the work is partitioned."""

import numpy as np
import pytest

from foldmill.functions.frames import ResultTooLargeError
from foldmill.learners.boosting import GradientBoosting
from foldmill.learners.forest import DecisionTree, RandomForest
from foldmill.learners.training import FitSpec, Split, build_training_set
from foldmill.operators.folds import Folding
from foldmill.queries import models
from foldmill.sources.lab import SHAPE_MEASURES
from tests import by_hand
from tests.blobs import make_blobs, probabilities
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def data(spark):
    return build_training_set(make_blobs(spark), ["id"], Folding(3, 2))


def compute_weighted_impurity(labels, criterion):
    """Return the impurity of `labels`, weighted by row count."""
    proportions = np.unique(labels, return_counts=True)[1] / len(labels)
    return len(labels) * (
        1 - proportions @ proportions
        if criterion == "gini"
        else -proportions @ np.log(proportions)
    )


def compute_split_impurity(labels, left_mask, criterion):
    return compute_weighted_impurity(
        labels[left_mask], criterion
    ) + compute_weighted_impurity(labels[~left_mask], criterion)


def traverse_tree(nodes, features, feature_names):
    """Yield each node in a single tree's node table with the indices of the rows that reach it."""
    indices_by_path = {"T": np.arange(len(features))}
    for node in nodes.sort_values("path").itertuples():
        indices = indices_by_path.pop(node.path)
        if node.feature is not None:
            # Thresholds are observed feature values, which the reference preprocessing matches only up to rounding.
            left_mask = (
                features[indices, feature_names.index(node.feature)]
                <= node.threshold + 1e-11
            )
            indices_by_path |= {
                node.path + "L": indices[left_mask],
                node.path + "R": indices[~left_mask],
            }
        yield node, indices
    assert not indices_by_path


def test_node_statistics_match_training_rows(spark, data_dir):
    features, labels, _ = by_hand.load_preprocessed_specimens(data_dir)
    for node, indices in traverse_tree(
        to_pandas(models.decision_tree_fit(spark, data_dir)),
        features,
        list(SHAPE_MEASURES),
    ):
        assert (node.n_rows, node.prediction) == (
            len(indices),
            np.bincount(labels[indices]).argmax(),
        )
        assert node.gini == pytest.approx(
            compute_weighted_impurity(labels[indices], "gini") / len(indices)
        )
        assert node.n_rows >= 3 and len(node.path) <= 11
        assert node.feature is None or (node.n_rows >= 10 and node.gini > 0)


def test_root_split_is_near_optimal_and_tree_is_no_worse_than_naive_bayes(
    spark, sample_dir
):
    features, labels, _ = by_hand.load_preprocessed_specimens(sample_dir)
    nodes = list(
        traverse_tree(
            to_pandas(models.decision_tree_fit(spark, sample_dir)),
            features,
            list(SHAPE_MEASURES),
        )
    )
    max_purity = 0
    for column in features.T:
        left_counts = np.eye(labels.max() + 1)[labels[column.argsort()]].cumsum(axis=0)
        purity = sum(
            np.square(counts).sum(axis=1) / counts.sum(axis=1)
            for counts in (left_counts[:-1], left_counts[-1] - left_counts[:-1])
        )
        max_purity = max(max_purity, purity[np.diff(np.sort(column)) > 0].max())
    root_impurity = compute_weighted_impurity(labels, "gini")
    split_impurity = sum(
        compute_weighted_impurity(labels[indices], "gini")
        for node, indices in nodes
        if len(node.path) == 2
    )
    assert root_impurity - split_impurity >= 0.8 * (
        root_impurity - (len(labels) - max_purity)
    )

    classes, posteriors = by_hand.compute_naive_bayes_posteriors(
        features, labels, features
    )
    n_correct = sum(
        (labels[indices] == node.prediction).sum()
        for node, indices in nodes
        if node.feature is None
    )
    assert n_correct >= (classes[posteriors.argmax(axis=1)] == labels).sum()


def test_models_are_invariant_to_large_feature_offsets(spark):
    learner_configs = (
        (DecisionTree(), {}),
        (RandomForest(), {"trees": 3}),
        (GradientBoosting(), {"rounds": 3}),
    )
    probs_by_offset = []
    for offset in 0, 1e3, 1e9:
        df = spark.range(1_000).selectExpr(
            "id", "int(id >= 500) AS label", f"array({offset} + id / 1000) AS features"
        )
        shifted = build_training_set(df, ["id"])
        probs_by_offset.append(
            [
                probabilities(learner.fit(shifted, **params), shifted)
                for learner, params in learner_configs
            ]
        )
        np.testing.assert_array_equal(probs_by_offset[-1], probs_by_offset[0])
    assert (np.argmax(probs_by_offset, axis=3) == (np.arange(1_000) >= 500)).all()


def test_bin_edges_ignore_outer_test_fold(spark, data):
    shifted_df = data.rows.selectExpr(
        "id",
        "label",
        "IF(fold = 1, transform(features, x -> x + 9), features) AS features",
    )
    shifted = build_training_set(shifted_df, ["id"], data.folding)
    np.testing.assert_array_equal(
        shifted.bin_edges(Split(1), 32), data.bin_edges(Split(1), 32)
    )
    assert (shifted.bin_edges(Split(2), 32) != data.bin_edges(Split(2), 32)).any()


def test_streaming_transform_rejects_forest_over_broadcast_limit(spark, data):
    model = RandomForest(max_broadcast_values=100).fit(data, trees=5, max_depth=2)
    with pytest.raises(ResultTooLargeError):
        model.transform(
            spark.readStream.format("rate")
            .load()
            .selectExpr("array_repeat(0D, 8) AS features")
        )


def test_truncated_forest_matches_directly_trained_forest(data, capsys):
    small_params = {
        **RandomForest.defaults,
        "max_depth": 3,
        "min_split": 25,
        "trees": 4,
    }
    fit_specs = [
        FitSpec(Split(), small_params),
        FitSpec(Split(), {**RandomForest.defaults, "trees": 7}),
    ]
    truncated_model, full_model = RandomForest().fit_all(data, fit_specs)
    expected = probabilities(RandomForest().fit(data, **small_params), data)
    np.testing.assert_array_equal(probabilities(truncated_model, data), expected)
    assert (probabilities(full_model, data) != expected).any()

    max_tree_size = max(
        to_pandas(truncated_model.describe("abcdefgh")).tree.value_counts()
    )
    for max_nodes, expect_join in (10**6, False), (max_tree_size, True), (10, True):
        truncated_model.max_broadcast_values = max_nodes * (
            truncated_model.n_classes + 4
        )
        np.testing.assert_allclose(
            probabilities(truncated_model, data), expected, atol=1e-15
        )
        truncated_model.transform(data.rows).explain()
        assert ("Join" in capsys.readouterr().out) == expect_join
