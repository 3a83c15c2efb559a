"""Tests for gradient boosting against a recursive reference implementation and across partitioning strategies."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from foldmill.learners import boosting, gradients
from foldmill.learners.gradients import N_BINS
from foldmill.learners.training import build_training_set
from foldmill.operators.folds import Folding
from foldmill.queries import models
from tests.blobs import make_blobs, probabilities
from tests.by_hand import load_labelled_specimens
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def data(spark):
    return build_training_set(make_blobs(spark), ["id"], Folding(3, 2))


def gains(split_masks, grad_hess):
    """Return the gain of each candidate split (one row of `split_masks`) from per-row gradients and Hessians."""
    (grad, hess), (left_grad, left_hess) = (
        grad_hess.sum(axis=1),
        grad_hess @ split_masks.T,
    )
    gain = (
        left_grad**2 / (left_hess + 1)
        + (grad - left_grad) ** 2 / (hess - left_hess + 1)
        - grad**2 / (hess + 1)
    )
    return np.where(np.minimum(left_hess, hess - left_hess) < 1, 0, gain)


def compute_reference_tree_output(split_masks, split_stats, leaf_stats, depth, gamma):
    """Return each row's tree output, using `split_stats` for greedy splits and `leaf_stats` for pruning and leaf values."""
    output = np.full(
        split_masks.shape[1], -leaf_stats[0].sum() / (leaf_stats[1].sum() + 1)
    )
    best_split = gains(split_masks, split_stats).argmax()
    if depth and min(
        gains(split_masks, stats)[best_split] for stats in (split_stats, leaf_stats)
    ) > max(gamma, 1e-6):
        for mask in split_masks[best_split], ~split_masks[best_split]:
            output[mask] = compute_reference_tree_output(
                split_masks[:, mask],
                split_stats[:, mask],
                leaf_stats[:, mask],
                depth - 1,
                gamma,
            )
    return output


def softmax(margins):
    return np.exp(margins) / np.exp(margins).sum(axis=0)


def test_loss_curve_starts_at_uniform_baseline_and_decreases(spark, sample_dir):
    curve = to_pandas(models.boosting_loss_curve(spark, sample_dir), "boosting_round")
    specimens_pdf = load_labelled_specimens(sample_dir)
    baseline_loss = np.log(specimens_pdf.variety.nunique())
    losses = curve[["train_loss", "heldout_loss"]]
    assert curve.boosting_round.tolist() == list(range(101)) and set(curve.n_train) == {
        len(specimens_pdf)
    }
    np.testing.assert_allclose(losses.iloc[0], baseline_loss)
    assert (
        curve.train_loss.is_monotonic_decreasing
        and (losses.iloc[-1] < baseline_loss / 4).all()
    )


def test_cumulative_bitsets_contain_rows_at_or_below_each_bin():
    binned_features = np.random.default_rng(0).integers(0, N_BINS, (3, 131), np.uint8)
    expected = gradients._pack_bitsets(
        binned_features[:, None] <= np.arange(N_BINS)[:, None]
    )
    np.testing.assert_array_equal(
        gradients._build_cumulative_bitsets(binned_features), expected
    )
