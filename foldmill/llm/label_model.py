"""A generative label model that converts noisy labelling function votes into probabilities (Ratner et al. 2016).

The true label is latent. Given the label, each voter (labelling function) fires with a probability that may also
depend on one other voter, so correlated errors are not double-counted. These dependencies form a Chow-Liu tree,
which is learned jointly with the probabilities by expectation maximisation (EM).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Per EM iteration, the fraction of a voter's entropy that another must explain to become its parent. Only strongly
# correlated voters qualify at first, because a weak dependency could be a proxy for the label not yet learned.
_MIN_DEPENDENCE_SCHEDULE = [0.3] * 40 + [0.1] * 20 + [0.0] * 20
# Strength of the prior, as a pseudocount of rows.
_PRIOR_ROWS = 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `rates[label, parent vote, voter]` is the probability that a voter fires. A parent of -1 (none) always votes 0.
    `accuracies` is the estimated fraction of label 1 among the rows on which each voter fires.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> LabelModel:
        """Fit the model to distinct rows of 0/1 `votes`, weighted by `counts`. Unknown `labels` are NaN.

        `initial_probs` initialises EM, and so determines which latent class becomes label 1.
        """
        probs = initial_probs
        for min_dependence in _MIN_DEPENDENCE_SCHEDULE:
            probs = np.where(np.isnan(labels), probs, labels)
            model = cls._most_likely(
                votes, np.array([1 - probs, probs]) * counts, min_dependence
            )
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        loglik_negative, loglik_positive = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.positive_share / (1 - self.positive_share))
            + loglik_positive
            - loglik_negative
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, min_dependence: float
    ) -> LabelModel:
        """Run the M-step, where `weights[label, row]` is the expected count of each row under each label."""
        totals = weights.sum(axis=1)
        vote_counts = weights @ votes
        marginal_rates = (vote_counts.sum(axis=0) + 1) / (totals.sum() + 2)
        priors = (vote_counts + _PRIOR_ROWS * marginal_rates) / (
            totals[:, None] + _PRIOR_ROWS
        )
        parents = _fit_dependency_tree(votes, weights, min_dependence)
        masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
        rates = [
            (weights @ (votes * mask) + _PRIOR_ROWS * priors)
            / (weights @ mask + _PRIOR_ROWS)
            for mask in masks
        ]
        accuracies = (vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1)
        positive_share = (totals[1] + 0.5) / (totals.sum() + 1)
        return cls(
            positive_share,
            parents,
            np.clip(np.stack(rates, axis=1), 1e-12, 1 - 1e-12),
            accuracies,
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.pad(votes, ((0, 0), (0, 1)))[:, parents]


def _fit_dependency_tree(
    votes: np.ndarray, label_weights: np.ndarray, min_dependence: float
) -> np.ndarray:
    """Fit a maximum spanning forest on conditional mutual information, penalising each edge for its two parameters."""
    num_voters, gain = votes.shape[1], 0
    for weights in label_weights:
        for left in (votes, 1 - votes):
            for right in (votes, 1 - votes):
                joint = left.T * weights @ right
                marginal_product = np.outer(weights @ left, weights @ right)
                gain = gain + joint * np.log(
                    (joint * weights.sum() + 1e-12) / (marginal_product + 1e-12)
                )
    entropy_norm = np.sqrt(np.abs(np.outer(gain.diagonal(), gain.diagonal())))
    gain = np.where(
        gain >= min_dependence * entropy_norm, gain - np.log(label_weights.sum() + 2), 0
    )
    parents = np.full(num_voters, -1)
    best_gain = np.zeros(num_voters)
    unvisited = np.ones(num_voters, bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gain, -1).argmax()
        unvisited[voter] = False
        improved = unvisited & (gain[voter] > best_gain)
        parents[improved], best_gain[improved] = voter, gain[voter, improved]
    return parents
