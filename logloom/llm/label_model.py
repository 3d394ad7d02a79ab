"""Aggregate votes from labellers of unknown accuracy using expectation-maximisation (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

_MAX_STEPS = 500
_TOLERANCE = 1e-9
# Prior pseudocounts: assume a labeller abstains often and is 90% accurate when it votes.
# Rows are the true class (bad, good); columns are the vote (bad, abstain, good).
_PRIOR_VOTE_COUNTS = np.array([[0.9, 1.0, 0.1], [0.1, 1.0, 0.9]])


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with (bad, good) class priors ``shares`` and ``vote_rates[true_class, labeller, vote + 1]``.

    Rates are conditional on the true class, so abstentions are informative even if a labeller only votes one way.
    """

    shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct rows of ``votes`` (one column per labeller), weighted by ``counts``.

        Labels are initialised by majority vote with bad votes counted twice, which fixes which latent class is good.
        """
        one_hot_votes = np.eye(3)[votes + 1]
        p_good = np.where(
            (votes == GOOD).sum(axis=1) >= 2 * (votes == BAD).sum(axis=1), 1.0, 0.0
        )
        for _ in range(_MAX_STEPS):
            weights = np.stack([1 - p_good, p_good]) * counts
            totals = (
                np.einsum("tr,rlv->tlv", weights, one_hot_votes)
                + _PRIOR_VOTE_COUNTS[:, None, :]
            )
            model = cls(
                (weights.sum(axis=1) + 1) / (counts.sum() + 2),
                totals / totals.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of ``votes``."""
        likelihoods = self.vote_rates[:, np.arange(votes.shape[1]), votes + 1].prod(
            axis=2
        )
        joint = likelihoods * self.shares[:, None]
        return joint[1] / joint.sum(axis=0)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.vote_rates * self.shares[:, None, None]
        return (joint[0, :, BAD + 1] + joint[1, :, GOOD + 1]) / joint[
            :, :, [BAD + 1, GOOD + 1]
        ].sum(axis=(0, 2))
