"""Estimate the accuracy of several labellers without ground-truth labels.

Implements the Dawid and Skene (1979) model, fitted by expectation-maximisation. Each labeller has
its own accuracy, and labellers are conditionally independent given a text's true class. Abstentions
carry no information about the class. Texts with the same votes are interchangeable, so fitting only
needs the number of texts for each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from squadledger.llm.labellers import BAD, GOOD

# Pseudo-counts of (bad, good) votes on bad texts and on good texts. They prevent zero probabilities
# and encode the prior that a labeller is better than random.
_PRIOR_VOTES = np.array([[2.0, 1.0], [0.1, 3.0]])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Class priors and per-labeller confusion matrices.

    Indexed as ``class_shares[c]`` and ``chances[labeller, c, vote]``, where 0 is bad and 1 is good.
    """

    class_shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to vote patterns, where pattern ``i`` occurs in ``counts[i]`` texts."""
        encoded_votes = _one_hot(patterns)
        # Initial estimate: each BAD vote halves the probability that a text is good.
        p_good = 0.5 ** (patterns == BAD).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            expected_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
            votes = (
                np.einsum("pc,plv->lcv", expected_counts, encoded_votes) + _PRIOR_VOTES
            )
            class_counts = expected_counts.sum(axis=0) + 1
            model = cls(
                class_counts / class_counts.sum(),
                votes / votes.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote pattern."""
        log_likelihood = np.einsum(
            "plv,lcv->pc", _one_hot(patterns), np.log(self.chances)
        )
        log_joint_bad, log_joint_good = (log_likelihood + np.log(self.class_shares)).T
        return np.exp(log_joint_good - np.logaddexp(log_joint_bad, log_joint_good))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        return np.einsum("lcc,c->l", self.chances, self.class_shares)


def _one_hot(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, :, None] == np.array([BAD, GOOD])).astype(np.float64)
