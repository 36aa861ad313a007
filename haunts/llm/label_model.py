"""A generative label model that combines votes from noisy labeling functions (LFs) into a probabilistic label.

Given the latent label, each LF depends on at most one other. The dependency forest maximizes conditional mutual
information (Chow and Liu, 1968), so correlated LFs are not double-counted. The forest and the accuracies are learned
jointly by expectation-maximization (EM). Fitting needs only the frequency of each vote pattern, which is aggregated
in Spark. Ground-truth labels are optional but improve the estimates.
"""

from typing import NamedTuple

import numpy as np

# EM stops after MAX_ROUNDS iterations, or once the mean absolute change in the posteriors is within TOLERANCE.
MAX_ROUNDS, TOLERANCE = 1000, 1e-6

# Prior probability of a positive vote for each class, weighted as a pseudocount of one document per class.
_PRIOR_VOTE_RATES = np.array([0.002, 0.3])

# LFs whose conditional mutual information (in nats) is below this threshold are treated as independent. A spurious
# dependency would explain away some of the agreement due to the label, biasing the accuracies.
_MIN_MUTUAL_INFORMATION = 0.02


class LabelModel(NamedTuple):
    """A fitted label model. ``joint[y, j, a, k, b]`` is P(LF j votes a, LF k votes b | label y)."""

    balance: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def firing(self) -> np.ndarray:
        """The probability of a positive vote, per label and LF."""
        return np.einsum("yjj->yj", self.joint[:, :, 1, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that the label is 1 given a positive vote."""
        return self.balance[1] * self.firing[1] / (self.balance @ self.firing)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs after conditioning on the label."""
        covariance = (
            self.joint[:, :, 1, :, 1]
            - self.firing[:, :, None] * self.firing[:, None, :]
        )
        pooled = np.tensordot(self.balance, covariance, 1)
        return pooled / np.sqrt(np.outer(pooled.diagonal(), pooled.diagonal()))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(int)
        lf_indices = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, lf_indices, votes, self.parents, parent_votes]
        parent_marginals = self.joint[
            :, self.parents, parent_votes, self.parents, parent_votes
        ]
        conditional_probs = np.where(
            self.parents == lf_indices, joint_probs, joint_probs / parent_marginals
        )
        log_joint = np.log(self.balance)[:, None] + np.log(conditional_probs).sum(
            axis=2
        )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by EM on rows of boolean ``votes``, weighted by ``counts``. ``labels`` is NaN where unknown."""
    is_unlabeled = np.isnan(labels)
    posteriors = 1 - 0.99 * 0.4 ** votes.sum(axis=1)
    for _ in range(MAX_ROUNDS):
        soft_labels = np.where(is_unlabeled, posteriors, labels)
        model = _maximize_likelihood(
            votes, counts * np.array([1 - soft_labels, soft_labels])
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(votes)
        if counts @ abs(posteriors - prev_posteriors) <= TOLERANCE * counts.sum():
            break
    return model


def _maximize_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, where ``weights`` holds the expected count of each row of votes under each label."""
    n_lfs = votes.shape[1]
    one_hot_votes = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * n_lfs).astype(float)
    )
    pair_counts = np.array(
        [one_hot_votes.T * weight @ one_hot_votes for weight in weights]
    ).reshape(2, n_lfs, 2, n_lfs, 2)
    prior = np.column_stack([1 - _PRIOR_VOTE_RATES, _PRIOR_VOTE_RATES])
    identity = np.eye(n_lfs)
    pseudocounts = np.einsum("ya,yb,jk->yjakb", prior, prior, 1 - identity)
    pseudocounts += np.einsum("ya,ab,jk->yjakb", prior, np.eye(2), identity)
    class_totals = weights.sum(axis=1) + 1
    class_balance = class_totals / class_totals.sum()
    joint = (pair_counts + pseudocounts) / class_totals.reshape(2, 1, 1, 1, 1)

    marginals = np.einsum("yjaja->yja", joint)
    pointwise_mi = np.log(
        np.maximum(joint, 1e-300) / np.einsum("yja,ykb->yjakb", marginals, marginals)
    )
    return LabelModel(
        class_balance,
        joint,
        _maximum_spanning_forest(
            np.einsum("y,yjakb->jk", class_balance, joint * pointwise_mi)
        ),
    )


def _maximum_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the forest that maximizes total mutual information. A root is its own parent."""
    parents = np.zeros(len(mutual_info), int)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child] = (
            parent if mutual_info[parent, child] >= _MIN_MUTUAL_INFORMATION else child
        )
        visited[child] = True
    return parents
