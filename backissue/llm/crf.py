"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

All chains are concatenated into flat arrays. With two labels, each forward-backward message is a
single log-odds value, so each time step is one array operation across all chains.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-item marginals for label 1, expected transition counts, and log Z summed over chains."""

    marginals: np.ndarray
    pair_counts: np.ndarray
    log_partition: float


class Chains:
    """Index arrays for a batch of concatenated chains with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        positions = (
            np.arange(len(self.owner)) - (np.cumsum(lengths) - lengths)[self.owner]
        )
        self.followers = np.flatnonzero(positions)
        self._steps = np.split(
            np.argsort(positions), np.cumsum(np.bincount(positions))[:-1]
        )[1:]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, len(self.lengths))

    def posterior(self, emissions: np.ndarray, transitions: np.ndarray) -> Posterior:
        """Run forward-backward. ``emissions`` holds the label 1 score minus the label 0 score."""
        forward = emissions.astype(float)
        backward = np.zeros(len(emissions))
        for indices in self._steps:
            forward[indices] += _compute_message(forward[indices - 1], transitions)
        for indices in reversed(self._steps):
            backward[indices - 1] = _compute_message(
                backward[indices] + emissions[indices], transitions.T
            )

        prev_logits = forward[self.followers - 1]
        next_logits = (emissions + backward)[self.followers]
        pairwise = (
            np.stack(
                [0 * next_logits, next_logits, prev_logits, prev_logits + next_logits],
                axis=1,
            )
            + transitions.ravel()
        )
        pairwise = np.exp(
            pairwise - np.logaddexp.reduce(pairwise, axis=1, keepdims=True)
        )
        final_logits = np.delete(forward, self.followers - 1)
        log_partition = (
            np.logaddexp(transitions[0, 0], prev_logits + transitions[1, 0]).sum()
            + np.logaddexp(0, final_logits).sum()
        )
        marginals = np.exp(-np.logaddexp(0, -forward - backward))
        return Posterior(marginals, pairwise.sum(axis=0).reshape(2, 2), log_partition)


def fit(
    features: np.ndarray, labels: np.ndarray, chains: Chains, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the feature weights and 2 x 2 transition matrix by L2-regularized maximum likelihood."""
    labels = labels.astype(int)
    pair_counts = np.bincount(
        2 * labels[chains.followers - 1] + labels[chains.followers], minlength=4
    )
    observed = np.concatenate([labels @ features, pair_counts])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = chains.posterior(features @ params[:-4], params[-4:].reshape(2, 2))
        expected = np.concatenate(
            [posterior.marginals @ features, posterior.pair_counts.ravel()]
        )
        loss = (
            posterior.log_partition
            - observed @ params
            + l2_penalty * params @ params / 2
        )
        return loss, expected - observed + l2_penalty * params

    best_params = _minimize(loss_and_gradient, np.zeros(len(observed)))
    return best_params[:-4], best_params[-4:].reshape(2, 2)


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    (t00, t01), (t10, t11) = transitions
    return np.logaddexp(t01, log_odds + t11) - np.logaddexp(t00, log_odds + t10)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with backtracking line search.

    ``objective`` must return both the loss and its gradient.
    """
    loss, gradient = objective(params)
    identity = inv_hessian = np.eye(len(params))
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-6:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := gradient_delta @ step) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inv_hessian = (
            projection @ inv_hessian @ projection.T + np.outer(step, step) / curvature
        )
    return params
