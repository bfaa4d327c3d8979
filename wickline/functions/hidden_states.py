"""Two-state Gaussian hidden Markov models, fitted to batches of sequences with Baum-Welch."""

from typing import NamedTuple

import numpy as np

# Transition pseudo-counts favour self-transitions to avoid spurious switches in short sequences.
_TRANSITION_PRIOR = np.array([[9.0, 1.0], [1.0, 9.0]])
_MIN_VARIANCE = 1e-4


class TwoStateHmmFit(NamedTuple):
    """Per-sequence fit: the posterior of the high-mean state at each step, and both state means."""

    p_high: np.ndarray
    low_mean: np.ndarray
    high_mean: np.ndarray


def fit_two_state_hmm(
    values: np.ndarray, lengths: np.ndarray, iterations: int = 20
) -> TwoStateHmmFit:
    """Fit one model per row of ``values``, with separate state means and a shared variance.

    NaN marks missing values and pads rows beyond their length. Each row must have at least one
    observation.
    """
    is_observed = ~np.isnan(values)[..., None]
    observations = np.nan_to_num(values)[..., None]
    transition_mask = np.arange(1, values.shape[1]) < lengths[:, None]

    variance = np.nanvar(values, axis=1)[:, None, None] + _MIN_VARIANCE
    means = np.nanmean(values, axis=1)[:, None, None] + np.sqrt(variance) * [-0.5, 1.0]
    transition_counts = np.broadcast_to(_TRANSITION_PRIOR, (len(values), 2, 2))
    for _ in range(iterations):
        neg_log_likelihood = np.where(
            is_observed, (observations - means) ** 2 / (2 * variance), 0.0
        )
        likelihood = np.exp(
            neg_log_likelihood.min(axis=2, keepdims=True) - neg_log_likelihood
        )
        posteriors, expected_transitions = _forward_backward(
            likelihood, _normalise(transition_counts)
        )

        weights = posteriors * is_observed + 1e-12 * is_observed
        means = (weights * observations).sum(axis=1, keepdims=True) / weights.sum(
            axis=1, keepdims=True
        )
        sum_squares = (weights * (observations - means) ** 2).sum(
            axis=(1, 2), keepdims=True
        )
        variance = sum_squares / is_observed.sum(axis=1, keepdims=True) + _MIN_VARIANCE
        transition_counts = _TRANSITION_PRIOR + np.einsum(
            "stij,st->sij", expected_transitions, transition_mask
        )

    mean_0, mean_1 = means[:, 0].T
    p_high = np.where(
        (mean_1 >= mean_0)[:, None], posteriors[..., 1], posteriors[..., 0]
    )
    return TwoStateHmmFit(
        p_high, np.minimum(mean_0, mean_1), np.maximum(mean_0, mean_1)
    )


def _forward_backward(
    likelihood: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior probabilities of each state and each transition at every step."""
    forward = _normalise(likelihood)
    backward = np.ones_like(likelihood)
    for step in range(1, likelihood.shape[1]):
        predicted = np.einsum("si,sij->sj", forward[:, step - 1], transition)
        forward[:, step] = _normalise(predicted * likelihood[:, step])
        next_evidence = likelihood[:, -step] * backward[:, -step]
        backward[:, -step - 1] = _normalise(
            np.einsum("sij,sj->si", transition, next_evidence)
        )
    future_evidence = (likelihood * backward)[:, 1:]
    joint = np.einsum("sti,sij,stj->stij", forward[:, :-1], transition, future_evidence)
    return _normalise(forward * backward), joint / joint.sum(axis=(2, 3), keepdims=True)


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
