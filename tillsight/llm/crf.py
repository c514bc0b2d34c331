"""A linear-chain conditional random field (CRF) that tags tokens as outside (0) or inside (1) a span.

A sequence's score is the sum of its transition weights and the feature weights of its inside tokens. Each sequence
starts from an implicit outside tag. Sequences are batched by concatenation, and the first token of each ignores
the preceding tag.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

_MAX_SCORE = 50.0


def _normalise(values: np.ndarray) -> np.ndarray:
    """Normalise each token's vector or matrix to sum to 1. The last axis indexes tokens."""
    return values / values.sum(axis=tuple(range(values.ndim - 1)))


def forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages into each position, given ``potentials[previous tag, tag, token]``.

    Multiplies adjacent potentials in pairs, recurses on the half-length chain, then fills in the messages within
    each pair. This is equivalent to the standard recursion but takes a logarithmic number of array operations.
    """
    length = potentials.shape[2]
    if length <= 1:
        return np.full((2, length), 0.5), np.full((2, length), 0.5)
    if length % 2:
        potentials = np.concatenate([potentials, np.eye(2)[:, :, None]], axis=2)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    alpha, beta = np.empty((2, *potentials.shape[1:]))
    alpha[:, 0::2], beta[:, 1::2] = forward_backward(
        _normalise(left[:, :1] * right[0] + left[:, 1:] * right[1])
    )
    alpha[:, 1::2] = _normalise(alpha[0, 0::2] * left[0] + alpha[1, 0::2] * left[1])
    beta[:, 0::2] = _normalise(
        right[:, 0] * beta[0, 1::2] + right[:, 1] * beta[1, 1::2]
    )
    return alpha[:, :length], beta[:, :length]


def _posterior(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's pairwise tag marginals and its factor of the partition function."""
    potentials = np.repeat(
        np.exp(transitions.clip(-_MAX_SCORE, _MAX_SCORE))[:, :, None],
        len(scores),
        axis=2,
    )
    potentials[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    starts = np.flatnonzero(is_start)
    potentials[1][:, starts] = potentials[0][:, starts]
    alpha, beta = forward_backward(potentials)
    potentials *= alpha[:, None]
    return _normalise(potentials * beta), potentials.sum(axis=(0, 1))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS from the origin. `objective` returns the value and gradient."""
    x = np.zeros(size)
    value, grad = objective(x)
    history: deque = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1.0, np.linalg.norm(grad))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while True:
            if -(grad @ direction) < 1e-5 * max(1.0, abs(value)):
                return x
            new_value, new_grad = objective(x + direction)
            if new_value <= value + 1e-4 * (grad @ direction):
                break
            direction /= 2
        history.append((direction, new_grad - grad))
        x = x + direction
        value = new_value
        grad = new_grad
    return x


@dataclass(frozen=True)
class Crf:
    """A CRF model with weights for hashed features and for the transitions ``[previous tag, tag]``.

    Tokens are passed as `type_ids`, which index the rows of `features`, and `is_start`, which marks the first token
    of each sequence.
    """

    weights: pd.Series
    bias: float
    transitions: np.ndarray

    def marginals(
        self, features: np.ndarray, type_ids: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its full sequence."""
        weights = (
            self.weights.reindex(features.ravel(), fill_value=0.0)
            .to_numpy()
            .reshape(features.shape)
        )
        pair_marginals, _ = _posterior(
            (weights.sum(axis=1) + self.bias)[type_ids], self.transitions, is_start
        )
        return pair_marginals[0, 1] + pair_marginals[1, 1]

    @classmethod
    def never_inside(cls) -> Crf:
        """Return a fallback model that tags every token as outside, for when there are no labelled spans."""
        return cls(
            pd.Series([], pd.Index([], np.uint64), float), -_MAX_SCORE, np.zeros((2, 2))
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        type_ids: np.ndarray,
        is_start: np.ndarray,
        tags: np.ndarray,
        sample_weight: np.ndarray,
        penalty: float = 0.3,
    ) -> Crf:
        """Fit by maximum likelihood with an L2 penalty. `sample_weight` must be constant within each sequence."""
        used_types, type_ids = np.unique(type_ids, return_inverse=True)
        feature_ids, feature_hashes = pd.factorize(features[used_types].ravel())
        feature_ids = feature_ids.reshape(len(used_types), features.shape[1])
        tags = tags.astype(np.int64)
        observed = np.bincount(
            2 * np.where(is_start, 0, np.roll(tags, 1)) + tags, sample_weight, 4
        ).reshape(2, 2)
        start_weight = sample_weight * is_start
        non_start_weight = sample_weight * ~is_start

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            type_totals = np.bincount(type_ids, values, len(used_types))
            return np.bincount(
                feature_ids.ravel(),
                np.repeat(type_totals, feature_ids.shape[1]),
                len(feature_hashes),
            )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            transitions = params[:4].reshape(2, 2)
            bias = params[4]
            weights = params[5:]
            scores = (weights[feature_ids].sum(axis=1) + bias)[type_ids]
            pair_marginals, normalisers = _posterior(scores, transitions, is_start)
            expected = np.einsum("ijt,t->ij", pair_marginals, non_start_weight)
            expected[0] += np.einsum("ijt,t->j", pair_marginals, start_weight)
            residuals = sample_weight * (
                pair_marginals[0, 1] + pair_marginals[1, 1] - tags
            )
            grad = np.concatenate(
                [
                    (expected - observed).ravel(),
                    [residuals.sum()],
                    sum_by_feature(residuals),
                ]
            )
            gold_scores = tags * scores.clip(-_MAX_SCORE, _MAX_SCORE)
            value = (sample_weight * (np.log(normalisers) - gold_scores)).sum() - (
                observed * transitions
            ).sum()
            return value + penalty / 2 * params @ params, grad + penalty * params

        # Frequent features have much larger gradients than rare ones, so precondition by feature count.
        scale = (
            1 + np.concatenate([np.full(5, tags.sum()), sum_by_feature(tags)]) / 100
        ) ** -0.5

        def rescaled_loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            value, grad = loss(x * scale)
            return value, grad * scale

        best_params = minimise(rescaled_loss, len(scale)) * scale
        return cls(
            pd.Series(best_params[5:], feature_hashes),
            best_params[4],
            best_params[:4].reshape(2, 2),
        )
