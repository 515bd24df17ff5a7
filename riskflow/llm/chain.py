"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of ``scores`` over items labelled 1, minus ``coupling`` for each
adjacent pair with different labels. Sequences are concatenated and processed as one batch; ``offsets``
marks where each one starts.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip scores to this magnitude to keep the odds finite. Beyond it, probabilities are effectively 0 or 1.
_MAX_LOG_ODDS = 60.0


class DenseFeatures:
    """A dense feature matrix with one row per item."""

    def __init__(self, values: np.ndarray):
        self.values, self.width = values, values.shape[1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self.values, weights)

    def totals(self, item_weights: np.ndarray) -> np.ndarray:
        return np.einsum("ij,i->j", self.values, item_weights)


class IndicatorFeatures:
    """Sparse binary features. Each row of ``indices`` holds one active feature index per item, below ``num_features``."""

    def __init__(self, indices: np.ndarray, num_features: int):
        self.slots, self.width = indices, num_features

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[self.slots].sum(axis=0, dtype=np.float64)

    def totals(self, item_weights: np.ndarray) -> np.ndarray:
        return sum(np.bincount(row, item_weights, self.width) for row in self.slots)


Features = DenseFeatures | IndicatorFeatures


class LinearChainCRF(NamedTuple):
    """The parameters of a fitted CRF."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: Features, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        return ForwardBackward(
            features.scores(self.weights) + self.bias, self.coupling, offsets
        ).marginals()


class ForwardBackward:
    """Forward-backward inference over all sequences, with messages represented as odds of label 1."""

    def __init__(self, scores: np.ndarray, coupling: float, offsets: np.ndarray):
        self.has_next = np.ones(len(scores), bool)
        self.has_next[offsets[offsets > 0] - 1] = False
        self._odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self._switch = np.where(
            self.has_next,
            math.exp(-np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
            1.0,
        )
        self._forward = _compute_messages(self._odds, self._switch) * self._odds
        self._backward = _compute_messages(
            self._odds[::-1], np.roll(self._switch, 1)[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        odds = self._forward * self._backward
        return odds / (1 + odds)

    def log_partition(self) -> float:
        return np.log1p(self._switch * self._forward).sum()

    def expected_switches(self) -> float:
        next_odds = np.roll(self._odds * self._backward, -1)
        switch_mass = self._switch * (self._forward + next_odds)
        return (switch_mass / (switch_mass + 1 + self._forward * next_odds))[
            self.has_next
        ].sum()


def fit_crf(
    features: Features,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    bias_penalty: float | None = None,
    max_iter: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional log-likelihood minus the L2 term ``penalty * ||parameters||^2 / 2``.

    If set, ``bias_penalty`` overrides ``penalty`` for the bias.
    """
    labels, penalties = labels.astype(np.float64), np.full(
        features.width + 2, float(penalty)
    )
    if bias_penalty is not None:
        penalties[-2] = bias_penalty

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = parameters[:-2], parameters[-2:].clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        scores = (features.scores(weights) + bias).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        messages = ForwardBackward(scores, coupling, offsets)
        num_switches = np.count_nonzero(
            (labels != np.roll(labels, -1)) & messages.has_next
        )
        residuals = messages.marginals() - labels
        loss = messages.log_partition() - _dot(scores, labels) + coupling * num_switches
        gradient = np.append(
            features.totals(residuals),
            [residuals.sum(), num_switches - messages.expected_switches()],
        )
        return (
            loss + _dot(penalties * parameters, parameters) / 2,
            gradient + penalties * parameters,
        )

    solution = _minimize_lbfgs(
        loss_and_gradient, np.zeros(features.width + 2), max_iter
    )
    return LinearChainCRF(solution[:-2], *solution[-2:].tolist())


def _compute_messages(odds: np.ndarray, switch_weights: np.ndarray) -> np.ndarray:
    """Compute the message, as odds, that each item receives from the preceding items.

    ``switch_weights`` holds the transition weight for a label change after each item. The recurrence is
    vectorized by splitting it into chunks. The first pass computes each chunk's mapping from incoming to
    outgoing odds; the second starts from each chunk's incoming odds and computes the per-item messages.
    """
    num_items = len(odds)
    chunk_size = math.isqrt(len(odds)) // 4 + 1
    padding = np.ones(-num_items % chunk_size)
    odds, switch_weights = (
        np.append(values, padding).reshape(-1, chunk_size).T.copy()
        for values in (odds, switch_weights)
    )

    numerator = np.array([[1.0], [0.0]])
    denominator = np.array([[0.0], [1.0]])
    for item_odds, switch_weight in zip(odds, switch_weights):
        numerator = numerator * item_odds
        numerator, denominator = (
            numerator + switch_weight * denominator,
            denominator + switch_weight * numerator,
        )
        scale = 1 / (denominator[0] + denominator[1])
        numerator = numerator * scale
        denominator = denominator * scale

    incoming_odds = [1.0]
    for a, b, c, d in zip(*numerator.tolist(), *denominator.tolist()):
        incoming_odds.append((a * incoming_odds[-1] + b) / (c * incoming_odds[-1] + d))

    messages = np.empty_like(odds)
    message = np.array(incoming_odds[:-1])
    for step, (item_odds, switch_weight) in enumerate(zip(odds, switch_weights)):
        messages[step], belief = message, message * item_odds
        message = (belief + switch_weight) / (1 + switch_weight * belief)
    return messages.T.ravel()[:num_items]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    loss, gradient = objective(parameters)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(parameters + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step = step / 2
        if loss - trial[0] <= 1e-6 * abs(loss):
            break
        if _dot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        parameters, (loss, gradient) = parameters + step, trial
    return parameters


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(1.0, math.sqrt(_dot(vector, vector)))
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, vector) / _dot(step, gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * _dot(step, gradient_delta) / _dot(gradient_delta, gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (
            alpha - _dot(gradient_delta, vector) / _dot(step, gradient_delta)
        )
    return vector


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product, so the fitted model does not depend on the number of CPU cores."""
    return float(np.einsum("i,i", left, right))
