"""A linear-chain conditional random field with two states (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: they are concatenated, and ``lengths`` gives the length of each.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cytospark.llm.ragged import counts_to_offsets, concat_ranges

MAX_ITERATIONS = 60
TOLERANCE = 1e-5


class ChainModel(NamedTuple):
    """``weights`` score state 1 against state 0; ``transitions[a, b]`` scores b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> "ChainModel":
        """Maximise the L2-regularised likelihood with at most ``MAX_ITERATIONS`` L-BFGS steps."""

        def unpack_params(params: np.ndarray) -> ChainModel:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack_params(params).loss(features, labels, lengths)
            return (
                loss + l2_penalty * (params @ params) / 2,
                gradient + l2_penalty * params,
            )

        return unpack_params(
            _minimise_lbfgs(objective, np.zeros(features.shape[1] + 4))
        )

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of state 1 at each position, given emission scores."""
        forward, backward = self._messages(emissions, lengths)
        return _sigmoid(forward + emissions + backward)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then transitions)."""
        emissions = features @ self.weights
        forward, backward = self._messages(emissions, lengths)
        non_initial = np.flatnonzero(concat_ranges(0, lengths))
        transition_logits = self.transitions[:, 1] - self.transitions[:, 0]

        # Markov property: given the sequence's features, each state depends only on the previous one.
        suffix_logits = emissions + backward
        logits = suffix_logits.copy()
        logits[non_initial] += transition_logits[labels[non_initial - 1]]
        loss = np.logaddexp(0, np.where(labels, -logits, logits)).sum()

        marginals = _sigmoid(forward + suffix_logits)
        prev_marginals = np.stack(
            [1 - marginals[non_initial - 1], marginals[non_initial - 1]]
        )
        expected_to_one = (
            prev_marginals
            * _sigmoid(suffix_logits[non_initial] + transition_logits[:, None])
        ).sum(axis=1)
        expected = np.column_stack(
            [prev_marginals.sum(axis=1) - expected_to_one, expected_to_one]
        ).ravel()
        observed = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        return loss, np.concatenate(
            [(marginals - labels) @ features, expected - observed]
        )

    def _messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        backward = _forward_pass(emissions[::-1], lengths[::-1], self.transitions.T)
        return _forward_pass(emissions, lengths, self.transitions), backward[::-1]


def _forward_pass(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each position's forward message: the log-odds of state 1 from earlier positions."""
    (t00, t01), (t10, t11) = transitions
    messages = np.zeros(len(emissions))
    offsets = counts_to_offsets(lengths)
    positions, ends = offsets[:-1], offsets[1:]
    while (active := positions + 1 < ends).any():
        positions, ends = positions[active], ends[active]
        logits = messages[positions] + emissions[positions]
        positions = positions + 1
        messages[positions] = np.logaddexp(logits + t11, t01) - np.logaddexp(
            logits + t10, t00
        )
    return messages


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective by L-BFGS with backtracking (Nocedal, 1980)."""
    history = deque(maxlen=20)
    value, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(1.0, np.linalg.norm(gradient))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if -gradient @ direction <= TOLERANCE * max(value, 1.0):
            break
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params
