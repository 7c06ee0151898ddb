"""Gradient descent for the small text classifiers."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``n_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._n_steps = n_steps
        self._step = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to every parameter."""
        step_size = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        step_size *= (1 - 0.99**self._step) ** 0.5 / (1 - 0.9**self._step)
        for param, grad, exp_avg, exp_avg_sq in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
