"""Gradient descent utilities shared by the two classifiers."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba) for named arrays. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Mapping[str, np.ndarray], rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(
        self,
        gradients: Mapping[str, np.ndarray],
        beta1: float = 0.8,
        beta2: float = 0.95,
    ) -> None:
        """Apply one gradient update to the parameters in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += (1 - beta1) * (gradient - self._means[name])
            self._squares[name] += (1 - beta2) * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - beta1**self._taken)
            rms = np.sqrt(self._squares[name] / (1 - beta2**self._taken))
            self._parameters[name][...] -= learning_rate * mean / (rms + 1e-8)
