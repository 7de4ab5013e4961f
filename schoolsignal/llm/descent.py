"""Gradient descent utilities for the small models in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self.rate, self._steps = learning_rate, 0
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self.rate
            * (1 - SQUARE_DECAY**self._steps) ** 0.5
            / (1 - MEAN_DECAY**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
