"""Gradient descent for fitting small convex models on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) from zero weights with linear learning rate decay. The result is deterministic."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - rate * (1 - (step - 1) / steps) * direction
    return weights
