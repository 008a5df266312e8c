"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_parameters: np.ndarray,
    steps: int,
    rate: float,
    lowest=-np.inf,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping parameters below at `lowest`."""
    parameters = initial_parameters.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters = np.maximum(
            parameters - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
