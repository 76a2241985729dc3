"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def adam(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
    penalty: float,
) -> Parameters:
    """Minimise a loss plus an L2 ``penalty`` using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    parameters = dict(parameters)
    first_moments = dict.fromkeys(parameters, 0.0)
    second_moments = dict.fromkeys(parameters, 0.0)
    for step in range(1, steps + 1):
        for name, grad in gradient_fn(parameters).items():
            grad = grad + penalty * parameters[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            parameters[name] = (
                parameters[name] - rate * (1 - (step - 1) / steps) * direction
            )
    return parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
