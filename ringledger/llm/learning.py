"""Shared training utilities for the small neural networks: optimizer and embedding gradients."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            if name not in self._moments:
                self._moments[name] = np.zeros_like(gradient), np.zeros_like(gradient)
            exp_avg, exp_avg_sq = self._moments[name]
            # The 1e-20 terms keep unused weights' moments from decaying into slow subnormal floats.
            exp_avg += 0.1 * (gradient + 1e-20 - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient + 1e-20 - exp_avg_sq)
            self._weights[name] -= (
                np.float32(lr) * exp_avg / (np.sqrt(exp_avg_sq) + 1e-7)
            )


def scatter_add_rows(
    indices: np.ndarray, vectors: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum ``vectors`` into a matrix of ``n_rows`` rows at the given row ``indices``."""
    width = vectors.shape[1]
    sums = np.zeros(n_rows * width, vectors.dtype)
    np.add.at(
        sums,
        (indices[:, None] * np.intp(width) + np.arange(width)).ravel(),
        vectors.ravel(),
    )
    return sums.reshape(n_rows, width)


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))
