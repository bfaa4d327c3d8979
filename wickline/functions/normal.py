"""Vectorized standard normal CDF, accurate to full precision even in the far tails."""

import math

import numpy as np

# Below this bound, use the Taylor series of erf(x) / x in powers of x * x.
_SERIES_BOUND = 0.5
_SERIES_COEFFICIENTS = [
    2 / math.sqrt(math.pi) * (-1) ** n / math.factorial(n) / (2 * n + 1)
    for n in range(14)
]
# Step size and nodes of the trapezoidal rule for erfc, whose error is exp(-(pi / step) ** 2).
_STEP = 0.5
_NODES = [(n * _STEP) ** 2 for n in range(1, 14)]


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Return the probability that a standard normal variable is at most ``x``."""
    tail = _erfc(np.minimum(np.abs(x) / math.sqrt(2), 30)) / 2
    return np.where(x < 0, tail, 1 - tail)


def _erfc(x: np.ndarray) -> np.ndarray:
    """Compute erfc for ``x >= 0`` by the pole-corrected trapezoidal rule (Matta and Reichel, 1971)."""
    clamped = np.maximum(x, _SERIES_BOUND)
    squared = clamped * clamped
    total = 1 / (2 * squared) + sum(
        math.exp(-node) / (node + squared) for node in _NODES
    )
    pole_correction = np.where(
        clamped < math.pi / _STEP, 2 / np.expm1(2 * math.pi / _STEP * clamped), 0
    )
    trapezoid_approx = (
        2 * _STEP / math.pi * clamped * np.exp(-squared) * total - pole_correction
    )
    taylor_approx = 1 - x * np.polynomial.polynomial.polyval(
        x * x, _SERIES_COEFFICIENTS
    )
    return np.where(x < _SERIES_BOUND, taylor_approx, trapezoid_approx)
