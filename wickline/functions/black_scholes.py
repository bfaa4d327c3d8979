"""Vectorized implied volatility of European options, assuming no interest or dividends."""

import math

import numpy as np

from wickline.functions.normal import normal_cdf

MAX_VOLATILITY = 5.0

# Implied volatility is unreliable for time values below this threshold.
MIN_TIME_VALUE = 0.001

_TOLERANCE = 1e-13
_MAX_ITERATIONS = 200


def time_value(
    spot: np.ndarray, strike: np.ndarray, total_vol: np.ndarray
) -> np.ndarray:
    """Return the Black-Scholes price minus intrinsic value.

    ``total_vol`` is ``volatility * sqrt(years)``. By put-call parity, the result is the same for a
    call and a put, and equals the price of whichever is out of the money.
    """
    min_price = np.minimum(spot, strike)
    max_price = np.maximum(spot, strike)
    d1 = np.log(min_price / max_price) / total_vol + total_vol / 2
    return min_price * normal_cdf(d1) - max_price * normal_cdf(d1 - total_vol)


def implied_volatility(
    premium: np.ndarray, spot: np.ndarray, strike: np.ndarray, years: np.ndarray
) -> np.ndarray:
    """Return the annualized volatility at which ``time_value`` equals ``premium``, or NaN if none."""
    sqrt_years = np.sqrt(years)
    max_total_vol = MAX_VOLATILITY * sqrt_years
    solvable = (premium >= MIN_TIME_VALUE) & (
        premium <= time_value(spot, strike, max_total_vol)
    )
    total_vol = np.full(len(premium), np.nan)
    total_vol[solvable] = _solve_newton_bisection(
        *(values[solvable] for values in (premium, spot, strike, max_total_vol))
    )
    return total_vol / sqrt_years


def _solve_newton_bisection(
    premium: np.ndarray, spot: np.ndarray, strike: np.ndarray, max_total_vol: np.ndarray
) -> np.ndarray:
    """Solve for total volatility using Newton's method on the log price.

    Falls back to bisection when a Newton step leaves the bracket.
    """
    low = np.zeros_like(max_total_vol)
    high = max_total_vol.copy()
    guess = max_total_vol / 16
    unconverged = np.arange(len(premium))
    for _ in range(_MAX_ITERATIONS):
        if not len(unconverged):
            break
        current = guess[unconverged]
        target = premium[unconverged]
        price = time_value(spot[unconverged], strike[unconverged], current)
        low[unconverged] = lower = np.where(price < target, current, low[unconverged])
        high[unconverged] = upper = np.where(price < target, high[unconverged], current)
        with np.errstate(all="ignore"):
            slope = _vega(spot[unconverged], strike[unconverged], current) / price
            newton_guess = current - np.log(price / target) / slope
        in_bracket = (
            (newton_guess >= lower) & (newton_guess <= upper) & (newton_guess > 0)
        )
        guess[unconverged] = updated = np.where(
            in_bracket, newton_guess, (lower + upper) / 2
        )
        unconverged = unconverged[np.abs(updated - current) > _TOLERANCE]
    return guess


def _vega(spot: np.ndarray, strike: np.ndarray, total_vol: np.ndarray) -> np.ndarray:
    d1 = np.log(spot / strike) / total_vol + total_vol / 2
    return spot * np.exp(-(d1**2) / 2) / math.sqrt(2 * math.pi)
