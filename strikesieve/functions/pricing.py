"""Black-Scholes pricing of European options, assuming zero interest rates and no dividends."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_VOLATILITY, MAX_VOLATILITY = 0.01, 5.0
# Enough iterations to converge even if every Newton step falls back to bisection.
_MAX_STEPS, _TOLERANCE = 100, 1e-13
# Beyond this, the complementary error function underflows a double.
_ERFC_LIMIT = 26.0
# erfc(x) * exp(x * x) is smooth in 2 / (2 + x), so a polynomial in that variable is accurate to about 13 digits.
_SCALED_ERFC = np.polynomial.Chebyshev.interpolate(
    lambda points: [math.erfc(x) * math.exp(x * x) for x in 2 / points - 2],
    24,
    domain=[2 / (2 + _ERFC_LIMIT), 1],
)


def payoff(stock_price: str, strike: str) -> Column:
    """Return the option's payoff at `stock_price`, as a call or put according to the `type` column."""
    return F.expr(
        f"greatest(if(type = 'Call', {stock_price} - {strike}, {strike} - {stock_price}), 0)"
    )


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    z = np.abs(x) / math.sqrt(2)
    tail = _SCALED_ERFC(2 / (2 + np.minimum(z, _ERFC_LIMIT))) * np.exp(-(z**2)) / 2
    return np.where(x < 0, tail, 1 - tail)


def time_value(
    price: np.ndarray, strike: np.ndarray, total_vol: np.ndarray
) -> np.ndarray:
    """Return the value above intrinsic, which is equal for calls and puts. `total_vol` is volatility * sqrt(years)."""
    low = np.minimum(price, strike)
    high = np.maximum(price, strike)
    d1 = np.log(low / high) / total_vol + total_vol / 2
    return low * _normal_cdf(d1) - high * _normal_cdf(d1 - total_vol)


def _solve_implied_volatility(
    price: np.ndarray, strike: np.ndarray, years: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Run Newton's method with a bisection fallback. Rows converge independently, so batching doesn't affect results."""
    sqrt_years = np.sqrt(years)
    volatility = np.full(len(target), np.nan)
    min_value, max_value = (
        time_value(price, strike, limit * sqrt_years)
        for limit in (MIN_VOLATILITY, MAX_VOLATILITY)
    )
    active = np.flatnonzero((min_value <= target) & (target <= max_value))
    low, guess, high = (
        np.full(len(active), value) for value in (MIN_VOLATILITY, 0.5, MAX_VOLATILITY)
    )
    for _ in range(_MAX_STEPS):
        total_vol = guess * sqrt_years[active]
        residual = time_value(price[active], strike[active], total_vol) - target[active]
        d1 = np.log(price[active] / strike[active]) / total_vol + total_vol / 2
        vega = (
            price[active]
            * sqrt_years[active]
            * np.exp(-(d1**2) / 2)
            / math.sqrt(2 * math.pi)
        )
        low = np.where(residual < 0, guess, low)
        high = np.where(residual < 0, high, guess)
        newton = guess - residual / vega
        volatility[active] = np.where(
            (low < newton) & (newton < high) | (newton == guess),
            newton,
            (low + high) / 2,
        )
        unconverged = np.abs(volatility[active] - guess) > _TOLERANCE
        if not unconverged.any():
            break
        active, low, high = active[unconverged], low[unconverged], high[unconverged]
        guess = volatility[active]
    return volatility


def implied_volatility(
    price: Column | str, strike: Column | str, years: Column, target: Column
) -> Column:
    """Return the annualized volatility whose time value is `target`; null for null inputs or no solution in range."""

    @F.pandas_udf("double")
    def solve(
        price: pd.Series, strike: pd.Series, years: pd.Series, target: pd.Series
    ) -> pd.Series:
        with np.errstate(all="ignore"):
            return pd.Series(
                _solve_implied_volatility(
                    *(
                        values.to_numpy(float)
                        for values in (price, strike, years, target)
                    )
                )
            )

    return solve(price, strike, years, target)
