"""Augmented Dickey-Fuller (ADF) test for a single series (Said and Dickey, 1984)."""

import numpy as np

# Critical values for the model with constant and trend, by sample size (Fuller, 1976).
PROBABILITIES = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)
CRITICAL_VALUES = {
    25: (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    50: (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    100: (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    250: (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    500: (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
    100000: (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33),
}

# Rank tolerance relative to the price norm. Smaller diagonal entries of R are rounding error.
_EPSILON = 1e-12


def adf_statistic(prices: np.ndarray, lags: int) -> float:
    """Return the lagged price's t-statistic, or NaN for too few rows or a singular or exact fit.

    With the lagged price as the last regressor, followed by the response, the statistic comes from
    the bottom-right block of R in a QR decomposition. This avoids the precision loss of the normal
    equations.
    """
    dof = len(prices) - 2 * lags - 4
    if dof < 1:
        return np.nan
    prices = prices / prices.max()
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(prices), lags + 1)
    trend = np.arange(len(diffs))
    columns = [np.ones(len(trend)), trend, diffs[:, :-1], prices[lags:-1], diffs[:, -1]]
    r_factor = np.linalg.qr(np.column_stack(columns), mode="r")
    if np.abs(r_factor.diagonal()).min() <= _EPSILON * np.linalg.norm(prices):
        return np.nan
    return (
        np.sign(r_factor[-2, -2])
        * r_factor[-2, -1]
        / abs(r_factor[-1, -1])
        * np.sqrt(dof)
    )


def adf_p_value(statistic: float, n_changes: int) -> float:
    """Interpolate the p-value by sample size and then by statistic, clipped to [0.01, 0.99]."""
    sizes = list(CRITICAL_VALUES)
    quantiles = [
        np.interp(n_changes, sizes, column) for column in zip(*CRITICAL_VALUES.values())
    ]
    return np.interp(statistic, quantiles, PROBABILITIES)
