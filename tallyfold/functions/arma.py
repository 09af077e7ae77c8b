"""Batched exact Gaussian maximum likelihood estimation for ARMA models of given orders.

The model is z(t) = sum of ar(i) * z(t-i) + e(t) + sum of ma(j) * e(t-j), with z = value - mu.
Every array has one row per fit. Rows are computed independently, and their shape depends only on
that fit's series and order, so results are exactly reproducible regardless of batch composition.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Minimum modulus allowed for the roots of the fitted AR and MA polynomials.
ROOT_MARGIN = 1.01

# The impulse response is negligible after this many steps, even at the root margin.
_MAX_IMPULSE_RESPONSE_LENGTH = 4096
# Maximum optimizer iterations before a fit is reported as not converged.
_PATIENCE = 5000
_FINITE_DIFFERENCE_STEP = 1e-7
_LOGLIK_TOLERANCE = 1e-4
_CHUNK = 32
_PADDING = 256
_VALUES_PER_BATCH = 100_000


def fit_arma(
    series: Sequence[np.ndarray], p: np.ndarray, q: np.ndarray, with_mean: np.ndarray
) -> list[dict]:
    """Fit one model per series. ``loglik`` is NaN for a series with no residual variance.

    ``on_margin`` flags fits that hit the ``ROOT_MARGIN`` boundary instead of an interior maximum.
    ``converged`` is false if the optimizer reached its iteration limit.
    """
    rows_by_shape = defaultdict(list)
    fits = [None] * len(series)
    for row, values in enumerate(series):
        rows_by_shape[
            len(values) + -len(values) % _PADDING, max(p[row], q[row], 1)
        ].append(row)
    for (length, _), group in rows_by_shape.items():
        batch_size = _VALUES_PER_BATCH // length + 1
        for rows in (
            group[i : i + batch_size] for i in range(0, len(group), batch_size)
        ):
            batch_series = [series[row] for row in rows]
            batch_fits = _fit_batch(
                batch_series, length, p[rows], q[rows], with_mean[rows]
            )
            for row, fields in zip(rows, zip(*batch_fits.values())):
                fits[row] = dict(zip(batch_fits, fields))
    return fits


def _fit_batch(
    series: Sequence[np.ndarray],
    length: int,
    p: np.ndarray,
    q: np.ndarray,
    with_mean: np.ndarray,
) -> dict[str, Sequence]:
    lengths = np.array([len(values) for values in series])
    means = np.array([values.mean() for values in series]) * with_mean
    padded = np.zeros((len(series), length))
    for row, values in enumerate(series):
        padded[row, : len(values)] = values - means[row]
    free_mask = (
        np.arange(max(p.max(), q.max(), 1)) < np.column_stack([p, q])[:, :, None]
    )

    def evaluate(rows: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, ...]:
        return _profile_log_likelihood(
            padded[rows],
            lengths[rows],
            with_mean[rows],
            *_angles_to_coefficients(angles),
        )

    def loss(rows: np.ndarray, angles: np.ndarray) -> np.ndarray:
        return (
            -evaluate(rows, angles.reshape(len(rows), *free_mask.shape[1:]))[0]
            / lengths[rows]
        )

    with np.errstate(all="ignore"):
        start = np.zeros(free_mask.shape)
        # The MA(1) likelihood often has two maxima, so initialize those fits by grid search.
        (ma1_rows,) = np.nonzero((p == 0) & (q == 1))
        grid = np.linspace(-1.5, 1.5, 21)
        candidates = free_mask[ma1_rows, None] * grid[:, None, None]
        losses = loss(np.repeat(ma1_rows, len(grid)), candidates).reshape(
            len(ma1_rows), len(grid)
        )
        start[ma1_rows, 1, 0] = grid[losses.argmin(axis=1)]

        flat_shape = (len(series), -1)
        tolerance = _LOGLIK_TOLERANCE / lengths
        angles, converged = _minimize(
            loss, start.reshape(flat_shape), free_mask.reshape(flat_shape), tolerance
        )
        angles = angles.reshape(free_mask.shape)
        loglik, mu, sigma2 = evaluate(np.arange(len(series)), angles)

    ar, ma = _angles_to_coefficients(angles)
    zero_variance = with_mean & np.array(
        [values.min() == values.max() for values in series]
    )
    return {
        "ar": [row[:order] for row, order in zip(ar.tolist(), p)],
        "ma": [row[:order] for row, order in zip(ma.tolist(), q)],
        "mu": np.where(with_mean, means + mu, np.nan),
        "sigma2": sigma2,
        "loglik": np.where(np.isfinite(loglik) & ~zero_variance, loglik, np.nan),
        "on_margin": (np.abs(np.sin(angles)) > 0.999).any(axis=(1, 2)),
        "converged": converged,
    }


def _angles_to_coefficients(angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map unconstrained angles to stationary AR and invertible MA via partial autocorrelations."""
    coeffs = np.sin(angles)
    for lag in range(1, angles.shape[2]):
        coeffs[:, :, :lag] -= coeffs[:, :, lag, None] * coeffs[:, :, lag - 1 :: -1]
    coeffs /= ROOT_MARGIN ** np.arange(1, angles.shape[2] + 1)
    return coeffs[:, 0], -coeffs[:, 1]


def _profile_log_likelihood(
    values: np.ndarray,
    lengths: np.ndarray,
    with_mean: np.ndarray,
    ar: np.ndarray,
    ma: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's profile log-likelihood and the mean and noise variance that maximize it.

    Residuals are computed with presample values set to zero. They are linear in the unknown
    initial state, which is then integrated out (Ljung and Box, 1979).
    """
    (batch_size, n), order = values.shape, ar.shape[1]
    signals = np.zeros((batch_size, 2, n))
    signals[:, 0], signals[:, 1, 0] = values, 1
    filtered = np.zeros((batch_size, 2, order + n))
    filtered[:, :, order:] = _invert_moving_average(signals, ma)
    lagged = sliding_window_view(filtered, n, axis=2)[:, :, ::-1]

    # Rows hold the residuals of the series, a unit mean, and each element of the initial state.
    residuals = np.empty((batch_size, order + 2, n))
    residuals[:, :2], residuals[:, 2:] = lagged[:, :, 0], lagged[:, 1, :order]
    for lag in range(order):
        residuals[:, :2] -= ar[:, lag, None, None] * lagged[:, :, lag + 1]
    residuals[:, 1] = residuals[:, 1].cumsum(axis=1)
    np.copyto(residuals, 0, where=np.arange(n) >= lengths[:, None, None])
    cross_products = residuals[:, 2:] @ residuals.mT

    # Squaring the corrected residuals preserves precision even for a near-perfect fit.
    prior_cov = _state_covariance(ar, ma)
    system_matrix = np.eye(order) + cross_products[:, :, 2:] @ prior_cov
    weights = np.linalg.solve(system_matrix, cross_products[:, :, :2])
    state = weights.mT @ prior_cov
    corrected = residuals[:, :2] - state @ residuals[:, 2:]
    sum_squares = corrected @ corrected.mT + state @ weights
    mu = np.where(with_mean, sum_squares[:, 0, 1] / sum_squares[:, 1, 1], 0)
    sigma2 = (sum_squares[:, 0, 0] - mu * sum_squares[:, 0, 1]) / lengths
    deviance = lengths * (np.log(2 * np.pi * sigma2) + 1) + np.log(
        np.linalg.det(system_matrix)
    )
    return -deviance / 2, mu, sigma2


def _invert_moving_average(signals: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Apply each model's inverse MA filter along the last axis, in chunks of time steps."""
    (batch_size, n_signals, n), order = signals.shape, ma.shape[1]
    impulse_response = np.zeros((batch_size, 2 * _CHUNK + order))
    impulse_response[:, _CHUNK] = 1
    for t in range(_CHUNK, 2 * _CHUNK):
        impulse_response[:, t + 1 : t + 1 + order] -= ma * impulse_response[:, t, None]
    inverse = sliding_window_view(impulse_response, _CHUNK, axis=1)[
        :, _CHUNK:0:-1
    ].copy()
    # Contribution of each trailing value in a chunk to the next chunk.
    boundary_coeffs = np.zeros((batch_size, order, _CHUNK))
    for i in range(order):
        boundary_coeffs[:, i, : i + 1] = ma[:, order - 1 - i :]
    carry_matrix = boundary_coeffs @ inverse

    chunks = signals.reshape(batch_size, n_signals * n // _CHUNK, _CHUNK)
    filtered = (chunks @ inverse).reshape(signals.shape)
    for t in range(_CHUNK, n, _CHUNK):
        filtered[:, :, t : t + _CHUNK] -= filtered[:, :, t - order : t] @ carry_matrix
    return filtered


def _state_covariance(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Return the stationary covariance of the initial state, assuming unit noise variance."""
    transition = np.tile(np.eye(ar.shape[1], k=1), (len(ar), 1, 1))
    transition[:, :, 0] = ar
    covariance = (ar + ma)[:, :, None] * (ar + ma)[:, None, :]
    # Doubling algorithm: each iteration covers twice as many lags.
    for _ in range(_MAX_IMPULSE_RESPONSE_LENGTH.bit_length() - 1):
        covariance = covariance + transition @ covariance @ transition.mT
        transition = transition @ transition
    return covariance


def _minimize(
    loss: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    free_mask: np.ndarray,
    tolerance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize a batch of problems with BFGS and return the solutions and convergence flags."""

    def compute_loss_and_grad(
        rows: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row, axis = np.nonzero(free_mask[rows])
        perturbed = points[row] + _FINITE_DIFFERENCE_STEP * identity[axis]
        losses = loss(np.append(rows, rows[row]), np.vstack([points, perturbed]))
        grads = np.zeros_like(points)
        grads[row, axis] = (losses[len(rows) :] - losses[row]) / _FINITE_DIFFERENCE_STEP
        return losses[: len(rows)], grads

    point = start.copy()
    identity = np.eye(start.shape[1])
    value, grad = compute_loss_and_grad(np.arange(len(point)), point)
    inv_hessian = np.tile(identity, (len(point), 1, 1))
    step_size = np.ones(len(point))
    for _ in range(_PATIENCE):
        update = -(inv_hessian @ grad[:, :, None])[:, :, 0]
        update *= (step_size / np.maximum(1, 2 * np.abs(update).max(axis=1)))[:, None]
        active = -(update * grad).sum(axis=1) > tolerance
        (rows,) = np.nonzero(active)
        if not len(rows):
            break
        new_value, new_grad = compute_loss_and_grad(rows, point[rows] + update[rows])
        improved = new_value < value[rows]
        step_size[rows] = np.where(improved, 1, step_size[rows] / 4)
        rows, new_value, new_grad = (
            rows[improved],
            new_value[improved],
            new_grad[improved],
        )

        step = update[rows, :, None]
        grad_diff = (new_grad - grad[rows])[:, None, :]
        rho = np.where(grad_diff @ step > 0, 1 / (grad_diff @ step), 0)
        projection = identity - rho * (step @ grad_diff)
        inv_hessian[rows] = projection @ inv_hessian[rows] @ projection.mT + rho * (
            step @ step.mT
        )
        point[rows], value[rows], grad[rows] = (
            point[rows] + update[rows],
            new_value,
            new_grad,
        )
    return point, ~active
