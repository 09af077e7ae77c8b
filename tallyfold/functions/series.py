"""Time series statistics over an array column, built from Spark's array functions.

Pass named columns: an expression would be re-evaluated at every reference.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    collect_list,
    floor,
    get,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)


def values_by_date(column: str) -> Column:
    """Aggregate a column into an array ordered by ``trade_date``."""
    return sort_array(collect_list(struct("trade_date", column)))[column]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, x: total + x)


def _dot(left: Column, right: Column) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def varies(values: Column) -> Column:
    """Check whether the series has at least two distinct values."""
    return array_min(values) < array_max(values)


def deviations(values: Column) -> Column:
    """Subtract the series mean from each value."""
    return aggregate(
        values,
        lit(0.0),
        lambda total, x: total + x,
        lambda total: transform(values, lambda x: x - total / size(values)),
    )


def differences(values: Column) -> Column:
    """Return the first differences, x(t) - x(t-1)."""
    return transform(F.slice(values, 2, size(values)), lambda x, t: x - get(values, t))


def lagged_products(values: Column, max_lag: Column) -> Column:
    """Sum x(t) * x(t-lag) for lags 0 to ``max_lag``, which must be less than the series length."""

    def sum_at_lag(lag: Column) -> Column:
        return aggregate(
            sequence(lag, size(values) - 1),
            lit(0.0),
            lambda total, t: total + get(values, t) * get(values, t - lag),
        )

    return transform(sequence(lit(0), max_lag.cast("int")), sum_at_lag)


def partial_autocorrelations(covariances: Column) -> Column:
    """Compute the PACF at lags 1 to k from autocovariances at lags 0 to k (Durbin, 1960).

    The accumulator holds the AR coefficients for the current order and the PACF values so far.
    """

    def durbin_step(state: Column, lag: Column) -> Column:
        coeffs = state["weights"]
        prev_covariances = F.slice(covariances, 2, lag - 1)
        pacf_expr = try_divide(
            get(covariances, lag) - _dot(coeffs, reverse(prev_covariances)),
            get(covariances, 0) - _dot(coeffs, prev_covariances),
        )

        def update_state(pacf: Column) -> Column:
            adjusted = zip_with(coeffs, reverse(coeffs), lambda a, b: a - pacf * b)
            return _durbin_state(
                array_append(adjusted, pacf), array_append(state["found"], pacf)
            )

        # Bind the expression through a single-element array so it is evaluated only once.
        return get(transform(array(pacf_expr), update_state), 0)

    empty = array().cast("array<double>")
    lags = sequence(lit(1), size(covariances) - 1)
    return aggregate(
        lags, _durbin_state(empty, empty), durbin_step, lambda state: state["found"]
    )


def _durbin_state(coeffs: Column, pacf_values: Column) -> Column:
    return struct(coeffs.alias("weights"), pacf_values.alias("found"))


def kpss_statistic(residuals: Column) -> Column:
    """Compute the KPSS statistic for level stationarity (Kwiatkowski et al., 1992).

    ``residuals`` is the demeaned series, as returned by ``deviations``.
    """
    length = size(residuals)
    max_lag = floor(3 * sqrt(length) / 13)

    def apply_bartlett_weight(product: Column, lag: Column) -> Column:
        return when(lag == 0, product).otherwise(
            2 * (1 - lag / (max_lag + 1)) * product
        )

    def accumulate(acc: Column, residual: Column) -> Column:
        cumsum = acc["running"] + residual
        return struct(
            cumsum.alias("running"), (acc["squares"] + cumsum**2).alias("squares")
        )

    initial = struct(lit(0.0).alias("running"), lit(0.0).alias("squares"))
    variance = _array_sum(
        transform(lagged_products(residuals, max_lag), apply_bartlett_weight)
    )
    return try_divide(
        aggregate(residuals, initial, accumulate)["squares"], length * variance
    )
