"""Correlograms and stationarity tests for many time series in parallel."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    col,
    count,
    floor,
    get,
    least,
    lit,
    log10,
    pandas_udf,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
)

from tallyfold import defaults
from tallyfold.functions.series import (
    deviations,
    differences,
    kpss_statistic,
    lagged_products,
    partial_autocorrelations,
    values_by_date,
    varies,
)
from tallyfold.functions.unit_root import adf_p_value, adf_statistic
from tallyfold.operators.returns import training_return

# Critical values at the 5% level for correlation * sqrt(n) and for the KPSS statistic.
CORRELATION_CRITICAL_VALUE = 1.96
KPSS_CRITICAL_VALUE = 0.463


def _collect_non_constant_series(
    df: DataFrame, value_col: str, min_length: int = 2
) -> DataFrame:
    """Collect date-ordered ``values`` and length ``n`` per symbol, skipping constant series."""
    return (
        df.groupBy("symbol")
        .agg(
            values_by_date(value_col).alias("values"),
            count("*").alias("n"),
            (F.min(value_col) < F.max(value_col)).alias("varies"),
        )
        .where(col("varies") & (col("n") >= min_length))
    )


def compute_autocovariances(series: DataFrame, max_lag: int | None = None) -> DataFrame:
    """Compute each symbol's price ``covariances`` by lag, by default up to 10 * log10(length).

    ``bound`` is the significance threshold for a correlation. Constant series are omitted.
    """
    n = col("n")
    last_lag = least(n - 1, floor(10 * log10(n)) if max_lag is None else lit(max_lag))
    return (
        _collect_non_constant_series(series, "adjusted_price")
        .withColumn("values", deviations(col("values")))
        .select(
            "symbol",
            lagged_products(col("values"), last_lag).alias("covariances"),
            (CORRELATION_CRITICAL_VALUE / sqrt(n)).alias("bound"),
        )
    )


def acf(covariances: DataFrame) -> DataFrame:
    """Compute autocorrelations from lag 0, given the output of ``compute_autocovariances``."""
    by_lag = col("covariances")
    correlations = transform(by_lag, lambda c: try_divide(c, get(by_lag, 0)))
    return covariances.select(
        "symbol", posexplode(correlations).alias("lag", "acf"), "bound"
    )


def pacf(covariances: DataFrame) -> DataFrame:
    """Compute partial autocorrelations from lag 1, given ``compute_autocovariances`` output."""
    partials = posexplode(partial_autocorrelations(col("covariances"))).alias(
        "lag", "pacf"
    )
    return covariances.select("symbol", partials, "bound").withColumn(
        "lag", col("lag") + 1
    )


def _compute_adf_statistics(prices: pd.Series, lags: pd.Series) -> pd.DataFrame:
    statistics = list(map(adf_statistic, prices, lags))
    p_values = list(map(adf_p_value, statistics, prices.map(len) - 1))
    return pd.DataFrame({"statistic": statistics, "p_value": p_values})


def adf_test(series: DataFrame, lags: int | None = None) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each symbol's prices.

    A small ``p_value`` is evidence against a unit root. The regression includes a constant and a
    trend, and the lag order defaults to the cube root of the number of differences. ``statistic``
    and ``p_value`` are null if the regression cannot be estimated.
    """
    adf_udf = pandas_udf(_compute_adf_statistics, "statistic double, p_value double")
    lag_order = floor(cbrt(count("*") - 0.5)) if lags is None else lit(lags)
    return (
        series.groupBy("symbol")
        .agg(
            values_by_date("adjusted_price").alias("prices"),
            count("*").alias("n_bars"),
            lag_order.cast("int").alias("lag_order"),
        )
        .withColumn("test", adf_udf("prices", "lag_order"))
        .select("symbol", "n_bars", "lag_order", "test.*")
    )


def difference_until_stationary(
    returns: DataFrame, min_returns: int = defaults.MIN_TRAINING_RETURNS
) -> DataFrame:
    """Difference each symbol's training returns ``d`` times to pass the KPSS test.

    ``values`` holds the resulting series, ``d`` is capped at 2, and ``kpss_statistic`` refers to
    the undifferenced returns. Symbols with too few or constant training returns are omitted.
    """
    training = returns.where(training_return().isNotNull())
    values = col("values")
    changes = col("changes")
    d = col("d")

    def is_stationary(statistic: Column) -> Column:
        return statistic <= KPSS_CRITICAL_VALUE

    diff_order = (
        when(is_stationary(col("kpss_statistic")), 0)
        .when(~varies(changes) | is_stationary(kpss_statistic(col("change_errors"))), 1)
        .otherwise(2)
    )
    differenced = (
        when(d == 0, values).when(d == 1, changes).otherwise(differences(changes))
    )
    return (
        _collect_non_constant_series(training, "log_return", min_returns)
        .withColumns({"errors": deviations(values), "changes": differences(values)})
        .withColumn("kpss_statistic", kpss_statistic(col("errors")))
        .withColumn("change_errors", deviations(changes))
        .withColumn("d", diff_order)
        .select("symbol", "kpss_statistic", "d", differenced.alias("values"))
    )
