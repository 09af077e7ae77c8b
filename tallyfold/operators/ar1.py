"""Exact maximum-likelihood AR(1) estimation for returns, using sufficient statistics.

The model is r(t) - mu = phi * (r(t-1) - mu) + noise, with the first return drawn from the
stationary distribution. Its likelihood depends on the data only through a few sums, so a fit needs
one aggregation plus column arithmetic, and daily refitting needs a single expanding window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, when

from tallyfold import defaults
from tallyfold.operators.returns import symbol_time_window, training_return

# Aggregates over the m non-null values, shifted by the first value for numerical stability.
_SUFFICIENT_STATS = {
    "m": "count(shifted)",
    "mean": "avg(shifted)",
    "squares": "sum(shifted * shifted)",
    "products": "sum(shifted * previous)",
    "last_shifted": "max_by(shifted, position)",
    "last_return": "max_by(value, position)",
    "irregular": "bool_or(breaks_cycle)",
}

# Mean-centred statistics. ``ends`` is the sum of the first and last centred values.
_CENTRED_STATS = {
    "ends": "last_shifted - 2 * mean",
    "end_squares": "pow(mean, 2) + pow(last_shifted - mean, 2)",
    "squares": "squares - m * mean * mean",
    "products": "products + mean * last_shifted - (m + 1) * mean * mean",
}

# For a given phi, the optimal centred mu is phi * ends / weight. Substituting it makes the sum of
# squared errors S a cubic in phi divided by that weight.
_WEIGHT = "(m - (m - 2) * phi)"
_CUBIC_COEFFICIENTS = {
    "c0": "m * squares",
    "c1": "-2 * m * products - (m - 2) * squares",
    "c2": "m * (squares - end_squares) + 2 * (m - 2) * products - ends * ends",
    "c3": "ends * ends - (m - 2) * (squares - end_squares)",
}
_SQUARED_ERRORS = f"(c0 + phi * (c1 + phi * (c2 + phi * c3))) / {_WEIGHT}"

# Phi minimizes m * ln(S) - ln(1 - phi^2), whose derivative has the same sign as this expression.
_SLOPE = f"""
    m * (c1 + phi * (2 * c2 + phi * 3 * c3))
    + {_SQUARED_ERRORS} * (m * (m - 2) + 2 * phi * {_WEIGHT} / (1 - phi * phi))
"""

# Bisection on (-1, 1): 52 iterations give double precision without reaching either endpoint.
_PHI_MLE = f"""
    aggregate(sequence(1, 52), 0D, (phi, step) -> phi - signum({_SLOPE}) / shiftleft(1L, step))
"""


def fit_ar1(
    returns: DataFrame, min_returns: int = defaults.MIN_TRAINING_RETURNS
) -> DataFrame:
    """Estimate ``phi``, ``mu`` and noise variance ``sigma2`` from each symbol's training returns.

    Estimates are null if there are too few returns, or if the returns are constant or exactly
    alternating, in which case the likelihood has no maximum. ``sigma2`` includes a
    degrees-of-freedom correction for the two estimated parameters.
    """
    stats = (
        _with_terms(returns.withColumn("value", training_return()))
        .groupBy("symbol")
        .agg(
            *(
                expr(agg_expr).alias(name)
                for name, agg_expr in _SUFFICIENT_STATS.items()
            )
        )
    )
    return _with_estimates(stats, min_returns).select(
        "symbol", col("m").alias("n_train"), "phi", "mu", "sigma2", "last_return"
    )


def walk_forward_backtest(
    returns: DataFrame, min_returns: int = defaults.MIN_TRAINING_RETURNS
) -> DataFrame:
    """For each test day, refit on all prior returns and make a one-step-ahead forecast."""
    history_window = symbol_time_window().rowsBetween(Window.unboundedPreceding, -1)
    stats = (
        _with_terms(returns.withColumn("value", col("log_return")))
        .withColumns(
            {
                name: expr(agg_expr).over(history_window)
                for name, agg_expr in _SUFFICIENT_STATS.items()
            }
        )
        .filter((col("split") == "test") & _has_maximum(min_returns))
    )
    return _with_estimates(stats, min_returns).select(
        "symbol",
        "trade_date",
        "phi",
        "mu",
        col("log_return").alias("actual"),
        predict_return(lit(1)).alias("predicted"),
    )


def predict_return(horizon: Column) -> Column:
    """Forecast the return ``horizon`` days after the fitted model's last observation."""
    return col("mu") + F.pow("phi", horizon) * (col("last_return") - col("mu"))


def _with_terms(df: DataFrame) -> DataFrame:
    """Add the columns aggregated by ``_SUFFICIENT_STATS``."""
    value = col("value")
    window = symbol_time_window()
    first = F.first(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            "shifted": value - first,
            "previous": lag(value).over(window) - first,
            "position": when(value.isNotNull(), col("row_index")),
            "breaks_cycle": value != lag(value, 2).over(window),
        }
    )


def _has_maximum(min_returns: int) -> Column:
    return (col("m") >= min_returns) & col("irregular")


def _with_estimates(stats: DataFrame, min_returns: int) -> DataFrame:
    for formulas in (_CENTRED_STATS, _CUBIC_COEFFICIENTS):
        stats = stats.withColumns(
            {name: expr(formula) for name, formula in formulas.items()}
        )
    estimates = {
        "mu": expr(f"last_return - last_shifted + mean + phi * ends / {_WEIGHT}"),
        "sigma2": expr(f"try_divide(abs({_SQUARED_ERRORS}), m - 2)"),
    }
    phi = when(_has_maximum(min_returns), expr(_PHI_MLE))
    return stats.withColumn("phi", phi).withColumns(estimates)
