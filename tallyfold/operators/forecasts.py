"""AR(1) forecasts and accuracy metrics. Symbols without a fitted model are omitted."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tallyfold import defaults
from tallyfold.operators.ar1 import predict_return
from tallyfold.operators.returns import symbol_time_window


def predict_holdout(fits: DataFrame, returns: DataFrame) -> DataFrame:
    """Pair each test return with its multi-step forecast from the end of the training period.

    Test observations are not fed back into the model.
    """
    holdout = returns.filter(col("split") == "test").select(
        "symbol",
        row_number().over(symbol_time_window()).alias("step"),
        "trade_date",
        col("log_return").alias("actual"),
    )
    return holdout.join(fits.filter(col("phi").isNotNull()), "symbol").select(
        *holdout.columns, predict_return(col("step")).alias("predicted")
    )


def compute_forecast_intervals(
    fits: DataFrame,
    steps: int = defaults.FORECAST_STEPS,
    levels: Sequence[int] = defaults.FORECAST_LEVELS,
) -> DataFrame:
    """Forecast beyond the training period, with interval bounds ``lo<level>`` and ``hi<level>``."""
    step = col("step")
    phi = col("phi")
    forecast = col("forecast")
    variance = col("sigma2") * (1 - F.pow(phi, 2 * step)) / (1 - phi * phi)
    bounds = {}
    for level in levels:
        # Round normal quantiles to six decimals to match published tables: 1.281552, 1.959964.
        margin = round(NormalDist().inv_cdf(0.5 + level / 200), 6) * col("std_error")
        bounds |= {f"lo{level}": forecast - margin, f"hi{level}": forecast + margin}
    return (
        fits.filter(phi.isNotNull())
        .withColumn("step", explode(sequence(lit(1), lit(steps), lit(1))))
        .select(
            "symbol",
            step,
            predict_return(step).alias("forecast"),
            sqrt(variance).alias("std_error"),
        )
        .withColumns(bounds)
    )


def compute_forecast_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute ME, RMSE, MAE, MPE and MAPE per symbol, from ``actual`` minus ``predicted``.

    Percentage errors exclude days whose actual return is zero.
    """
    error = col("actual") - col("predicted")
    pct_error = try_divide(100 * error, col("actual"))
    return predictions.groupBy("symbol").agg(
        count("*").alias("n_test"),
        avg(error).alias("me"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(pct_error).alias("mpe"),
        avg(F.abs(pct_error)).alias("mape"),
    )


def compute_forecast_skill(predictions: DataFrame) -> DataFrame:
    """Compare each symbol's predictions against a naive zero-return baseline.

    ``skill`` is the relative reduction in squared error, and is negative if the model is worse than
    the baseline. ``direction_hit_rate`` is the fraction of non-zero returns whose sign was
    predicted correctly. Both are null if all actual returns are zero.
    """
    actual = col("actual")
    predicted = col("predicted")
    error_ratio = try_divide(F.sum((actual - predicted) ** 2), F.sum(actual**2))
    direction_hit = when(actual != 0, (actual * predicted > 0).cast("int"))
    return predictions.groupBy("symbol").agg(
        count("*").alias("n_test"),
        (1 - error_ratio).alias("skill"),
        avg(direction_hit).alias("direction_hit_rate"),
    )
