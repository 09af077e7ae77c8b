"""Adjusted price series, log returns and chronological train/test splits per symbol."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, lag, log, row_number, when

from tallyfold import defaults
from tallyfold.functions.predicates import is_finite
from tallyfold.operators.bars import BAR_KEY, as_series


def symbol_time_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Steps that use it share one shuffle and sort."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def build_price_series(bars: DataFrame) -> DataFrame:
    """Return one finite, positive adjusted price per symbol and date. Gaps are not filled."""
    is_valid_price = (col("adjusted_price") > 0) & is_finite("adjusted_price")
    return as_series(bars.filter(is_valid_price).select(*BAR_KEY, "adjusted_price"))


def with_log_returns(series: DataFrame, scale: float = 100) -> DataFrame:
    """Add ``log_return`` from the previous price, in percent by default; null on the first row."""
    ratio = col("adjusted_price") / lag("adjusted_price").over(symbol_time_window())
    return series.withColumn("log_return", scale * log(ratio))


def split_returns(
    series: DataFrame, train_fraction: float = defaults.TRAIN_FRACTION
) -> DataFrame:
    """Number each symbol's returns and set ``split`` to 'train' or 'test' chronologically.

    The first ``train_fraction`` of rows, rounded down, is used for training. This count includes
    the first row, whose return is null.
    """
    row_index = row_number().over(symbol_time_window())
    n_train = count("*").over(Window.partitionBy("symbol")) * Decimal(
        str(train_fraction)
    )
    return with_log_returns(series).select(
        *BAR_KEY,
        "adjusted_price",
        row_index.cast("bigint").alias("row_index"),
        "log_return",
        when(row_index <= n_train, "train").otherwise("test").alias("split"),
    )


def training_return() -> Column:
    """Return ``log_return`` for training rows of ``split_returns``, and null otherwise."""
    return when(col("split") == "train", col("log_return"))
