"""Daily price bars: filtering, unpivoting and Bollinger bands.

Every operator on bars deduplicates first, using a partial aggregate before the shuffle. This leaves
at most one row per symbol and calendar day, regardless of how many duplicates were stored, which
bounds the size of every per-symbol window and array.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    stddev_pop,
    trunc,
    try_divide,
    when,
)

from tallyfold import defaults
from tallyfold.functions.predicates import is_finite, is_one_of
from tallyfold.tuning import repartition_for_parallelism

BAR_KEY = ("symbol", "trade_date")
PRICE_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "adjusted": "adjusted_price",
}
BOLLINGER_COLUMNS = ("typical_price", "mavg", "lower_band", "upper_band", "pct_b")


def typical_price() -> Column:
    """Return the mean of high, low and close, or null unless all three are finite."""
    all_finite = (
        is_finite("high_price") & is_finite("low_price") & is_finite("close_price")
    )
    return when(
        all_finite, (col("high_price") + col("low_price") + col("close_price")) / 3
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep one row per symbol and trade date. Rows with the same key are assumed to be identical."""
    return bars.dropDuplicates(list(BAR_KEY))


def as_series(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and repartition by symbol for per-series processing."""
    return repartition_for_parallelism(deduplicate_bars(bars), "symbol")


def filter_bars(
    bars: DataFrame, symbols: Sequence[str] | None, start: date | None, end: date | None
) -> DataFrame:
    """Filter bars to ``symbols`` and the date range ``[start, end)``. None disables a filter."""
    if symbols is not None:
        bars = bars.filter(is_one_of("symbol", symbols))
    if start is not None:
        bars = bars.filter(col("trade_date") >= start)
    return bars if end is None else bars.filter(col("trade_date") < end)


def price_history(
    bars: DataFrame,
    start: date = defaults.STUDY_START,
    end: date = defaults.STUDY_END,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return deduplicated bars in ``[start, end)``, optionally restricted to ``symbols``."""
    return deduplicate_bars(filter_bars(bars, symbols, start, end))


def unpivot_price_fields(
    bars: DataFrame, fields: Sequence[str] = tuple(PRICE_FIELDS)
) -> DataFrame:
    """Unpivot to one row per bar and ``field``, casting values to double and keeping nulls."""
    values = [col(PRICE_FIELDS[field]).cast("double").alias(field) for field in fields]
    return deduplicate_bars(bars).unpivot(list(BAR_KEY), values, "field", "field_value")


def filter_trailing_months(
    bars: DataFrame, months: int = defaults.CHART_MONTHS
) -> DataFrame:
    """Keep the last ``months`` calendar months, relative to each symbol's latest trade date."""
    last_month = trunc(F.max("trade_date").over(Window.partitionBy("symbol")), "month")
    return (
        bars.withColumn("_first_day", add_months(last_month, 1 - months))
        .filter(col("trade_date") >= col("_first_day"))
        .drop("_first_day")
    )


def compute_typical_prices(bars: DataFrame) -> DataFrame:
    """Return symbol, trade date and ``typical_price``, dropping nulls but not duplicates."""
    return bars.select(*BAR_KEY, typical_price().alias("typical_price")).dropna()


def with_bollinger_bands(
    prices: DataFrame,
    n: int = defaults.BOLLINGER_WINDOW,
    k: float = defaults.BOLLINGER_NUM_STD,
) -> DataFrame:
    """Add Bollinger bands of ``k`` population standard deviations over ``n`` typical prices.

    ``prices`` must be deduplicated. Rows without a ``typical_price`` are skipped and get nulls, as
    do each symbol's first ``n - 1`` prices. ``pct_b`` is the price's relative position between the
    bands, or null if the band width is zero.
    """
    price = col("typical_price")
    # Sort null prices first so they do not take up window slots between valid prices.
    window = (
        Window.partitionBy("symbol")
        .orderBy(price.isNotNull(), "trade_date")
        .rowsBetween(1 - n, 0)
    )
    mean = when(count(price).over(window) == n, avg(price).over(window))
    mavg, margin = col("mavg"), col("_margin")
    return (
        prices.withColumns(
            {"mavg": mean, "_margin": k * stddev_pop(price).over(window)}
        )
        .withColumns(
            {
                "lower_band": mavg - margin,
                "upper_band": mavg + margin,
                "pct_b": try_divide(price - mavg + margin, 2 * margin),
            }
        )
        .drop("_margin")
    )


def compute_bollinger_bands(
    bars: DataFrame,
    n: int = defaults.BOLLINGER_WINDOW,
    k: float = defaults.BOLLINGER_NUM_STD,
) -> DataFrame:
    """Compute Bollinger bands for every bar with a typical price, ignoring calendar gaps."""
    return with_bollinger_bands(as_series(compute_typical_prices(bars)), n, k)


def build_recent_price_chart(
    bars: DataFrame,
    months: int = defaults.CHART_MONTHS,
    n: int = defaults.BOLLINGER_WINDOW,
    k: float = defaults.BOLLINGER_NUM_STD,
) -> DataFrame:
    """Return each symbol's trailing months of bars, with bands computed over the full history."""
    with_bands = with_bollinger_bands(
        as_series(bars).withColumn("typical_price", typical_price()), n, k
    )
    return filter_trailing_months(with_bands, months).drop(
        "adjusted_price", "typical_price", "pct_b"
    )
