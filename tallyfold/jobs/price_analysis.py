"""End-to-end stock price analysis: charts, diagnostics, models and forecasts for every symbol."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyfold import defaults
from tallyfold.checkpoints import cached
from tallyfold.jobs.stages import Stages
from tallyfold.operators.ar1 import fit_ar1
from tallyfold.operators.arima import select_arima
from tallyfold.operators.bars import price_history, build_recent_price_chart
from tallyfold.operators.diagnostics import (
    acf,
    adf_test,
    compute_autocovariances,
    pacf,
    difference_until_stationary,
)
from tallyfold.operators.forecasts import (
    compute_forecast_accuracy,
    compute_forecast_intervals,
    predict_holdout,
)
from tallyfold.operators.returns import build_price_series, split_returns
from tallyfold.sources.tables import DAILY_PRICES_SCHEMA, check_schema


@dataclass(frozen=True)
class PriceSettings:
    """Price analysis settings. ``end`` is exclusive; omit ``symbols`` to include all symbols."""

    symbols: Sequence[str] | None = None
    start: date = defaults.STUDY_START
    end: date = defaults.STUDY_END
    train_share: float = defaults.TRAIN_FRACTION
    forecast_steps: int = defaults.FORECAST_STEPS


def run_price_analysis(
    stored_bars: DataFrame,
    output_dir: str | None,
    settings: PriceSettings | None = None,
) -> DataFrame:
    """Write all results to ``output_dir``; return each symbol's date range, fit and holdout error.

    A series with too few observations or too little variance for a stage yields nulls or no rows
    there and never fails the job. A rerun builds only the incomplete tables.
    """
    settings = settings or PriceSettings()
    stored_bars = check_schema(stored_bars, DAILY_PRICES_SCHEMA)
    stages = Stages(stored_bars.sparkSession, output_dir, asdict(settings), stored_bars)
    bars = stages.build_once(
        "study_bars",
        lambda: price_history(
            stored_bars, settings.start, settings.end, settings.symbols
        ),
    )
    # Caching keeps the returns partitioned by symbol, which avoids downstream shuffles.
    returns = split_returns(build_price_series(bars), settings.train_share)
    covariances = compute_autocovariances(returns)

    def run_forecast_stages() -> DataFrame:
        fits = stages.build_once("ar1_fits", lambda: fit_ar1(returns))
        stages.build_once(
            "forecasts",
            lambda: compute_forecast_intervals(fits, settings.forecast_steps),
        )
        predictions = stages.build_once(
            "predictions", lambda: predict_holdout(fits, returns)
        )
        accuracy = stages.build_once(
            "accuracy", lambda: compute_forecast_accuracy(predictions)
        )
        return _build_summary(returns, fits, accuracy)

    with cached(returns), cached(covariances):
        return stages.build_all(
            arima_models=lambda: select_arima(difference_until_stationary(returns)),
            price_summary=run_forecast_stages,
            price_chart=lambda: build_recent_price_chart(bars),
            price_acf=lambda: acf(covariances),
            price_pacf=lambda: pacf(covariances),
            unit_root_tests=lambda: adf_test(returns),
        )["price_summary"]


def _build_summary(
    series: DataFrame, fits: DataFrame, accuracy: DataFrame
) -> DataFrame:
    date_ranges = series.groupBy("symbol").agg(
        count("*").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    with_fits = date_ranges.join(fits.select("symbol", "phi", "mu"), "symbol")
    return with_fits.join(accuracy.select("symbol", "rmse"), "symbol", "left")
