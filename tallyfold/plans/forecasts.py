"""Time series diagnostics, modelling and forecasting queries for each symbol.

``selection`` accepts ``symbols``, ``start`` and ``end`` (exclusive), all pushed down to Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.jobs.price_analysis import PriceSettings, run_price_analysis
from tallyfold.operators import ar1, diagnostics, forecasts, returns
from tallyfold.operators.arima import select_arima
from tallyfold.plans import inputs


def price_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Run the full price analysis pipeline and return a summary per symbol.

    ``settings`` are fields of ``PriceSettings``, such as ``symbols``, ``start`` and ``end``.
    """
    return run_price_analysis(
        inputs.load_bars(spark, data_dir), output_dir, PriceSettings(**settings)
    )


def price_acf(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Compute autocorrelations of adjusted price levels, with their significance bound."""
    series = inputs.load_price_series(spark, data_dir, **selection)
    return diagnostics.acf(diagnostics.compute_autocovariances(series))


def price_pacf(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Compute partial autocorrelations of adjusted price levels, with their significance bound."""
    series = inputs.load_price_series(spark, data_dir, **selection)
    return diagnostics.pacf(diagnostics.compute_autocovariances(series))


def adf_test(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Run the augmented Dickey-Fuller unit root test on adjusted prices."""
    return diagnostics.adf_test(inputs.load_price_series(spark, data_dir, **selection))


def log_returns(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Compute daily percentage log returns from adjusted prices."""
    return returns.with_log_returns(
        inputs.load_price_series(spark, data_dir, **selection)
    )


def return_split(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Split returns chronologically: the first 90% for training, the rest for testing."""
    return inputs.returns(spark, data_dir, **selection)


def differencing_order(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Find the differencing order needed for the training returns to pass the KPSS test."""
    returns_df = inputs.returns(spark, data_dir, **selection)
    return diagnostics.difference_until_stationary(returns_df).drop("values")


def arima_order_selection(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Automatically select and fit an ARIMA model on the training returns."""
    stationary = diagnostics.difference_until_stationary(
        inputs.returns(spark, data_dir, **selection)
    )
    return select_arima(stationary).drop("aic", "bic")


def ar1_fit(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Fit an AR(1) model with a mean term to the training returns by exact maximum likelihood."""
    return ar1.fit_ar1(inputs.returns(spark, data_dir, **selection))


def holdout_predictions(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Forecast the full test period from the end of training, alongside the actual returns."""
    returns_df = inputs.returns(spark, data_dir, **selection)
    return forecasts.predict_holdout(ar1.fit_ar1(returns_df), returns_df)


def return_forecast_accuracy(
    spark: SparkSession, data_dir: str, **selection
) -> DataFrame:
    """Compute the holdout accuracy of the AR(1) forecast of daily returns."""
    return forecasts.compute_forecast_accuracy(
        holdout_predictions(spark, data_dir, **selection)
    )


def forecast_intervals(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Forecast returns 15 steps past the end of training, with 80% and 95% prediction intervals."""
    return forecasts.compute_forecast_intervals(ar1_fit(spark, data_dir, **selection))


def walk_forward_backtest(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Backtest one-day-ahead AR(1) forecasts, refitting daily on an expanding window."""
    return ar1.walk_forward_backtest(inputs.returns(spark, data_dir, **selection))


def forecast_skill(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Compare the walk-forward AR(1) forecast with a naive baseline of no price change."""
    return forecasts.compute_forecast_skill(
        walk_forward_backtest(spark, data_dir, **selection)
    )
