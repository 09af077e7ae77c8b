"""Test time series models against brute-force linear algebra on the full covariance matrix."""

import functools
import itertools
from datetime import date

import numpy as np
import pytest

from tallyfold.functions import arma
from tallyfold.functions.arma import fit_arma
from tallyfold.functions.unit_root import adf_p_value
from tallyfold.operators.ar1 import fit_ar1, walk_forward_backtest
from tallyfold.operators.arima import select_arima
from tallyfold.operators.bars import compute_bollinger_bands
from tallyfold.operators.diagnostics import (
    acf,
    adf_test,
    compute_autocovariances,
    pacf,
    difference_until_stationary,
)
from tallyfold.operators.forecasts import compute_forecast_intervals
from tallyfold.operators.returns import build_price_series, split_returns
from tallyfold.plans import forecasts, forecasts_sql
from tests.support import (
    assert_same_rows,
    make_bars,
    make_input_df,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)

STATIONARY_SERIES_SCHEMA = "symbol string, d int, values array<double>"


class Series:
    """Valid prices for one symbol, with log returns split into training and test sets."""

    def __init__(self, rows):
        self.dates = [row["trade_date"] for row in rows]
        self.prices = np.array([row["adjusted_price"] for row in rows])
        self.returns = 100 * np.log(self.prices[1:] / self.prices[:-1])
        self.train, self.test = np.split(
            self.returns, [max(len(rows) * 9 // 10 - 1, 0)]
        )

    @functools.cached_property
    def fit(self):
        return brute_force_ar1(self.train)

    def predict(self, steps):
        phi, mu, _ = self.fit
        return mu + phi ** np.arange(1, steps + 1) * (self.train[-1] - mu)


@functools.cache
def all_series(data_dir, start=date.min, end=date.max):
    rows = collect_dicts(
        run_duckdb_query(
            data_dir, f"{forecasts_sql.LOG_RETURNS} ORDER BY symbol, trade_date"
        )
    )
    in_range = (row for row in rows if start <= row["trade_date"] < end)
    return {
        s: Series(list(group))
        for s, group in itertools.groupby(in_range, lambda r: r["symbol"])
    }


def get_fitted_series(data_dir):
    return {symbol: s for symbol, s in all_series(data_dir).items() if s.fit}


def brute_force_ar1(x):
    """Estimate (phi, mu, sigma2) from explicit residuals, or return None if there is no MLE."""
    m = len(x)
    if m < 10 or (x[2:] == x[:-2]).all():
        return None

    def evaluate(phi):
        first_weight = np.sqrt(1 - phi * phi)
        response = np.append(first_weight * x[0], x[1:] - phi * x[:-1])
        regressor = np.append(first_weight, np.full(m - 1, 1 - phi))
        mu = regressor @ response / (regressor @ regressor)
        rss = ((response - mu * regressor) ** 2).sum()
        return m * np.log(rss) - np.log(1 - phi * phi), mu, rss / (m - 2)

    grid = np.tanh(np.linspace(-8, 8, 161))
    best_index = np.argmin([evaluate(phi)[0] for phi in grid])
    low = grid[best_index - 1]
    high = grid[best_index + 1]
    for _ in range(50):
        phi = (low + high) / 2
        is_increasing = evaluate(phi + 1e-30j)[0].imag > 0
        low, high = (low, phi) if is_increasing else (phi, high)
    return phi, *evaluate(phi)[1:]


def toeplitz(values):
    index = np.arange(len(values))
    return values[np.abs(index[:, None] - index)]


def arma_covariance(ar, ma, n):
    spectrum = (
        np.abs(np.fft.rfft([1, *ma], 2**15) / np.fft.rfft([1, *np.negative(ar)], 2**15))
        ** 2
    )
    return toeplitz(np.fft.irfft(spectrum)[:n])


def gaussian_loglik(z, covariance):
    log_det = np.linalg.slogdet(2 * np.pi * covariance)[1]
    return -(log_det + z @ np.linalg.solve(covariance, z)) / 2


def best_simple_aicc(x, with_mean):
    """Return the lowest AICc among white noise and a grid of AR(1) and MA(1) models."""
    grid = np.linspace(-0.98, 0.98, 29)
    m, ones, scores = len(x), np.ones(len(x)), []
    for ar, ma in [([], []), *(([c], []) for c in grid), *(([], [c]) for c in grid)]:
        covariance = arma_covariance(ar, ma, m)
        weights = np.linalg.solve(covariance, np.column_stack([x, ones]))
        mu = weights[:, 0].sum() / weights[:, 1].sum() * with_mean
        sigma2 = (x - mu) @ weights @ [1, -mu] / m
        k = len(ar) + len(ma) + with_mean + 1
        deviance = m + np.linalg.slogdet(2 * np.pi * sigma2 * covariance)[1]
        scores.append(deviance + 2 * k * m / (m - k - 1))
    return min(scores)


def simulate_arma(ar, ma, n, seed):
    noise = np.random.default_rng(seed).normal(size=n + 100)
    x = np.zeros(n + 100)
    for t in range(5, len(x)):
        x[t] = np.dot(ar, x[t - 1 :: -1][: len(ar)]) + np.dot(
            [1, *ma], noise[t::-1][: len(ma) + 1]
        )
    return x[100:]


def test_pacf_matches_yule_walker_solution(spark, any_data):
    expected = []
    for symbol, series in all_series(any_data).items():
        n = len(series.prices)
        centered = series.prices - series.prices.mean()
        if np.ptp(series.prices) > 0:
            autocorr = np.correlate(centered, centered, "full")[n - 1 :] / (
                centered @ centered
            )
            for k in range(1, min(n - 1, int(10 * np.log10(n))) + 1):
                partial_autocorr = np.linalg.solve(
                    toeplitz(autocorr[:k]), autocorr[1 : k + 1]
                )[-1]
                expected.append((symbol, k, partial_autocorr, 1.96 / np.sqrt(n)))
    assert_same_rows(forecasts.price_pacf(spark, any_data), expected)


def test_adf_statistic_matches_ols_t_statistic(spark, any_data):
    expected = []
    for symbol, series in all_series(any_data).items():
        x, n, statistic = series.prices / series.prices.max(), len(series.prices), None
        k = max(k for k in range(20) if k**3 <= n - 1)
        if n - 2 * k - 4 >= 1:
            augmented = np.array(
                [
                    [x[t - 1], 1, t / n, *np.diff(x[t - k - 1 : t + 1])]
                    for t in range(k + 1, n)
                ]
            )
            if np.linalg.matrix_rank(augmented) == k + 4:
                pinv = np.linalg.pinv(augmented[:, :-1])
                residuals = (
                    augmented[:, -1] - augmented[:, :-1] @ pinv @ augmented[:, -1]
                )
                variance = residuals @ residuals / (n - 2 * k - 4) * (pinv[0] @ pinv[0])
                statistic = pinv[0] @ augmented[:, -1] / np.sqrt(variance)
        p_value = None if statistic is None else adf_p_value(statistic, n - 1)
        expected.append((symbol, n, k, statistic, p_value))
    assert_same_rows(forecasts.adf_test(spark, any_data), expected, 1e-7)


@pytest.mark.parametrize("n", [5, 25, 70, 500, 10**6])
def test_adf_p_value_crosses_five_percent_at_published_critical_values(n):
    assert adf_p_value(-3.61, n) <= 0.05 < adf_p_value(-3.40, n)
    assert (adf_p_value(-50, n), adf_p_value(50, n)) == (0.01, 0.99)


def test_fit_ar1_maximizes_exact_likelihood(spark, any_data):
    expected = [
        (
            symbol,
            len(s.train),
            *(s.fit or [None] * 3),
            s.train[-1] if len(s.train) else None,
        )
        for symbol, s in all_series(any_data).items()
    ]
    assert_same_rows(forecasts.ar1_fit(spark, any_data), expected)


def test_holdout_predictions_start_from_last_training_observation(spark, any_data):
    expected = [
        (symbol, step, *row)
        for symbol, s in get_fitted_series(any_data).items()
        for step, row in enumerate(
            zip(s.dates[-len(s.test) :], s.test, s.predict(len(s.test))), 1
        )
    ]
    assert_same_rows(forecasts.holdout_predictions(spark, any_data), expected)


def test_accuracy_skips_zero_returns_in_percentage_errors(spark, any_data):
    expected = []
    for symbol, s in get_fitted_series(any_data).items():
        errors = s.test - s.predict(len(s.test))
        pct_errors = 100 * errors[s.test != 0] / s.test[s.test != 0]
        pct_metrics = (
            (pct_errors.mean(), abs(pct_errors).mean())
            if len(pct_errors)
            else (None, None)
        )
        error_metrics = (
            errors.mean(),
            np.sqrt((errors * errors).mean()),
            abs(errors).mean(),
        )
        expected.append((symbol, len(errors), *error_metrics, *pct_metrics))
    assert_same_rows(
        forecasts.return_forecast_accuracy(spark, any_data), expected, 1e-8
    )


def test_forecast_intervals_widen_with_cumulative_error_variance(spark, any_data):
    expected = []
    for symbol, s in get_fitted_series(any_data).items():
        phi, _, sigma2 = s.fit
        std_errors = np.sqrt(sigma2 * np.cumsum(phi ** (2 * np.arange(15))))
        for step, (mean, std_error) in enumerate(zip(s.predict(15), std_errors), 1):
            bounds = [
                mean + z * std_error for z in (-1.281552, 1.281552, -1.959964, 1.959964)
            ]
            expected.append((symbol, step, mean, std_error, *bounds))
    assert_same_rows(forecasts.forecast_intervals(spark, any_data), expected)


def test_walk_forward_matches_daily_refit(spark, any_data):
    expected = []
    for symbol, s in all_series(any_data).items():
        for t in range(len(s.train), len(s.returns)):
            if fit := brute_force_ar1(s.returns[:t]):
                phi, mu, _ = fit
                predicted = mu + phi * (s.returns[t - 1] - mu)
                expected.append(
                    (symbol, s.dates[t + 1], phi, mu, s.returns[t], predicted)
                )
    assert_same_rows(forecasts.walk_forward_backtest(spark, any_data), expected)


def test_forecast_skill_compares_backtest_with_zero_return_baseline(
    spark, awkward_data
):
    backtest = collect_sorted_tuples(
        forecasts.walk_forward_backtest(spark, awkward_data)
    )
    expected = []
    for symbol, rows in itertools.groupby(backtest, lambda row: row[0]):
        actual, predicted = np.array([row[-2:] for row in rows]).T
        scores = (None, None)
        if actual.any():
            hits = (np.sign(actual) == np.sign(predicted))[actual != 0]
            scores = (
                1 - np.mean((actual - predicted) ** 2) / np.mean(actual**2),
                hits.mean(),
            )
        expected.append((symbol, len(actual), *scores))
    assert_same_rows(forecasts.forecast_skill(spark, awkward_data), expected)


def test_walk_forward_has_no_lookahead_bias(spark):
    prices = list(100 + np.cumsum(simulate_arma([], [], 59, seed=1)))
    prices_df = make_input_df(
        spark,
        "daily_prices",
        make_bars("A", [*prices, 1]) + make_bars("B", [*prices, 900]),
    )
    last_day_df = walk_forward_backtest(
        split_returns(build_price_series(prices_df))
    ).filter("abs(actual) > 100")
    first, second = collect_dicts(last_day_df.select("phi", "mu", "predicted"))
    assert first == second


def test_price_analysis_summarizes_study_period(spark, any_data, tmp_path):
    expected = []
    for symbol, s in all_series(any_data, date(2019, 1, 1), date(2021, 1, 1)).items():
        fit = [None] * 3
        if s.fit:
            fit = [*s.fit[:2], np.sqrt(np.mean((s.test - s.predict(len(s.test))) ** 2))]
        expected.append((symbol, len(s.dates), s.dates[0], s.dates[-1], *fit))
    assert_same_rows(
        forecasts.price_analysis_run(spark, any_data, str(tmp_path)), expected
    )
    output_tables = "price_chart price_acf price_pacf unit_root_tests arima_models predictions accuracy"
    for name in [*output_tables.split(), "forecasts"]:
        assert (
            list(tmp_path.glob(f"{name}/*/_SUCCESS")) and spark.table(name).count() > 0
        )


def test_price_analysis_succeeds_with_only_short_and_constant_series(
    spark, awkward_data
):
    start, end = date(2019, 1, 1), date(2019, 1, 21)
    summary_df = forecasts.price_analysis_run(
        spark, awkward_data, symbols=["FLAT", "N1"], end=end
    )
    assert collect_sorted_tuples(summary_df) == [
        ("FLAT", 20, start, date(2019, 1, 20), None, None, None),
        ("N1", 1, start, start, None, None, None),
    ]
    assert spark.table("arima_models").isEmpty()


def test_selected_arima_is_consistent_and_no_worse_than_baselines(spark, any_data):
    orders = collect_dicts(run_duckdb_query(any_data, forecasts_sql.DIFFERENCING_ORDER))
    models = collect_dicts(forecasts.arima_order_selection(spark, any_data))
    assert_same_rows(
        *([(row["symbol"], row["d"]) for row in rows] for rows in (models, orders))
    )
    for model in models:
        x = np.diff(all_series(any_data)[model["symbol"]].train, model["d"])
        ar = model["ar"]
        ma = model["ma"]
        mu = model["mu"]
        m = len(x)
        assert (len(ar), len(ma)) == (model["p"], model["q"]) and max(
            len(ar), len(ma)
        ) <= 5
        assert mu is None or model["d"] < 2
        for polynomial in ([1, *np.negative(ar)], [1, *ma]):
            assert (abs(np.roots(polynomial)) < 1).all()
        loglik = gaussian_loglik(
            x - (mu or 0), model["sigma2"] * arma_covariance(ar, ma, m)
        )
        k = len(ar) + len(ma) + (mu is not None) + 1
        assert model["loglik"] == pytest.approx(loglik, abs=1e-6)
        assert model["aicc"] == pytest.approx(
            -2 * loglik + 2 * k * m / (m - k - 1), abs=1e-5
        )
        assert model["aicc"] <= best_simple_aicc(x, model["d"] < 2) + 0.001


def test_select_arima_recovers_autocorrelations_of_long_simulated_series(spark):
    true_params = {
        "AR": ([0.5, -0.4, 0.3], []),
        "MA": ([], [0.7]),
        "BOTH": ([0.6], [0.5]),
    }
    rows = [
        (name, 0, simulate_arma(*true_params[name], 1500, seed=3).tolist())
        for name in true_params
    ]
    series_df = spark.createDataFrame(rows, STATIONARY_SERIES_SCHEMA)
    for model in collect_dicts(select_arima(series_df)):
        fitted_acov = arma_covariance(model["ar"], model["ma"], 6)[0]
        true_acov = arma_covariance(*true_params[model["symbol"]], 6)[0]
        assert fitted_acov / fitted_acov[0] == pytest.approx(
            true_acov / true_acov[0], abs=0.08
        )
    assert {
        (m["p"], m["q"])
        for m in collect_dicts(select_arima(series_df, max_p=1, max_q=0))
    } == {(1, 0)}


def test_select_arima_omits_mean_for_constant_differenced_series(spark):
    series_df = spark.createDataFrame([("A", 1, [0.1] * 20)], STATIONARY_SERIES_SCHEMA)
    (model,) = collect_dicts(select_arima(series_df))
    assert model["mu"] is None and model["sigma2"] > 0 and np.isfinite(model["aicc"])


def test_fit_arma_matches_ar1_reference_in_mixed_batch():
    short = simulate_arma([0.4], [], 30, seed=1) + 5
    long = simulate_arma([], [0.3], 200, seed=2)
    fit, _ = fit_arma(
        [short, long], np.array([1, 2]), np.array([0, 3]), np.array([True, False])
    )
    phi, mu, sigma2 = brute_force_ar1(short)
    actual = (fit["ar"][0], fit["mu"], fit["sigma2"])
    assert actual == pytest.approx((phi, mu, sigma2 * 28 / 30), abs=2e-3)


def test_batched_and_individual_arma_fits_are_identical():
    lengths = (40, 200, 450, 470)
    orders = ((3, 3), (2, 3), (0, 1), (5, 2))
    series = [simulate_arma([0.2], [], n, seed=n) for n in lengths for _ in orders]
    p, q = np.array(orders * len(lengths)).T
    with_mean = np.ones(len(series), bool)
    batched_fits = fit_arma(series, p, q, with_mean)
    assert all(fit["converged"] for fit in batched_fits)
    for i, fit in enumerate(batched_fits):
        assert fit_arma([series[i]], p[[i]], q[[i]], with_mean[[i]]) == [fit]


def test_selected_arima_is_independent_of_other_symbols_and_partitioning(spark):
    true_params = [0.5, -0.4, 0.3], [0.4]
    rows = [
        (str(n), 0, simulate_arma(*true_params, n, seed=n).tolist())
        for n in (90, 300, 310)
    ]
    series_df = spark.createDataFrame(rows, STATIONARY_SERIES_SCHEMA)
    expected = collect_sorted_tuples(select_arima(series_df.coalesce(1)))
    assert collect_sorted_tuples(select_arima(series_df)) == expected
    assert (
        collect_sorted_tuples(select_arima(series_df.filter("symbol = '300'")))
        == expected[:1]
    )


def test_select_arima_excludes_unconverged_fits(spark, monkeypatch):
    monkeypatch.setattr(arma, "_PATIENCE", 1)
    rows = [("A", 0, simulate_arma([0.8], [], 300, seed=1).tolist())]
    (model,) = collect_dicts(
        select_arima(spark.createDataFrame(rows, STATIONARY_SERIES_SCHEMA))
    )
    assert (model["p"], model["q"]) == (0, 0)


def test_long_series_loglik_matches_innovations_recursion():
    x = simulate_arma([], [-0.97], 20_000, seed=1) + 3
    (fit,) = fit_arma([x], np.array([0]), np.array([1]), np.array([True]))
    theta, sigma2 = fit["ma"][0], fit["sigma2"]
    loglik, error, variance = 0, 0, np.inf
    for z in x - fit["mu"]:
        error = z - theta * error / variance
        variance = 1 + theta**2 - theta**2 / variance
        loglik -= (
            np.log(2 * np.pi * sigma2 * variance) + error**2 / (sigma2 * variance)
        ) / 2
    assert theta == pytest.approx(-0.97, abs=0.01)
    assert fit["loglik"] == pytest.approx(loglik, abs=1e-6)


def test_worked_example(spark):
    price_changes = [(7 * i * i + 13 * i) % 101 - 50 for i in range(1, 61)]
    prices_df = make_input_df(
        spark, "daily_prices", make_bars("A", (10000 + np.cumsum(price_changes)) / 100)
    )
    series_df = build_price_series(prices_df)
    fits_df = fit_ar1(split_returns(series_df))

    def assert_close(df, expected):
        assert_same_rows(df, expected, 1e-5)

    bands_df = compute_bollinger_bands(prices_df).filter("trade_date = '2019-01-20'")
    assert_close(
        bands_df.select("mavg", "lower_band", "pct_b"), [(99.139, 98.634465, 0.391980)]
    )
    acov_lag2_df = compute_autocovariances(series_df, 2)
    acov_lag3_df = compute_autocovariances(series_df, 3)
    assert_close(
        acf(acov_lag2_df).select("lag", "acf"), [(0, 1.0), (1, 0.904422), (2, 0.837616)]
    )
    assert_close(
        pacf(acov_lag3_df).select("lag", "pacf"),
        [(1, 0.904422), (2, 0.107884), (3, 0.054347)],
    )
    assert_close(adf_test(series_df).select("lag_order", "statistic"), [(3, -1.106296)])
    assert_close(
        difference_until_stationary(split_returns(series_df)).select("d"), [(0,)]
    )
    assert_close(
        fits_df.select("n_train", "phi", "mu", "sigma2"),
        [(53, -0.238435, -0.034260, 0.076580)],
    )
    forecast_df = compute_forecast_intervals(fits_df, steps=2).select(
        "step", "forecast", "std_error"
    )
    assert_close(forecast_df, [(1, 0.066984, 0.276731), (2, -0.058400, 0.284489)])
