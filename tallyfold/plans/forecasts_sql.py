"""DuckDB reference SQL for the time series queries that do not need a numerical solver."""

from tallyfold.plans.inputs_sql import PRICE_INPUTS

LOG_RETURNS = (
    f"{PRICE_INPUTS} SELECT symbol, trade_date, adjusted_price, log_return FROM series"
)

RETURN_SPLIT = f"""{PRICE_INPUTS}
SELECT symbol, trade_date, t AS row_index, log_return, if(t <= 0.9 * n, 'train', 'test') AS split
FROM series
"""

PRICE_ACF = f"""{PRICE_INPUTS},
centred AS (
    SELECT symbol, t, n, adjusted_price - avg(adjusted_price) OVER own AS d
    FROM series
    WINDOW own AS (PARTITION BY symbol)
    QUALIFY min(adjusted_price) OVER own < max(adjusted_price) OVER own
),
products AS (
    SELECT a.symbol, a.n, (a.t - b.t)::INTEGER AS lag, sum(a.d * b.d) AS total
    FROM centred a JOIN centred b ON a.symbol = b.symbol AND a.t - b.t BETWEEN 0 AND 10 * log10(a.n)
    GROUP BY ALL
)
SELECT
    symbol, lag,
    total / first(total) OVER (PARTITION BY symbol ORDER BY lag) AS acf,
    1.96 / sqrt(n) AS bound
FROM products
"""

DIFFERENCING_ORDER = f"""{PRICE_INPUTS},
training AS (
    SELECT symbol, t, log_return FROM series
    WHERE t BETWEEN 2 AND 0.9 * n
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 10
),
tested AS (
    SELECT symbol, 0 AS d, t, log_return AS x FROM training
    UNION ALL
    SELECT symbol, 1, t, log_return - lag(log_return) OVER (PARTITION BY symbol ORDER BY t)
    FROM training
),
errors AS (
    SELECT
        symbol, d, t,
        x - avg(x) OVER own AS e,
        floor(3 * sqrt(count(*) OVER own) / 13) AS max_lag
    FROM tested
    WHERE x IS NOT NULL
    WINDOW own AS (PARTITION BY symbol, d)
    QUALIFY min(x) OVER own < max(x) OVER own
),
variances AS (
    SELECT a.symbol, a.d, sum((1 - abs(a.t - b.t) / (a.max_lag + 1)) * a.e * b.e) AS v
    FROM errors a JOIN errors b ON a.symbol = b.symbol AND a.d = b.d AND abs(a.t - b.t) <= a.max_lag
    GROUP BY ALL
),
tests AS (
    SELECT symbol, d, avg(running * running) / v AS statistic
    FROM (SELECT symbol, d, sum(e) OVER (PARTITION BY symbol, d ORDER BY t) AS running FROM errors)
    JOIN variances USING (symbol, d)
    GROUP BY symbol, d, v
)
SELECT
    plain.symbol,
    plain.statistic AS kpss_statistic,
    CASE WHEN plain.statistic <= 0.463 THEN 0 WHEN once.statistic > 0.463 THEN 2 ELSE 1 END AS d
FROM tests plain LEFT JOIN tests once ON once.symbol = plain.symbol AND once.d = 1
WHERE plain.d = 0
"""
