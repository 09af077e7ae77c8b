"""DuckDB reference SQL for the price queries."""

from tallyfold.plans.inputs_sql import PRICE_INPUTS

_QUOTE_CTES = rf"""{PRICE_INPUTS},
answers AS (SELECT *, regexp_split_to_array(body, '\r?\n') AS body_lines FROM quote_downloads),
quote_lines AS (
    SELECT
        symbol, fetched_at, download_id,
        unnest(body_lines) AS line,
        generate_subscripts(body_lines, 1) AS line_no
    FROM answers
    WHERE body_lines[1] = 'Date,Open,High,Low,Close,Adj Close,Volume'
),
quotes AS (
    SELECT
        symbol,
        try_cast(field[1] AS DATE) AS trade_date,
        try_cast(field[2] AS DOUBLE) AS open_price,
        try_cast(field[3] AS DOUBLE) AS high_price,
        try_cast(field[4] AS DOUBLE) AS low_price,
        try_cast(field[5] AS DOUBLE) AS close_price,
        try_cast(field[7] AS BIGINT) AS volume,
        try_cast(field[6] AS DOUBLE) AS adjusted_price
    FROM (SELECT *, string_split(line, ',') AS field FROM quote_lines)
    WHERE regexp_full_match(line, '\d{{4}}-\d\d-\d\d(,(-?\d+(\.\d+)?|null)?){{5}},(-?\d+|null)?')
        AND regexp_matches(line, ',-?\d')
        AND trade_date >= DATE '0001-01-01'
        AND (volume IS NOT NULL OR field[7] IN ('', 'null'))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, download_id DESC, line_no DESC
    )
)
"""

_BAND_CTES = f"""{PRICE_INPUTS},
usable AS (
    SELECT symbol, trade_date, (high_price + low_price + close_price) / 3 AS typical_price
    FROM bars
    WHERE isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
),
windows AS (
    SELECT
        *,
        list(typical_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
            AS recent
    FROM usable
),
bands AS (
    SELECT
        symbol, trade_date, typical_price,
        CASE WHEN len(recent) = 20 THEN list_avg(recent) END AS mavg,
        mavg - 2 * list_stddev_pop(recent) AS lower_band,
        mavg + 2 * list_stddev_pop(recent) AS upper_band,
        CASE WHEN list_min(recent) < list_max(recent)
            THEN (typical_price - lower_band) / (upper_band - lower_band)
        END AS pct_b
    FROM windows
)
"""

DOWNLOADED_BARS = f"{_QUOTE_CTES} SELECT * FROM quotes"

UPSERTED_BARS = f"""{_QUOTE_CTES}
SELECT *, 'kept' AS outcome FROM bars ANTI JOIN quotes USING (symbol, trade_date)
UNION ALL SELECT *, 'replaced' FROM quotes SEMI JOIN bars USING (symbol, trade_date)
UNION ALL SELECT *, 'inserted' FROM quotes ANTI JOIN bars USING (symbol, trade_date)
"""

PRICE_HISTORY = (
    f"{PRICE_INPUTS} SELECT * FROM bars WHERE year(trade_date) IN (2019, 2020)"
)

PRICE_FIELDS = f"""{PRICE_INPUTS}
SELECT
    symbol, trade_date,
    unnest(['open', 'high', 'low', 'close', 'volume', 'adjusted']) AS field,
    unnest([open_price, high_price, low_price, close_price, volume, adjusted_price]) AS field_value
FROM bars
"""

BOLLINGER_BANDS = f"{_BAND_CTES} SELECT * FROM bands"

LATEST_BANDS = f"""{_BAND_CTES}
SELECT * FROM bands QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

RECENT_PRICE_CHART = f"""{_BAND_CTES}
SELECT * EXCLUDE (adjusted_price, typical_price, pct_b)
FROM bars LEFT JOIN bands USING (symbol, trade_date)
QUALIFY date_diff('month', trade_date, max(trade_date) OVER (PARTITION BY symbol)) < 6
"""
