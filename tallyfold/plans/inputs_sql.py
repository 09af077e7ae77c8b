"""Shared DuckDB CTEs that prepare the inputs for the reference queries."""

SALES_INPUTS = """
WITH RECURSIVE
lines AS (
    SELECT
        * REPLACE (CASE country WHEN 'EIRE' THEN 'Ireland' ELSE country END AS country),
        CASE WHEN invoice_no IN ('581483', '541431', '556444') THEN 'Cancelled' END
            AS invoice_status,
        nullif(regexp_extract(invoice_no, '^[A-Za-z]'), '') AS invoice_prefix
    FROM invoice_lines
),
invoices AS (
    SELECT
        invoice_no, customer_id, country,
        max(invoice_date) AS invoice_date,
        count(DISTINCT stock_code) AS line_items,
        sum(quantity)::BIGINT AS item_quantity,
        sum(quantity * unit_price) AS invoice_amount,
        invoice_status, invoice_prefix
    FROM lines
    GROUP BY ALL
),
valid_invoices AS (
    SELECT
        * EXCLUDE (invoice_status, invoice_prefix),
        if(customer_id IS NULL, 'Retail', 'Wholesale') AS customer_group
    FROM invoices
    WHERE invoice_status IS NULL AND invoice_prefix IS NULL
),
valid_lines AS (
    SELECT * EXCLUDE (invoice_status, invoice_prefix)
    FROM lines
    WHERE invoice_status IS NULL AND invoice_prefix IS NULL
),
spellings AS (
    SELECT stock_code, description, count(*) AS n_rows FROM valid_lines GROUP BY ALL
),
products AS (
    SELECT * FROM spellings QUALIFY n_rows = max(n_rows) OVER (PARTITION BY stock_code)
),
named_lines AS (
    SELECT l.* REPLACE (p.description AS description)
    FROM valid_lines l JOIN products p ON l.stock_code = p.stock_code
),
fees AS (SELECT unnest(['DOT', 'POST', 'M', 'AMAZONFEE']) AS stock_code),
goods AS (SELECT * FROM valid_lines WHERE stock_code NOT IN (FROM fees)),
named_goods AS (SELECT * FROM named_lines WHERE stock_code NOT IN (FROM fees))
"""

PRICE_INPUTS = """
WITH
bars AS (SELECT DISTINCT * FROM daily_prices),
series AS (
    SELECT
        symbol, trade_date, adjusted_price,
        row_number() OVER in_time AS t,
        count(*) OVER (PARTITION BY symbol) AS n,
        100 * ln(adjusted_price / lag(adjusted_price) OVER in_time) AS log_return
    FROM bars
    WHERE adjusted_price > 0 AND isfinite(adjusted_price)
    WINDOW in_time AS (PARTITION BY symbol ORDER BY trade_date)
)
"""
