"""DuckDB reference SQL for the country queries."""

from tallyfold.plans.inputs_sql import SALES_INPUTS

_REVENUE_CTES = f"""{SALES_INPUTS},
revenue AS (SELECT country, sum(quantity * unit_price) AS amount FROM valid_lines GROUP BY ALL)
"""

REVENUE_BY_COUNTRY = f"{_REVENUE_CTES} SELECT * FROM revenue"

REVENUE_BY_COUNTRY_AND_GROUP = f"""{SALES_INPUTS}
SELECT
    country,
    if(customer_id IS NULL, 'Retail', 'Wholesale') AS customer_group,
    count(*) AS n_lines,
    sum(quantity * unit_price) AS amount
FROM valid_lines
GROUP BY ALL
"""

COUNTRY_REVENUE_MAP = f"""{_REVENUE_CTES},
whole AS (
    SELECT *, if(abs(amount) % 2 = 0.5, trunc(amount), round(amount))::HUGEINT AS units
    FROM revenue
    WHERE amount IS NOT NULL
)
SELECT
    country, country_code, amount,
    CASE WHEN amount >= 0 THEN least(trunc(amount)::HUGEINT // 50000, 6)::INTEGER END AS band,
    '<strong>' || country || '</strong><br/>' || replace(format('{{:,}}', units), ',', '.')
        || ' GBP' AS label
FROM whole JOIN world_countries ON country = country_name
"""

UNMAPPED_REVENUE = rf"""{_REVENUE_CTES}
SELECT
    country, amount,
    (
        SELECT min(country_name) FROM world_countries
        WHERE lower(regexp_replace(country_name, '[\s\pZ]', '', 'g'))
            = lower(regexp_replace(country, '[\s\pZ]', '', 'g'))
    ) AS likely_country
FROM revenue ANTI JOIN world_countries ON country = country_name
WHERE amount IS NOT NULL
"""

REVENUE_RECONCILIATION = f"""{SALES_INPUTS},
name_counts AS (SELECT stock_code, count(*)::INTEGER AS k FROM products GROUP BY ALL),
marked AS (
    SELECT
        *,
        quantity * unit_price AS amount,
        invoice_status IS NULL AND invoice_prefix IS NULL AS is_valid,
        stock_code IN (FROM fees) AS is_fee
    FROM lines LEFT JOIN name_counts USING (stock_code)
)
SELECT
    country,
    coalesce(sum(amount), 0) AS gross_amount,
    coalesce(sum(amount) FILTER (invoice_prefix IS NOT NULL), 0) AS prefixed_amount,
    coalesce(sum(amount) FILTER (invoice_status IS NOT NULL), 0) AS flagged_amount,
    coalesce(sum(amount) FILTER (is_valid), 0) AS valid_amount,
    coalesce(sum(amount) FILTER (is_valid AND stock_code IS NULL), 0) AS uncoded_amount,
    coalesce(sum(amount) FILTER (is_valid AND is_fee), 0) AS fee_amount,
    coalesce(sum(amount * (k - 1)) FILTER (is_valid AND NOT is_fee), 0) AS tie_excess,
    coalesce(sum(amount * k) FILTER (is_valid AND NOT is_fee), 0) AS merchandise_amount
FROM marked
GROUP BY country
"""
