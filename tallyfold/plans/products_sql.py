"""DuckDB reference SQL for the product queries."""

from tallyfold.plans.inputs_sql import SALES_INPUTS

_PRODUCT_TYPE = """
CASE regexp_matches(stock_code, '[A-Za-z]$')
    WHEN true THEN 'Variation' WHEN false THEN 'Regular'
END AS product_type
"""

_ORDER_BY_REVENUE = (
    "ORDER BY sales_amount DESC NULLS LAST, stock_code, description NULLS FIRST"
)

_REVENUE_SHARE_CTES = f"""{SALES_INPUTS},
totals AS (
    SELECT
        stock_code, description,
        sum(quantity * unit_price) AS sales_amount,
        sum(quantity)::BIGINT AS sales_quantity,
        avg(unit_price) AS avg_price
    FROM named_goods
    GROUP BY ALL
),
thousandths AS (
    SELECT *, (1000 * sales_amount)::HUGEINT AS own, sum(own) OVER () AS total FROM totals
),
shares AS (
    SELECT
        * EXCLUDE (own, total),
        round((100000 * own // nullif(total, 0))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(38, 2)
            AS sales_percent
    FROM thousandths
)
"""

PRODUCTS = f"{SALES_INPUTS} SELECT * FROM products"

PRODUCT_COUNT = f"""{SALES_INPUTS}
SELECT count(DISTINCT stock_code) AS n_dist_products FROM valid_lines
"""

AMBIGUOUS_PRODUCTS = f"""{SALES_INPUTS}
SELECT stock_code, count(DISTINCT description) AS n_desc
FROM valid_lines
GROUP BY stock_code
HAVING n_desc > 1
"""

DESCRIPTION_CONFLICTS = f"""{SALES_INPUTS},
conflicts AS (
    SELECT
        stock_code, description, count(description) OVER (PARTITION BY stock_code) AS n_desc, n_rows
    FROM spellings
    WHERE stock_code IS NOT NULL
    QUALIFY n_desc > 1
)
SELECT
    *,
    row_number() OVER (ORDER BY n_desc DESC, stock_code, n_rows DESC, description NULLS FIRST)
        AS sort_position
FROM conflicts
"""

RELABELLED_LINES = f"{SALES_INPUTS} SELECT * FROM named_lines"

MERCHANDISE_LINES = f"{SALES_INPUTS} SELECT * FROM named_goods"

MERCHANDISE_LINES_SINGLE_NAME = f"""{SALES_INPUTS},
first_names AS (SELECT stock_code, min(description) AS name FROM products GROUP BY ALL)
SELECT g.* REPLACE (name AS description)
FROM goods g JOIN first_names f ON g.stock_code = f.stock_code
"""

PRODUCT_CATALOG = f"""{SALES_INPUTS}
SELECT
    stock_code, description, {_PRODUCT_TYPE},
    row_number() OVER (ORDER BY stock_code NULLS FIRST, description NULLS FIRST) AS sort_position
FROM products
"""

PRODUCT_LOOKUP = f"""{SALES_INPUTS}
SELECT stock_code, description, 'family' AS matched_by
FROM products WHERE stock_code LIKE '15056%' OR stock_code LIKE '16161%'
UNION ALL
SELECT stock_code, description, 'code'
FROM products WHERE stock_code IN ('16014', '16015', '16016')
"""

PRODUCT_TYPE_COUNTS = f"""{SALES_INPUTS}
SELECT {_PRODUCT_TYPE}, count(*) AS n_rows, count(DISTINCT stock_code) AS n_codes
FROM products
GROUP BY ALL
"""

PRODUCT_FAMILY_SALES = f"""{SALES_INPUTS}
SELECT
    left(stock_code, 5) AS family,
    count(DISTINCT stock_code) AS n_codes,
    count(DISTINCT stock_code) FILTER (regexp_matches(stock_code, '[A-Za-z]$')) AS n_variations,
    sum(quantity)::BIGINT AS sales_quantity,
    sum(quantity * unit_price) AS sales_amount
FROM goods
GROUP BY ALL
"""

PRODUCT_TYPE_REVENUE = f"""{SALES_INPUTS}
SELECT {_PRODUCT_TYPE}, sum(quantity * unit_price) AS sales_amount FROM named_lines GROUP BY ALL
"""

TOP_PRODUCTS = f"""{SALES_INPUTS},
totals AS (
    SELECT stock_code, description, sum(quantity * unit_price) AS sales_amount
    FROM named_lines
    GROUP BY ALL
)
SELECT *, (row_number() OVER ({_ORDER_BY_REVENUE}))::INTEGER AS sort_position
FROM totals
QUALIFY sort_position <= 100
"""

PRODUCT_SALES = f"{_REVENUE_SHARE_CTES} SELECT * FROM shares"

REVENUE_PARETO = f"""{_REVENUE_SHARE_CTES}
SELECT
    stock_code, description, sales_amount, sales_percent,
    rank() OVER (ORDER BY sales_amount DESC) AS amount_rank,
    sum(sales_amount) OVER ({_ORDER_BY_REVENUE}) AS cum_revenue,
    sum(sales_percent) OVER ({_ORDER_BY_REVENUE}) AS cum_percent
FROM shares
WHERE sales_amount IS NOT NULL
QUALIFY amount_rank <= 100
"""

TOP_PRODUCTS_BY_GROUP = f"""{SALES_INPUTS},
totals AS (
    SELECT
        if(customer_id IS NULL, 'Retail', 'Wholesale') AS customer_group,
        description,
        sum(quantity * unit_price) AS sales_amount
    FROM named_goods
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY customer_group ORDER BY sales_amount DESC) AS amount_rank
FROM totals
WHERE sales_amount IS NOT NULL
QUALIFY amount_rank <= 10
"""
