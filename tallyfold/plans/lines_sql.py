"""DuckDB reference SQL for the invoice line queries."""

from tallyfold.plans.inputs_sql import SALES_INPUTS

SALES_LEDGER = f"""{SALES_INPUTS}
SELECT 'lines' AS stage, count(*) AS n_rows, sum(quantity * unit_price) AS amount FROM lines
UNION ALL SELECT 'invoices', count(*), sum(invoice_amount) FROM invoices
UNION ALL SELECT 'valid_lines', count(*), sum(quantity * unit_price) FROM valid_lines
UNION ALL SELECT 'valid_invoices', count(*), sum(invoice_amount) FROM valid_invoices
UNION ALL SELECT 'products', count(*), NULL FROM products
UNION ALL SELECT 'named_lines', count(*), sum(quantity * unit_price) FROM named_lines
UNION ALL SELECT 'merchandise_lines', count(*), sum(quantity * unit_price) FROM named_goods
UNION ALL SELECT 'baskets', count(*), NULL FROM (SELECT DISTINCT invoice_no FROM named_goods)
UNION ALL SELECT 'ratings', count(customer_id), NULL
    FROM (SELECT DISTINCT customer_id, stock_code, description FROM named_goods)
"""

CLEAN_LINES = f"{SALES_INPUTS} SELECT * FROM lines"

VALID_LINES = f"{SALES_INPUTS} SELECT * FROM valid_lines"

TABLE_SHAPE = "SELECT count(*) AS n_rows, 8 AS n_columns FROM invoice_lines"

LINE_PROFILE = """
SELECT
    count(*) AS n_records,
    count(DISTINCT invoice_no) AS n_invoices,
    count(*) - count(invoice_no) AS n_missing_inv_rec,
    count(DISTINCT customer_id) AS n_customers,
    count(*) - count(customer_id) AS n_missing_cust_rec,
    count(DISTINCT stock_code) AS n_dist_stocks,
    count(*) - count(stock_code) AS n_missing_stocks,
    count(DISTINCT description) AS n_dist_desc,
    count(*) - count(description) AS n_missing_desc,
    count(*) - count(quantity) AS n_missing_quant,
    count(*) - count(unit_price) AS n_missing_prices
FROM invoice_lines
"""

# Exact counts for the metrics that approx_line_profile estimates.
EXACT_PERIOD_PROFILE = """
SELECT
    period,
    count(*) AS n_records,
    count(DISTINCT invoice_no) AS n_invoices,
    count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT stock_code) AS n_dist_stocks,
    count(DISTINCT description) AS n_dist_desc
FROM (
    SELECT *, unnest([coalesce(strftime(invoice_date, '%Y-%m'), 'undated'), 'all']) AS period
    FROM invoice_lines
)
GROUP BY period
"""
