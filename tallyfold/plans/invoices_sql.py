"""DuckDB reference SQL for the invoice queries."""

from tallyfold.plans.inputs_sql import SALES_INPUTS

INVOICES = f"{SALES_INPUTS} SELECT * FROM invoices"

INVOICE_KEY_CHECK = f"""{SALES_INPUTS}
SELECT count(*) AS n_rows, count(DISTINCT invoice_no) AS n_distinct_invoices FROM invoices
"""

SPLIT_INVOICES = f"""{SALES_INPUTS}
SELECT *, count(invoice_no) OVER (PARTITION BY invoice_no) AS n_rows
FROM invoices
QUALIFY n_rows > 1
"""

INVOICE_TYPE_SUMMARY = f"""{SALES_INPUTS}
SELECT
    coalesce(replace(invoice_prefix, 'C', 'Cancellation'), 'Regular') AS invoice_type,
    invoice_prefix,
    count(*) AS n_invoices,
    sum(invoice_amount) AS amount
FROM invoices
GROUP BY invoice_prefix
"""

LARGEST_CANCELLATIONS = f"""{SALES_INPUTS}
SELECT
    * EXCLUDE (invoice_status, invoice_prefix),
    rank() OVER (ORDER BY invoice_amount) AS amount_rank
FROM invoices
WHERE invoice_prefix = 'C' AND invoice_amount IS NOT NULL
QUALIFY amount_rank <= 10
"""

CANCELLATION_MATCHES = f"""{SALES_INPUTS}
SELECT
    c.invoice_no AS cancel_no, c.invoice_date AS cancel_date, c.invoice_amount AS cancel_amount,
    i.invoice_no, i.invoice_date, i.invoice_amount
FROM invoices c JOIN invoices i ON c.invoice_no = 'C' || i.invoice_no
WHERE i.invoice_amount IS NOT NULL
"""

INVOICES_BY_AMOUNT = f"""{SALES_INPUTS}
SELECT * FROM invoices
WHERE abs(invoice_amount) IN (168469.60, 77183.60, 38970.00, 22998.40, 17836.46, 16888.02, 16453.71)
"""

REVERSED_SALES = f"""{SALES_INPUTS}
SELECT
    c.invoice_no AS cancel_no, c.customer_id, c.country,
    c.invoice_date AS cancel_date, c.invoice_amount AS cancel_amount,
    s.invoice_no, s.invoice_date
FROM invoices c JOIN invoices s
    ON s.customer_id = c.customer_id
    AND s.invoice_amount = -c.invoice_amount
    AND s.invoice_date <= c.invoice_date
WHERE c.invoice_prefix = 'C' AND c.invoice_amount < 0
    AND s.invoice_no IS NOT NULL AND s.invoice_prefix IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.invoice_no, c.customer_id, c.country
    ORDER BY s.invoice_date DESC, s.invoice_no DESC
)
"""
