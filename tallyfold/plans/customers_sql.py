"""DuckDB reference SQL for the customer queries."""

from tallyfold.plans.inputs_sql import SALES_INPUTS

_CUSTOMER_CTES = f"""{SALES_INPUTS},
buyers AS (
    SELECT
        customer_id,
        count(*) AS num_invoices,
        sum(invoice_amount) AS amount_spent,
        min(invoice_date) AS first_purchase,
        sum(invoice_amount)::DOUBLE / count(*) AS avg_purchase_value
    FROM valid_invoices
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
"""

VALID_INVOICES = f"{SALES_INPUTS} SELECT * FROM valid_invoices"

LINE_ITEM_HISTOGRAM = f"""{SALES_INPUTS}
SELECT
    line_items,
    'Suspected ' || lower(customer_group) AS suspected_group,
    count(*) AS num_invoices,
    sum(invoice_amount) AS invoice_amounts
FROM valid_invoices
GROUP BY ALL
"""

CUSTOMER_GROUP_SUMMARY = f"""{SALES_INPUTS}
SELECT customer_group, count(*) AS n_invoices, sum(invoice_amount) AS invoice_amount
FROM valid_invoices
GROUP BY ALL
"""

PURCHASE_FREQUENCY = f"""{_CUSTOMER_CTES}
SELECT num_invoices, count(*) AS num_customers FROM buyers GROUP BY ALL
"""

PURCHASE_FREQUENCY_BANDS = f"""{_CUSTOMER_CTES},
banded AS (
    SELECT if(num_invoices <= 5, num_invoices - 1, least(4 + (num_invoices - 1) // 5, 8)) AS band
    FROM buyers
)
SELECT
    band::INTEGER AS band,
    ['1', '2', '3', '4', '5', '6-10', '11-15', '16-20', '21+'][band + 1] AS label,
    count(*) AS num_customers
FROM banded
GROUP BY ALL
"""

CUSTOMER_SUMMARY = f"{_CUSTOMER_CTES} SELECT * FROM buyers"

TOP_CUSTOMERS = f"""{_CUSTOMER_CTES}
SELECT *, rank() OVER (ORDER BY amount_spent DESC) AS spend_rank
FROM buyers
WHERE amount_spent IS NOT NULL
QUALIFY spend_rank <= 10 AND num_invoices >= 4
"""
