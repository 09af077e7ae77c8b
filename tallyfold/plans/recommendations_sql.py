"""DuckDB reference SQL for the recommender's inputs and its popularity baseline."""

from tallyfold.plans.inputs_sql import SALES_INPUTS

_RATING_CTES = f"""{SALES_INPUTS},
ratings AS (
    SELECT
        customer_id, stock_code, description,
        sum(quantity)::BIGINT AS quantity,
        rank() OVER (ORDER BY stock_code) AS stock_id
    FROM named_goods
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, stock_code, description
)
"""

CUSTOMER_RATINGS = f"{_RATING_CTES} SELECT * FROM ratings"

RATING_COUNT = f"{_RATING_CTES} SELECT count(*) AS row_count FROM ratings"

ITEM_DICTIONARY = (
    f"{_RATING_CTES} SELECT DISTINCT stock_code, description, stock_id FROM ratings"
)

CUSTOMER_HISTORY = f"""{_RATING_CTES}
SELECT
    * EXCLUDE (stock_id),
    rank() OVER (PARTITION BY customer_id ORDER BY quantity DESC NULLS LAST) AS quantity_rank
FROM ratings
"""

TRAINING_RATINGS = f"""{SALES_INPUTS}
SELECT customer_id, stock_code, sum(quantity)::BIGINT AS quantity
FROM goods
WHERE customer_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""

# The output columns of evaluate_recommender that do not depend on the fitted model.
HOLDOUT_BASELINE = f"""{SALES_INPUTS},
sided AS (
    SELECT
        *,
        invoice_date::DATE AS day,
        (day = max(day) OVER own AND day > min(day) OVER own) IS TRUE AS held_out
    FROM goods
    WHERE customer_id IS NOT NULL
    WINDOW own AS (PARTITION BY customer_id)
),
ratings AS (
    SELECT held_out, customer_id, stock_code, sum(quantity) > 0 AS liked
    FROM sided
    WHERE quantity IS NOT NULL
    GROUP BY ALL
),
best_sellers AS (
    SELECT stock_code FROM ratings WHERE NOT held_out
    GROUP BY stock_code ORDER BY count(*) FILTER (liked) DESC, stock_code LIMIT 5
)
SELECT
    count(DISTINCT customer_id) AS n_customers,
    count(*) AS n_targets,
    count(*) FILTER (stock_code IN (FROM best_sellers)) AS popular_hits
FROM ratings
WHERE held_out AND liked
"""
