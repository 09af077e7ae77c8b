"""DuckDB reference SQL for the basket queries."""

from tallyfold.plans.inputs_sql import SALES_INPUTS

_MINING_CTES = f"""{SALES_INPUTS},
baskets AS (
    SELECT
        invoice_no,
        list_sort(list_distinct(list(description))) AS items,
        row_number() OVER (ORDER BY invoice_no) AS basket_id,
        count(*) OVER () AS n_baskets
    FROM named_goods
    GROUP BY invoice_no
),
singles AS (
    SELECT name, n_baskets, list(basket_id) AS holders
    FROM (SELECT unnest(items) AS name, basket_id, n_baskets FROM baskets)
    GROUP BY ALL
    HAVING count(*) >= 0.025 * n_baskets
),
itemsets AS (
    SELECT [name] AS items, holders FROM singles
    UNION ALL
    SELECT list_append(i.items, s.name), list_intersect(i.holders, s.holders)
    FROM itemsets i JOIN singles s ON s.name > i.items[-1]
    WHERE len(list_intersect(i.holders, s.holders)) >= 0.025 * s.n_baskets
),
rules AS (
    SELECT
        x.items AS antecedent,
        y.name AS consequent,
        len(xy.holders) / len(x.holders) AS confidence,
        len(xy.holders) / y.n_baskets AS support,
        confidence / (len(y.holders) / y.n_baskets) AS lift
    FROM itemsets xy
    JOIN singles y ON list_contains(xy.items, y.name)
    JOIN itemsets x ON x.items = [item FOR item IN xy.items IF item <> y.name]
    WHERE confidence >= 0.5
),
links AS (
    SELECT array_to_string(antecedent, ' + ') AS antecedent, consequent, confidence FROM rules
),
nodes AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS row_id
    FROM (SELECT antecedent AS name FROM links UNION SELECT consequent FROM links)
)
"""

INVOICE_BASKETS = f"{_MINING_CTES} SELECT invoice_no, items FROM baskets"

FREQUENT_ITEMSETS = f"{_MINING_CTES} SELECT items, len(holders) AS freq FROM itemsets"

ITEMSET_REPORT = f"""{_MINING_CTES}
SELECT
    array_to_string(items, '-') AS itemset,
    len(holders) AS freq,
    row_number() OVER (ORDER BY freq DESC, itemset) <= 20 AS in_top_20
FROM itemsets
WHERE len(items) > 1
"""

ASSOCIATION_RULES = f"{_MINING_CTES} SELECT * FROM rules"

RULE_NODES = (
    f"{_MINING_CTES} SELECT name, '1' AS node_group, row_id, 20 AS node_size FROM nodes"
)

RULE_EDGES = f"""{_MINING_CTES}
SELECT links.*, a.row_id AS antecedent_row_id, c.row_id AS consequent_row_id
FROM links JOIN nodes a ON a.name = antecedent JOIN nodes c ON c.name = consequent
"""

RULE_NETWORK_CLUSTERS = f"""{_MINING_CTES},
steps AS (
    SELECT antecedent AS here, consequent AS there FROM links
    UNION ALL
    SELECT consequent, antecedent FROM links
),
reachable AS (
    SELECT name, name AS here FROM nodes
    UNION
    SELECT name, there FROM reachable JOIN steps USING (here)
)
SELECT name, min(here) AS cluster_name, count(*) AS cluster_size FROM reachable GROUP BY name
"""

BASKET_SUGGESTIONS = f"""{_MINING_CTES}
SELECT invoice_no, consequent AS suggestion, count(*) AS n_rules, max(confidence) AS confidence
FROM baskets JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY ALL
"""

COUNTRY_PAIR_RULES = f"""{SALES_INPUTS},
entries AS (
    SELECT DISTINCT
        country, description, dense_rank() OVER (ORDER BY country, invoice_no) AS basket_id
    FROM named_goods
),
counted AS (
    SELECT
        *,
        count(DISTINCT basket_id) OVER (PARTITION BY country) AS n_baskets,
        count(*) OVER (PARTITION BY country, description) AS n_holders
    FROM entries
    QUALIFY n_holders >= greatest(5, 0.025 * n_baskets)
)
SELECT
    a.country, a.description AS antecedent, b.description AS consequent,
    count(*) AS freq,
    count(*) / a.n_holders AS confidence
FROM counted a JOIN counted b ON a.basket_id = b.basket_id AND a.description <> b.description
GROUP BY a.country, a.description, b.description, a.n_holders, a.n_baskets
HAVING freq >= 5 AND freq >= 0.025 * a.n_baskets AND confidence >= 0.5
"""

# Exact support for every pair that approx_frequent_pairs may return.
EXACT_PAIR_SUPPORTS = f"""{_MINING_CTES},
entries AS (SELECT unnest(items) AS name, basket_id, n_baskets FROM baskets)
SELECT a.name AS item_a, b.name AS item_b, count(*) / a.n_baskets AS support
FROM entries a JOIN entries b ON a.basket_id = b.basket_id AND a.name < b.name
GROUP BY a.name, b.name, a.n_baskets
HAVING support >= 0.02
"""
