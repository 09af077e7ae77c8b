"""Check each query that has a SQL equivalent against DuckDB's result for that SQL."""

import pytest
from pyspark.ml.fpm import FPGrowth

from tallyfold.plans import (
    baskets,
    baskets_sql,
    countries,
    countries_sql,
    customers,
    customers_sql,
    forecasts,
    forecasts_sql,
    invoices,
    invoices_sql,
    lines,
    lines_sql,
    prices,
    prices_sql,
    products,
    products_sql,
    recommendations,
    recommendations_sql,
    streams,
)
from tests.support import assert_matches_sql, assert_same_rows, run_duckdb_query

SQL_BY_QUERY = {
    lines.sales_analysis_run: lines_sql.SALES_LEDGER,
    lines.clean_line_store: lines_sql.CLEAN_LINES,
    lines.valid_lines: lines_sql.VALID_LINES,
    lines.table_shape: lines_sql.TABLE_SHAPE,
    lines.line_profile: lines_sql.LINE_PROFILE,
    invoices.invoice_store: invoices_sql.INVOICES,
    invoices.invoice_key_check: invoices_sql.INVOICE_KEY_CHECK,
    invoices.split_invoices: invoices_sql.SPLIT_INVOICES,
    invoices.invoice_type_summary: invoices_sql.INVOICE_TYPE_SUMMARY,
    invoices.largest_cancellations: invoices_sql.LARGEST_CANCELLATIONS,
    invoices.cancellation_matches: invoices_sql.CANCELLATION_MATCHES,
    invoices.invoices_by_amount: invoices_sql.INVOICES_BY_AMOUNT,
    invoices.reversed_sales: invoices_sql.REVERSED_SALES,
    customers.valid_invoices: customers_sql.VALID_INVOICES,
    customers.line_item_histogram: customers_sql.LINE_ITEM_HISTOGRAM,
    customers.customer_group_summary: customers_sql.CUSTOMER_GROUP_SUMMARY,
    customers.purchase_frequency: customers_sql.PURCHASE_FREQUENCY,
    customers.purchase_frequency_bands: customers_sql.PURCHASE_FREQUENCY_BANDS,
    customers.customer_summary: customers_sql.CUSTOMER_SUMMARY,
    customers.top_customers: customers_sql.TOP_CUSTOMERS,
    countries.revenue_by_country: countries_sql.REVENUE_BY_COUNTRY,
    countries.country_revenue_map: countries_sql.COUNTRY_REVENUE_MAP,
    countries.unmapped_revenue: countries_sql.UNMAPPED_REVENUE,
    countries.revenue_reconciliation: countries_sql.REVENUE_RECONCILIATION,
    products.product_store: products_sql.PRODUCTS,
    products.product_count: products_sql.PRODUCT_COUNT,
    products.ambiguous_products: products_sql.AMBIGUOUS_PRODUCTS,
    products.description_conflicts: products_sql.DESCRIPTION_CONFLICTS,
    products.relabel_lines: products_sql.RELABELLED_LINES,
    products.merchandise_lines: products_sql.MERCHANDISE_LINES,
    products.merchandise_lines_single_name: products_sql.MERCHANDISE_LINES_SINGLE_NAME,
    products.product_catalog: products_sql.PRODUCT_CATALOG,
    products.product_lookup: products_sql.PRODUCT_LOOKUP,
    products.product_type_counts: products_sql.PRODUCT_TYPE_COUNTS,
    products.product_family_sales: products_sql.PRODUCT_FAMILY_SALES,
    products.product_type_revenue: products_sql.PRODUCT_TYPE_REVENUE,
    products.top_products: products_sql.TOP_PRODUCTS,
    products.product_sales: products_sql.PRODUCT_SALES,
    products.revenue_pareto: products_sql.REVENUE_PARETO,
    products.top_products_by_group: products_sql.TOP_PRODUCTS_BY_GROUP,
    baskets.invoice_baskets: baskets_sql.INVOICE_BASKETS,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.itemset_report: baskets_sql.ITEMSET_REPORT,
    baskets.association_rules: baskets_sql.ASSOCIATION_RULES,
    baskets.rule_nodes: baskets_sql.RULE_NODES,
    baskets.basket_rule_network: baskets_sql.RULE_EDGES,
    baskets.rule_network_clusters: baskets_sql.RULE_NETWORK_CLUSTERS,
    baskets.basket_suggestions: baskets_sql.BASKET_SUGGESTIONS,
    baskets.country_pair_rules: baskets_sql.COUNTRY_PAIR_RULES,
    recommendations.customer_ratings: recommendations_sql.CUSTOMER_RATINGS,
    recommendations.rating_count: recommendations_sql.RATING_COUNT,
    recommendations.item_dictionary: recommendations_sql.ITEM_DICTIONARY,
    recommendations.customer_history: recommendations_sql.CUSTOMER_HISTORY,
    prices.quote_ingest: prices_sql.DOWNLOADED_BARS,
    prices.price_store_upsert: prices_sql.UPSERTED_BARS,
    prices.price_history: prices_sql.PRICE_HISTORY,
    prices.price_fields: prices_sql.PRICE_FIELDS,
    prices.bollinger_bands: prices_sql.BOLLINGER_BANDS,
    prices.recent_price_chart: prices_sql.RECENT_PRICE_CHART,
    forecasts.price_acf: forecasts_sql.PRICE_ACF,
    forecasts.log_returns: forecasts_sql.LOG_RETURNS,
    forecasts.return_split: forecasts_sql.RETURN_SPLIT,
    forecasts.differencing_order: forecasts_sql.DIFFERENCING_ORDER,
    streams.stream_invoice_upsert: invoices_sql.INVOICES,
    streams.stream_country_revenue: countries_sql.REVENUE_BY_COUNTRY_AND_GROUP,
    streams.stream_product_names: products_sql.PRODUCTS,
    streams.stream_latest_bands: prices_sql.LATEST_BANDS,
    streams.stream_price_upsert: prices_sql.UPSERTED_BARS,
}

# Queries whose execution plan depends on the input size.
SIZE_DEPENDENT_QUERIES = [
    invoices.split_invoices,
    invoices.largest_cancellations,
    invoices.reversed_sales,
    countries.revenue_reconciliation,
    products.description_conflicts,
    products.relabel_lines,
    products.product_catalog,
    products.revenue_pareto,
    products.top_products_by_group,
    baskets.invoice_baskets,
    baskets.frequent_itemsets,
    baskets.basket_suggestions,
    baskets.country_pair_rules,
    recommendations.customer_ratings,
    recommendations.customer_history,
]


def name(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name)
def test_query_matches_sql(spark, any_data, query):
    assert assert_matches_sql(query(spark, any_data), any_data, SQL_BY_QUERY[query]) > 0


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name)
def test_query_matches_sql_on_empty_input(spark, empty_data, query):
    assert_matches_sql(query(spark, empty_data), empty_data, SQL_BY_QUERY[query])


def test_sales_analysis_output_tables_match_sql(spark, awkward_data, tmp_path):
    lines.sales_analysis_run(spark, awkward_data, str(tmp_path))
    materialized_queries = [
        query for query in SQL_BY_QUERY if (tmp_path / name(query)).exists()
    ]
    assert len(materialized_queries) == 26
    for query in materialized_queries:
        expected = run_duckdb_query(awkward_data, SQL_BY_QUERY[query])
        assert_same_rows(
            spark.table(name(query)).select(expected.schema.names), expected
        )


def test_frequent_itemsets_match_fp_growth_at_low_support(spark, data):
    model = FPGrowth(minSupport=0.015).fit(baskets.invoice_baskets(spark, data))
    expected = model.freqItemsets.selectExpr("sort_array(items)", "freq")
    assert_same_rows(
        baskets.frequent_itemsets(spark, data, min_support=0.015), expected
    )


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=name)
def test_query_matches_sql_above_size_limits(spark, awkward_data, beyond_limits, query):
    assert (
        assert_matches_sql(
            query(spark, awkward_data), awkward_data, SQL_BY_QUERY[query]
        )
        > 0
    )
