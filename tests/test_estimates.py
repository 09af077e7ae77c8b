"""Test that approximate queries stay within their error bounds and that sampling is uniform."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, floor

from tallyfold.operators.customers import approx_invoice_quantiles
from tallyfold.operators.profiling import approx_line_profile, sample_rows
from tallyfold.plans import (
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    lines,
    lines_sql,
)
from tests.support import collect_dicts, run_duckdb_query, collect_sorted_tuples


def test_approx_line_profile_is_within_tolerance(spark, any_data):
    exact = collect_sorted_tuples(
        run_duckdb_query(any_data, lines_sql.EXACT_PERIOD_PROFILE)
    )
    estimated = collect_sorted_tuples(lines.approx_line_profile(spark, any_data))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.025)


def test_approx_line_profile_handles_high_cardinality_and_ignores_nulls(spark):
    lines_df = spark.range(300_000).selectExpr(
        "cast(id AS string) AS invoice_no",
        "id % 50000 AS customer_id",
        "'' AS stock_code",
        "cast(NULL AS string) AS description",
        "make_timestamp_ntz(2023, 1 + id % 2, 1, 0, 0, 0) AS invoice_date",
    )
    (overall,) = collect_sorted_tuples(
        approx_line_profile(lines_df).filter("period = 'all'").drop("period")
    )
    assert overall == pytest.approx((300_000, 300_000, 50_000, 1, 0), rel=0.025)


def test_invoice_quantiles_are_observed_amounts_within_rank_error(spark, any_data):
    invoices = collect_dicts(run_duckdb_query(any_data, customers_sql.VALID_INVOICES))
    rows = collect_sorted_tuples(customers.approx_invoice_quantiles(spark, any_data))
    groups = ("Retail", "Wholesale")
    percentiles = (1, 25, 50, 75, 90, 99)
    assert [row[:2] for row in rows] == [(g, p) for g in groups for p in percentiles]
    for group, percentile, n, amount in rows:
        group_amounts = [
            row["invoice_amount"] for row in invoices if row["customer_group"] == group
        ]
        amounts = sorted(value for value in group_amounts if value is not None)
        assert n == len(amounts) and amount in amounts
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert (
            min_rank - 1 - n / 1000 <= n * percentile / 100 <= max_rank + 1 + n / 1000
        )


def test_invoice_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("12345678901234567890.123")
    schema = "customer_id bigint, invoice_amount decimal(38,3)"
    quantiles_df = approx_invoice_quantiles(
        spark.createDataFrame([(1, amount)], schema), [50]
    )
    assert collect_sorted_tuples(quantiles_df) == [("Wholesale", 50, 1, amount)]


@pytest.mark.parametrize("batch_size", [600, 10_000])
def test_frequent_pairs_are_complete_and_never_overestimated(
    spark, any_data, configure, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    exact = {
        (a, b): s
        for a, b, s in collect_sorted_tuples(
            run_duckdb_query(any_data, baskets_sql.EXACT_PAIR_SUPPORTS)
        )
    }
    rows = collect_sorted_tuples(baskets.approx_frequent_pairs(spark, any_data))
    estimated = {(a, b): support for a, b, support in rows}
    assert len(estimated) == len(rows) > 0
    assert (
        {pair for pair, support in exact.items() if support >= 0.025}
        <= set(estimated)
        <= set(exact)
    )
    assert all(
        0 <= exact[pair] - support <= 0.002 for pair, support in estimated.items()
    )


@pytest.mark.parametrize(
    "query",
    [
        lines.sample_lines,
        lines.approx_line_profile,
        customers.approx_invoice_quantiles,
        baskets.approx_frequent_pairs,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_sample_is_reproducible_subset_of_cleaned_lines(spark, any_data):
    population = Counter(
        collect_sorted_tuples(run_duckdb_query(any_data, lines_sql.CLEAN_LINES))
    )
    sample = collect_sorted_tuples(lines.sample_lines(spark, any_data, seed=1))
    assert len(sample) == 10 and Counter(sample) <= population
    assert sample == collect_sorted_tuples(lines.sample_lines(spark, any_data, seed=1))
    assert sample != collect_sorted_tuples(lines.sample_lines(spark, any_data, seed=2))


def test_sample_is_uniform_under_skew_and_returns_all_rows_of_small_table(spark):
    skewed_df = spark.range(0, 90_000, 1, 1).union(spark.range(90_000, 100_000, 1, 7))
    decile_counts_df = (
        sample_rows(skewed_df, 5000).groupBy(floor(col("id") / 10_000)).count()
    )
    assert [
        count for _, count in collect_sorted_tuples(decile_counts_df)
    ] == pytest.approx([500] * 10, abs=90)
    assert collect_sorted_tuples(sample_rows(spark.range(3))) == [(0,), (1,), (2,)]
