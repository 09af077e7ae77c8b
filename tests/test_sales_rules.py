"""Test edge cases of the sales business rules on inputs small enough to verify by hand."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyfold.functions.sales import band_index, percent_of, format_whole_units
from tallyfold.operators import customers, invoices, products, ratings, rules
from tallyfold.operators.cleaning import (
    clean_lines,
    filter_merchandise,
    filter_valid_sales,
)
from tallyfold.operators.itemsets import frequent_itemsets
from tests.support import (
    assert_same_rows,
    make_baskets_df,
    make_input_df,
    line,
    collect_sorted_tuples,
)


@pytest.fixture
def cleaned(spark):
    return lambda *rows, **options: clean_lines(
        make_input_df(spark, "invoice_lines", rows), **options
    )


def evaluate(spark, expression, rows):
    """Evaluate ``expression`` over decimal columns ``a`` and ``b``, preserving row order."""
    indexed_rows = [
        (index, Decimal(a), Decimal(b)) for index, (a, b) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        indexed_rows, "index int, a decimal(38,3), b decimal(38,3)"
    )
    return [
        value
        for _, value in collect_sorted_tuples(
            df.select("index", expression.alias("value"))
        )
    ]


def test_percentages_round_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("1", "800"): Decimal("0.13"),
        ("-1", "800"): Decimal("-0.13"),
        ("1", "-3"): Decimal("-33.33"),
        ("124999999.999", "100000000000"): Decimal("0.12"),
        ("9" * 24, "0.001"): Decimal("9" * 24 + "00000"),
        ("1", "0"): None,
    }
    assert evaluate(spark, percent_of(col("a"), col("b")), cases) == list(
        cases.values()
    )


def test_labels_round_half_to_even_without_negative_zero(spark):
    cases = {"1234567.5": "1.234.568", "2.5": "2", "-0.5": "0", "-1000.501": "-1.001"}
    labels = evaluate(
        spark, format_whole_units(col("a")), [(amount, 0) for amount in cases]
    )
    assert labels == list(cases.values())


def test_bands_include_their_lower_bound(spark):
    amounts = [(amount, 0) for amount in ("-0.001", "0", "9.999", "10", "1e20")]
    assert evaluate(spark, band_index(col("a"), [0, 10]), amounts) == [None, 0, 0, 1, 1]
    with pytest.raises(ValueError, match="increasing"):
        band_index(col("a"), [10, 0])


def test_business_rules_are_configurable(cleaned):
    rows = [
        line("581483", "POST", country="UK"),
        line("2", "GIFT"),
        line("3", None),
        line("4"),
    ]
    lines_df = cleaned(
        *rows, cancelled_invoices=["4"], country_aliases={"UK": "United Kingdom"}
    )
    merchandise_df = filter_merchandise(
        filter_valid_sales(lines_df), fee_codes=["GIFT"]
    )
    assert collect_sorted_tuples(merchandise_df["stock_code", "country"]) == [
        ("POST", "United Kingdom")
    ]
    no_rules_df = cleaned(*rows, cancelled_invoices=[], country_aliases={})
    assert (
        filter_merchandise(filter_valid_sales(no_rules_df), fee_codes=[]).count() == 3
    )


def test_tied_product_names_duplicate_lines_unless_ties_are_broken(cleaned):
    lines_df = filter_valid_sales(
        cleaned(*(line(description=name) for name in ("b", None, "a")))
    )

    def collect_names(ties):
        relabelled_df = products.relabel_lines(
            lines_df, products.resolve_product_names(lines_df, ties)
        )
        return [
            name
            for (name,) in collect_sorted_tuples(relabelled_df.select("description"))
        ]

    assert collect_names("keep") == [None] * 3 + ["a"] * 3 + ["b"] * 3
    assert collect_names("first") == ["a"] * 3
    with pytest.raises(ValueError, match="ties"):
        collect_names("last")


def test_top_customers_are_ranked_before_min_invoices_filter(cleaned):
    rows = [line("1", price="100", customer_id=1)]
    rows += [line(invoice_no, price="7", customer_id=2) for invoice_no in ("2", "3")]
    rows += [line(invoice_no, price="6", customer_id=3) for invoice_no in ("4", "5")]
    valid_df = filter_valid_sales(invoices.aggregate_invoices(cleaned(*rows)))
    top_customers_df = customers.top_customers(valid_df, k=2, min_invoices=2)
    assert collect_sorted_tuples(top_customers_df["customer_id", "spend_rank"]) == [
        (2, 2)
    ]


def test_cancellation_matches_latest_sale_at_or_before_its_timestamp(cleaned):
    sales = [line("1", day=0), line("2", day=2), line("3", day=2), line("4", day=5)]
    non_matching = [
        line("5", day=3, customer_id=8),
        line("6", day=3, price="2"),
        line("A7", day=3),
    ]
    cancellations = [line(f"C{day}", quantity=-1, day=day) for day in (-1, 1, 2, 4)]
    matched_df = invoices.find_reversed_sales(
        invoices.aggregate_invoices(cleaned(*sales, *non_matching, *cancellations))
    )
    assert collect_sorted_tuples(matched_df["cancel_no", "invoice_no"]) == [
        ("C1", "1"),
        ("C2", "3"),
        ("C4", "3"),
    ]


def test_amount_filter_matches_exact_decimals(cleaned):
    rows = [
        line("1", price="0.1"),
        line("1", price="0.2"),
        line("C2", price="-0.3"),
        line("3"),
    ]
    matched_df = invoices.filter_invoices_by_amount(
        invoices.aggregate_invoices(cleaned(*rows)), [0.3, "1.0001"]
    )
    assert collect_sorted_tuples(matched_df.select("invoice_no")) == [("1",), ("C2",)]


def test_filtered_history_uses_product_names_from_all_customers(cleaned):
    lines_df = cleaned(
        line(description="own", customer_id=1), line(), line(customer_id=None)
    )
    history_df = ratings.build_customer_history(
        ratings.purchases(lines_df), products.resolve_product_names(lines_df), [1]
    )
    assert collect_sorted_tuples(history_df) == [(1, "10001", "MUG", 1, 1)]


def test_empty_baskets_count_in_support_and_lift(spark):
    basket_items = [["a", "b"], ["a", "b"], ["a"], []]
    baskets_df = make_baskets_df(spark, basket_items)
    rules_df = rules.association_rules(frequent_itemsets(baskets_df, 0.5), 0.5)
    assert_same_rows(
        rules_df, [(["a"], "b", 2, 2 / 3, 0.5, 4 / 3), (["b"], "a", 2, 1.0, 0.5, 4 / 3)]
    )
    assert_same_rows(
        rules.suggest_basket_items(baskets_df, rules_df), [("2", "b", 1, 2 / 3)]
    )
