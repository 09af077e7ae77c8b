"""Test sales reports against hand-calculated results for 14 synthetic invoice lines."""

from decimal import Decimal

import pytest

from tallyfold.operators.baskets import build_invoice_baskets
from tallyfold.operators.product_sales import (
    code_totals,
    revenue_pareto,
    compute_revenue_shares,
)
from tallyfold.operators.products import resolve_product_names, relabel_lines
from tallyfold.operators.ratings import (
    build_customer_ratings,
    build_item_dictionary,
    purchases,
)
from tallyfold.plans import countries, customers, inputs, invoices, lines
from tests.support import add_input_file, line, collect_dicts, collect_sorted_tuples

MINUTE_IN_DAYS = 1 / 1440
INVOICE_LINES = [
    ("100001", "10001", "MUG", 2, "2.50", 0, 12353, "EIRE"),
    ("100001", "10002", "TEA", 1, "4.00", 0, 12353, "EIRE"),
    ("100001", "10001", "MUG", 1, "2.50", MINUTE_IN_DAYS, 12353, "EIRE"),
    ("100002", "10001", "MUG", 4, "2.00", 1, 12353, "EIRE"),
    ("100002", "10002", "TEA", 2, "4.00", 1, 12353, "EIRE"),
    ("100002", "POST", "POSTAGE", 1, "18.00", 1, 12353, "EIRE"),
    ("100003", "15056BL", "PARASOL", 1, "6.00", 2, None, "United Kingdom"),
    ("100003", "10001", "damaged", 1, "2.50", 2, 12361, "United Kingdom"),
    ("100004", "15056BL", "PARASOL BLACK", 2, "6.00", 3, 12361, "France"),
    ("100005", "10003", None, -5, "0.00", 4, None, "Unspecified"),
    ("C100002", "10002", "TEA", -2, "4.00", 5, 12353, "EIRE"),
    ("581483", "10001", "MUG", 100, "2.50", 6, 12367, "France"),
    ("C199999", "10001", "MUG", -100, "2.50", 6 + 10 * MINUTE_IN_DAYS, 12367, "France"),
    ("A100006", "B", "ADJUST", 1, "-50.00", 7, None, "United Kingdom"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    rows = [
        line(*row[:5], day=row[5], customer_id=row[6], country=row[7])
        for row in INVOICE_LINES
    ]
    add_input_file(data_dir, "invoice_lines", rows)
    return lambda query, *args: query(spark, data_dir, *args)


def test_line_profile(run):
    assert collect_sorted_tuples(run(lines.line_profile)) == [
        (14, 9, 0, 3, 3, 6, 0, 7, 1, 0, 0)
    ]


def test_invoice_aggregation_and_reports(run):
    invoice_rows = collect_sorted_tuples(run(inputs.invoices))
    assert len(invoice_rows) == 10
    assert invoice_rows[0][3].minute == 1 and invoice_rows[0][4:7] == (2, 4, 11.5)
    assert [row[0] for row in collect_sorted_tuples(run(invoices.split_invoices))] == [
        "100003"
    ] * 2
    assert collect_sorted_tuples(
        run(invoices.invoice_type_summary).drop("invoice_prefix")
    ) == [
        ("A", 1, -50),
        ("Cancellation", 2, -258),
        ("Regular", 7, 316),
    ]


def test_cancellation_matching_and_amount_filter(run):
    matches_df = run(invoices.cancellation_matches).drop("cancel_date", "invoice_date")
    assert collect_sorted_tuples(matches_df) == [("C100002", -8, "100002", 34)]
    filtered_rows = collect_sorted_tuples(run(invoices.invoices_by_amount, [250]))
    assert [row[0] for row in filtered_rows] == ["581483", "C199999"]


def test_customer_summaries_and_revenue_by_country(run):
    assert collect_sorted_tuples(run(customers.customer_group_summary)) == [
        ("Retail", 2, 6),
        ("Wholesale", 4, 60),
    ]
    expected_revenue = {
        "Ireland": 45.5,
        "France": 12,
        "United Kingdom": 8.5,
        "Unspecified": 0,
    }
    assert (
        dict(collect_sorted_tuples(run(countries.revenue_by_country)))
        == expected_revenue
    )
    summary_df = run(customers.customer_summary).drop("first_purchase")
    assert collect_sorted_tuples(summary_df) == [
        (12353, 2, 45.5, 22.75),
        (12361, 2, 14.5, 7.25),
    ]


@pytest.mark.parametrize(
    "ties, parasols, n_lines, revenue, running_percent, item_ids",
    [
        ("keep", 2, 12, 84, "27.27 54.54 81.81 99.99 99.99", [1, 1, 3, 4, 4]),
        ("first", 1, 10, 66, "37.5 75 100 100", [1, 1, 3, 4]),
    ],
)
def test_product_name_tie_handling(
    run, ties, parasols, n_lines, revenue, running_percent, item_ids
):
    valid_df = run(inputs.valid_lines)
    goods_df = run(inputs.goods)
    products_df = resolve_product_names(valid_df, ties)
    expected_names = ["PARASOL", "PARASOL BLACK"][:parasols]
    code_name_pairs = [row[:2] for row in collect_sorted_tuples(products_df)]
    assert code_name_pairs[2:-1] == [
        ("10003", None),
        *(("15056BL", name) for name in expected_names),
    ]

    relabelled_rows = collect_dicts(relabel_lines(valid_df, products_df))
    assert len(relabelled_rows) == n_lines
    assert (
        sum(row["quantity"] * row["unit_price"] for row in relabelled_rows) == revenue
    )
    pareto_rows = collect_dicts(
        revenue_pareto(compute_revenue_shares(code_totals(goods_df), products_df))
    )
    assert sorted(row["cum_percent"] for row in pareto_rows) == [
        *map(Decimal, running_percent.split())
    ]

    baskets = dict(collect_sorted_tuples(build_invoice_baskets(goods_df, products_df)))
    assert (len(baskets), baskets["100005"], baskets["100004"]) == (
        5,
        [],
        expected_names,
    )
    ratings_df = build_customer_ratings(
        purchases(goods_df), build_item_dictionary(purchases(goods_df), products_df)
    )
    assert sorted(row["stock_id"] for row in collect_dicts(ratings_df)) == item_ids
