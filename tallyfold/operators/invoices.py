"""Invoice aggregation, key uniqueness checks and cancellation reports."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
    struct,
    substr,
    when,
)

from tallyfold import defaults
from tallyfold.functions.sales import is_cancellation, line_amount
from tallyfold.operators.joins import join_lookup, join_many_to_many
from tallyfold.operators.ordering import filter_top_ranked, with_running_max

# An invoice number can span multiple customers or countries, so invoices need a composite key.
INVOICE_KEY = ("invoice_no", "customer_id", "country")
INVOICE_MEASURES = ("invoice_date", "line_items", "item_quantity", "invoice_amount")
INVOICE_FLAGS = ("invoice_status", "invoice_prefix")


def aggregate_invoices(lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate cleaned ``lines`` to one row per invoice, including cancellations.

    The default measures are the latest line date, distinct stock code count, total quantity and
    total amount. ``aggregates`` adds extra measures or overrides a default by name.

    Each task shuffles one row per invoice, whose stock code set is bounded by the catalogue size.
    """
    measures = {
        "invoice_date": F.max("invoice_date"),
        "line_items": size(collect_set("stock_code")).cast("bigint"),
        "item_quantity": F.sum("quantity"),
        "invoice_amount": F.sum(line_amount()),
        **aggregates,
    }
    extra_measures = [name for name in aggregates if name not in INVOICE_MEASURES]
    return (
        lines.groupBy(*INVOICE_KEY, *INVOICE_FLAGS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(*INVOICE_KEY, *INVOICE_MEASURES, *INVOICE_FLAGS, *extra_measures)
    )


def filter_lines_by_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Semi-join ``lines`` to ``invoices``. Only the key columns of ``invoices`` are computed."""
    return join_lookup(
        lines, invoices.select(*INVOICE_KEY).distinct(), INVOICE_KEY, "left_semi"
    )


def invoice_key_check(invoices: DataFrame) -> DataFrame:
    """Return one row with the invoice count and the count of distinct invoice numbers."""
    return invoices.agg(
        count("*").alias("n_rows"),
        count_distinct("invoice_no").alias("n_distinct_invoices"),
    )


def find_duplicate_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Return non-null invoice numbers that occur more than once, with their count as ``n_rows``."""
    return (
        invoices.filter(col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )


def find_split_invoices(invoices: DataFrame) -> DataFrame:
    """Return the invoices whose number is reported by ``find_duplicate_invoice_numbers``."""
    return join_lookup(
        invoices, find_duplicate_invoice_numbers(invoices), ["invoice_no"]
    )


def summarize_invoice_types(invoices: DataFrame) -> DataFrame:
    """Aggregate count and amount by type: 'Regular', 'Cancellation' or otherwise the raw prefix."""
    prefix = col("invoice_prefix")
    invoice_type = (
        when(prefix.isNull(), "Regular")
        .when(prefix == "C", "Cancellation")
        .otherwise(prefix)
    )
    return invoices.groupBy(invoice_type.alias("invoice_type"), prefix).agg(
        count("*").alias("n_invoices"), F.sum("invoice_amount").alias("amount")
    )


def largest_cancellations(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Return the cancellations with the ``k`` most negative amounts, including ties."""
    cancellations = invoices.filter(is_cancellation()).drop(*INVOICE_FLAGS)
    return filter_top_ranked(
        cancellations, "invoice_amount", k, "amount_rank", lowest_first=True
    )


def get_cancellation_numbers(lines: DataFrame) -> DataFrame:
    """Return each distinct cancellation ``invoice_no``, both with and without its C prefix."""
    numbers = explode(array("invoice_no", _original_invoice_number())).alias(
        "invoice_no"
    )
    return lines.filter(is_cancellation()).select(numbers).distinct()


def match_cancellations(invoices: DataFrame) -> DataFrame:
    """Join each cancellation to every original invoice with a non-null amount.

    The join key is the invoice number without its C prefix. ``invoices`` is scanned several times,
    so pass a materialized table.
    """
    invoice_struct = struct(*INVOICE_KEY, "invoice_date", "invoice_amount")
    cancellations = invoices.filter(is_cancellation()).select(
        _original_invoice_number().alias("invoice_no"), invoice_struct.alias("cancel")
    )
    originals = invoices.filter(col("invoice_amount").isNotNull()).select(
        "invoice_no", invoice_struct.alias("original")
    )
    return join_many_to_many(cancellations, originals, "invoice_no").select(
        col("cancel.invoice_no").alias("cancel_no"),
        col("cancel.invoice_date").alias("cancel_date"),
        col("cancel.invoice_amount").alias("cancel_amount"),
        "invoice_no",
        "original.invoice_date",
        "original.invoice_amount",
    )


def _original_invoice_number() -> Column:
    return substr("invoice_no", lit(2))


def filter_invoices_by_amount(
    invoices: DataFrame,
    amounts: Sequence[Decimal | float | str] = defaults.SUSPICIOUS_AMOUNTS,
) -> DataFrame:
    """Keep invoices of any type whose absolute amount exactly matches one of ``amounts``."""
    targets = [Decimal(str(amount)) for amount in amounts]
    return invoices.filter(
        F.abs("invoice_amount").isin(*(a for a in targets if a == round(a, 3)))
    )


def find_reversed_sales(invoices: DataFrame) -> DataFrame:
    """Match each cancellation to the latest sale at or before it, by customer and absolute amount.

    This as-of join sorts sales and cancellations together by customer, absolute amount and time,
    then takes the last sale preceding each cancellation. No candidate pairs are generated, so a
    customer who repeats one amount many times adds no extra cost. Ties between simultaneous sales
    are broken by the highest invoice number. Unmatched cancellations are dropped.
    """
    amount = col("invoice_amount")
    is_sale = col("invoice_prefix").isNull() & (amount > 0)
    is_reversal = is_cancellation() & (amount < 0)
    events = (
        invoices.filter(is_sale | is_reversal)
        .dropna(subset=["invoice_no", "customer_id", "invoice_date"])
        .select(*INVOICE_KEY, "invoice_date", "invoice_amount")
    )
    sort_keys = [
        "customer_id",
        F.abs(amount),
        "invoice_date",
        amount < 0,
        "invoice_no",
        "country",
    ]
    sale = when(amount > 0, struct("customer_id", amount, "invoice_date", "invoice_no"))
    return (
        with_running_max(events, sort_keys, sale=sale)
        .filter(amount < 0)
        .filter(col("sale.customer_id") == col("customer_id"))
        .filter(col("sale.invoice_amount") == -amount)
        .select(
            col("invoice_no").alias("cancel_no"),
            "customer_id",
            "country",
            col("invoice_date").alias("cancel_date"),
            amount.alias("cancel_amount"),
            "sale.invoice_no",
            "sale.invoice_date",
        )
    )
