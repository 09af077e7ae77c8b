"""Customer reports. All functions take valid invoices and count rows, not distinct invoice numbers."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
)

from tallyfold import defaults
from tallyfold.functions.sales import band_index, customer_group
from tallyfold.operators.ordering import filter_top_ranked


def with_customer_group(invoices: DataFrame) -> DataFrame:
    """Add ``customer_group``: 'Retail' for anonymous customers, 'Wholesale' for known ones."""
    return invoices.withColumn("customer_group", customer_group())


def compute_line_item_histogram(invoices: DataFrame) -> DataFrame:
    """Count invoices and sum amounts by line item count, for anonymous and known customers."""
    group = customer_group("Suspected retail", "Suspected wholesale").alias(
        "suspected_group"
    )
    return invoices.groupBy("line_items", group).agg(
        count("*").alias("num_invoices"),
        F.sum("invoice_amount").alias("invoice_amounts"),
    )


def summarize_customer_groups(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice count and revenue for retail and wholesale customers."""
    return invoices.groupBy(customer_group().alias("customer_group")).agg(
        count("*").alias("n_invoices"), F.sum("invoice_amount").alias("invoice_amount")
    )


def summarize_customers(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice count, spend and first purchase date per known customer.

    The denominator of the average includes invoices with a null amount.
    """
    average = col("amount_spent").cast("double") / col("num_invoices")
    return (
        invoices.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("num_invoices"),
            F.sum("invoice_amount").alias("amount_spent"),
            F.min("invoice_date").alias("first_purchase"),
        )
        .withColumn("avg_purchase_value", average)
    )


def top_customers(invoices: DataFrame, k: int = 10, min_invoices: int = 4) -> DataFrame:
    """Return customers in the top ``k`` by spend who have at least ``min_invoices`` invoices.

    Ranking happens before filtering, so customers with fewer invoices still occupy a rank.
    """
    ranked = filter_top_ranked(
        summarize_customers(invoices), "amount_spent", k, "spend_rank"
    )
    return ranked.filter(col("num_invoices") >= min_invoices)


def compute_purchase_frequency(invoices: DataFrame) -> DataFrame:
    """Count known customers by their number of invoices."""
    customers = summarize_customers(invoices)
    return customers.groupBy("num_invoices").agg(count("*").alias("num_customers"))


def bucket_purchase_frequency(
    invoices: DataFrame, lower_bounds: Sequence[int] = defaults.PURCHASE_BANDS
) -> DataFrame:
    """Count known customers per purchase frequency band, labelled like '5', '6-10' and '21+'."""
    labels = [
        str(lower) if next_lower == lower + 1 else f"{lower}-{next_lower - 1}"
        for lower, next_lower in pairwise(lower_bounds)
    ]
    band = band_index(col("num_invoices"), lower_bounds)
    label = get(lit([*labels, f"{lower_bounds[-1]}+"]), band)
    return (
        summarize_customers(invoices)
        .groupBy(band.alias("band"), label.alias("label"))
        .agg(count("*").alias("num_customers"))
    )


def approx_invoice_quantiles(
    invoices: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of invoice amounts per customer group.

    The relative rank error is at most ``1 / accuracy``. The quantile sketch operates on doubles,
    so each estimate is joined back to the invoices to recover the exact amount.
    """
    amounts = (
        with_customer_group(invoices)
        .filter(col("invoice_amount").isNotNull())
        .withColumn("estimate", col("invoice_amount").cast("double"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        amounts.groupBy("customer_group")
        .agg(
            count("*").alias("n_invoices"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("estimate", probabilities, accuracy).alias("estimate"),
        )
        .select(
            "customer_group", "n_invoices", inline(arrays_zip("percentile", "estimate"))
        )
    )
    # Safe to broadcast: one row per requested percentile for each of the two customer groups.
    return (
        amounts.join(broadcast(estimates), ["customer_group", "estimate"])
        .groupBy("customer_group", "percentile", "n_invoices")
        .agg(F.min("invoice_amount").alias("invoice_amount"))
    )
