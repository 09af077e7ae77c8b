"""Queries on retail and wholesale customers."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators import customers
from tallyfold.plans import inputs


def valid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales invoices, labelled as retail or wholesale."""
    return customers.with_customer_group(inputs.valid_invoices(spark, data_dir))


def line_item_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of line items per invoice for anonymous and identified customers."""
    return customers.compute_line_item_histogram(inputs.valid_invoices(spark, data_dir))


def customer_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoice counts and revenue for retail and wholesale customers."""
    return customers.summarize_customer_groups(inputs.valid_invoices(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wholesale customers by number of purchases."""
    return customers.compute_purchase_frequency(inputs.valid_invoices(spark, data_dir))


def purchase_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wholesale customers in nine purchase frequency buckets."""
    return customers.bucket_purchase_frequency(inputs.valid_invoices(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wholesale customer's invoice count, total and mean spend, and first purchase."""
    return customers.summarize_customers(inputs.valid_invoices(spark, data_dir))


def top_customers(
    spark: SparkSession, data_dir: str, k: int = 10, min_invoices: int = 4
) -> DataFrame:
    """Return the repeat customers among the top ``k`` wholesale customers by spend."""
    return customers.top_customers(
        inputs.valid_invoices(spark, data_dir), k, min_invoices
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate invoice amount percentiles for retail and wholesale customers."""
    return customers.approx_invoice_quantiles(inputs.valid_invoices(spark, data_dir))
