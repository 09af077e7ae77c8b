"""Clean raw invoice lines and filter them to valid sales and merchandise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyfold import defaults
from tallyfold.functions.predicates import is_one_of
from tallyfold.functions.sales import invoice_prefix, is_valid_sale


def flag_cancelled(
    lines: DataFrame, invoice_numbers: Sequence[str] = defaults.CANCELLED_INVOICES
) -> DataFrame:
    """Add ``invoice_status``: 'Cancelled' for the given invoice numbers, otherwise null."""
    is_cancelled = is_one_of("invoice_no", invoice_numbers)
    return lines.withColumn("invoice_status", when(is_cancelled, "Cancelled"))


def recode_country(
    lines: DataFrame, aliases: Mapping[str, str] = defaults.COUNTRY_ALIASES
) -> DataFrame:
    """Replace country names that exactly match an alias."""
    return lines.replace(dict(aliases), subset=["country"])


def clean_lines(
    raw_lines: DataFrame,
    cancelled_invoices: Sequence[str] = defaults.CANCELLED_INVOICES,
    country_aliases: Mapping[str, str] = defaults.COUNTRY_ALIASES,
) -> DataFrame:
    """Normalize countries and add ``invoice_status`` and ``invoice_prefix``, keeping all rows."""
    lines = flag_cancelled(
        recode_country(raw_lines, country_aliases), cancelled_invoices
    )
    return lines.withColumn("invoice_prefix", invoice_prefix())


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Filter cleaned lines or invoices to valid sales and drop the status and prefix columns.

    Rows with any invoice prefix are excluded, not only C. Null invoice numbers, negative
    quantities and fees are retained.
    """
    return df.filter(is_valid_sale()).drop("invoice_status", "invoice_prefix")


def filter_merchandise(
    df: DataFrame, fee_codes: Sequence[str] = defaults.FEE_CODES
) -> DataFrame:
    """Keep lines or products whose stock code is neither null nor a fee code."""
    return df.filter(
        col("stock_code").isNotNull() & ~is_one_of("stock_code", fee_codes)
    )
