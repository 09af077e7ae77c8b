"""Load and prepare query inputs using the default business rules.

``data_dir`` may also be the output directory of the line, invoice and product stores or of a sales
analysis. If it has no raw invoice lines, queries fall back to the tables stored there.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.bars import filter_bars
from tallyfold.operators.cleaning import (
    clean_lines,
    filter_merchandise,
    filter_valid_sales,
)
from tallyfold.operators.invoices import INVOICE_KEY, aggregate_invoices
from tallyfold.operators.products import resolve_product_names
from tallyfold.operators.returns import build_price_series, split_returns
from tallyfold.sources.stored_table import StoredTable
from tallyfold.sources.tables import has_table, read_table


def is_stored(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether ``data_dir`` has the stored table ``table_name`` and no raw invoice lines."""
    has_raw_lines = has_table(spark, data_dir, "invoice_lines")
    return not has_raw_lines and StoredTable(spark, f"{data_dir}/{table_name}").exists()


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all cleaned invoice lines."""
    if is_stored(spark, data_dir, "lines"):
        return StoredTable(spark, f"{data_dir}/lines").read()
    return clean_lines(read_table(spark, data_dir, "invoice_lines"))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid sales lines, including fees."""
    return filter_valid_sales(lines(spark, data_dir))


def goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid merchandise lines."""
    return filter_merchandise(valid_lines(spark, data_dir))


def invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all invoices, including cancellations."""
    if is_stored(spark, data_dir, "invoices"):
        return (
            StoredTable(spark, f"{data_dir}/invoices", INVOICE_KEY)
            .read()
            .drop("outcome")
        )
    return aggregate_invoices(lines(spark, data_dir))


def valid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid sales invoices."""
    return filter_valid_sales(invoices(spark, data_dir))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the most frequent product name for each stock code in valid lines, including ties."""
    if is_stored(spark, data_dir, "products"):
        return StoredTable(spark, f"{data_dir}/products").read()
    return resolve_product_names(valid_lines(spark, data_dir))


def load_bars(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the stored price bars without deduplicating them. See ``filter_bars``."""
    return filter_bars(read_table(spark, data_dir, "daily_prices"), symbols, start, end)


def load_price_series(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Load each symbol's valid adjusted prices."""
    return build_price_series(load_bars(spark, data_dir, **selection))


def returns(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Load each symbol's log returns, split into training and test sets."""
    return split_returns(load_price_series(spark, data_dir, **selection)).drop(
        "adjusted_price"
    )
