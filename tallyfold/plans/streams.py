"""Streaming queries that process all available input and return their output table.

Rerunning a query with the same ``output_dir`` reads only files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.checkpoints import new_scratch_path
from tallyfold.jobs.price_upsert import read_prices
from tallyfold.operators.cleaning import clean_lines
from tallyfold.plans import inputs
from tallyfold.streaming import bands, quotes, sales, uploads
from tallyfold.streaming.files import get_table_bytes, stream_table
from tallyfold.tuning import use_small_tasks


def _stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(stream_table(spark, data_dir, "invoice_lines"))


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest workbooks as they are uploaded, appending their parsed invoice lines exactly once."""
    output_path = output_dir or new_scratch_path(spark)
    uploads.stream_workbooks(
        stream_table(spark, data_dir, "workbooks"), output_path
    ).awaitTermination()
    return uploads.line_table(spark, output_path).read()


def stream_invoice_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the invoice table, upserting an invoice whenever more of its lines arrive."""
    output_path = output_dir or new_scratch_path(spark)
    lines = _stream_clean_lines(spark, data_dir)
    # This session's config splits each micro-batch scan, so it must stay set until the stream ends.
    with use_small_tasks(spark, get_table_bytes(spark, data_dir, "invoice_lines")):
        sales.stream_invoices(
            lines, output_path, state_partitions=state_partitions
        ).awaitTermination()
    return sales.invoice_table(spark, output_path).read()


def stream_country_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain running revenue totals per country and customer group."""
    output_path = output_dir or new_scratch_path(spark)
    lines = _stream_clean_lines(spark, data_dir)
    sales.stream_revenue(
        lines, output_path, state_partitions=state_partitions
    ).awaitTermination()
    return sales.revenue_table(spark, output_path).read()


def stream_product_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the product table, renaming a product when its most frequent description changes."""
    output_path = output_dir or new_scratch_path(spark)
    lines = _stream_clean_lines(spark, data_dir)
    sales.stream_products(
        lines, output_path, state_partitions=state_partitions
    ).awaitTermination()
    return sales.product_table(spark, output_path).read()


def stream_latest_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest Bollinger bands, handling late and duplicate bars."""
    output_path = output_dir or new_scratch_path(spark)
    bands.stream_bands(
        stream_table(spark, data_dir, "daily_prices"), output_path
    ).awaitTermination()
    return bands.read_current_bands(spark, output_path)


def stream_price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert bars into the stored price table from feed responses that may arrive out of order."""
    output_path = output_dir or new_scratch_path(spark)
    downloads = stream_table(spark, data_dir, "quote_downloads")
    quotes.stream_quotes(
        inputs.load_bars(spark, data_dir), downloads, output_path
    ).awaitTermination()
    return read_prices(spark, output_path)
