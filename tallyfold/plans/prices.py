"""Queries that load, store and chart daily price bars.

``selection`` accepts ``symbols``, ``start`` and ``end`` (exclusive). These filters are pushed
down to the Parquet scan.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfold import defaults
from tallyfold.checkpoints import new_scratch_path
from tallyfold.jobs.ingest import ingest_quotes
from tallyfold.jobs.price_upsert import upsert_prices
from tallyfold.operators import bars
from tallyfold.plans import inputs
from tallyfold.sources.quotes import parse_quotes, get_rejected_quotes
from tallyfold.sources.tables import read_table


def quote_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw price feed responses into a stored table with one bar per symbol and day."""
    return ingest_quotes(read_table(spark, data_dir, "quote_downloads"), output_dir)


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected price feed responses and lines with their rejection reasons."""
    return get_rejected_quotes(
        parse_quotes(read_table(spark, data_dir, "quote_downloads"))
    )


def price_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded bars into the price table, updating restated days and adding new ones."""
    downloads = read_table(spark, data_dir, "quote_downloads")
    return upsert_prices(
        inputs.load_bars(spark, data_dir),
        downloads,
        output_dir or new_scratch_path(spark),
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.STUDY_START,
    end: date = defaults.STUDY_END,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the daily bars for the study period."""
    return bars.price_history(inputs.load_bars(spark, data_dir), start, end, symbols)


def price_fields(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Unpivot the open, high, low, close, volume and adjusted fields into long format."""
    return bars.unpivot_price_fields(inputs.load_bars(spark, data_dir, **selection))


def bollinger_bands(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Compute 20-day Bollinger bands over each symbol's full history."""
    return bars.compute_bollinger_bands(inputs.load_bars(spark, data_dir, **selection))


def recent_price_chart(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Return each symbol's last six calendar months of bars, with Bollinger bands."""
    return bars.build_recent_price_chart(inputs.load_bars(spark, data_dir, **selection))
