"""Incrementally upsert downloaded quotes into the price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, year

from tallyfold.checkpoints import cached
from tallyfold.operators.bars import BAR_KEY, deduplicate_bars
from tallyfold.sources.quotes import DOWNLOAD_ORDER, get_latest_bars, parse_quotes
from tallyfold.sources.stored_table import Partitioning, StoredTable
from tallyfold.sources.tables import DAILY_PRICES_SCHEMA

_DOWNLOAD_TYPE = "struct<fetched_at: timestamp_ntz, download_id: bigint>"
_SCHEMA = f"{DAILY_PRICES_SCHEMA}, download {_DOWNLOAD_TYPE}, outcome string, month int"
_MONTH_PARTITIONING = Partitioning("month", _SCHEMA)


def upsert_prices(
    initial_bars: DataFrame, downloads: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the downloaded bars into the ``prices`` table and return the full table.

    The first run seeds the table from ``initial_bars``. ``outcome`` records whether a bar is an
    initial bar ('kept'), overwrote one ('replaced') or is new ('inserted'). Each bar tracks its
    source download and is only overwritten by a newer one, so upserts are idempotent and downloads
    may arrive out of order. The table is partitioned by month, and the upsert reads only the
    affected partitions.
    """
    table = get_price_table(downloads.sparkSession, output_dir)
    month = year("trade_date") * 100 + F.month("trade_date")
    if not table.exists():
        initial_metadata = {
            "download": lit(None).cast(_DOWNLOAD_TYPE),
            "outcome": lit("kept"),
            "month": month,
        }
        table.replace(deduplicate_bars(initial_bars).withColumns(initial_metadata))

    metadata = {"download": struct(*DOWNLOAD_ORDER), "month": month}
    is_newer = col("stored_download").isNull() | (
        col("download") > col("stored_download")
    )
    outcome = when(col("outcome") != "inserted", "replaced").otherwise("inserted")
    with cached(
        get_latest_bars(parse_quotes(downloads)).withColumns(metadata)
    ) as incoming:
        existing = table.read(partitions_of=incoming).select(
            *BAR_KEY, col("download").alias("stored_download"), "outcome"
        )
        changes = (
            incoming.join(existing, list(BAR_KEY), "left")
            .filter(is_newer)
            .drop(*DOWNLOAD_ORDER)
        )
        table.upsert(changes.withColumn("outcome", outcome).drop("stored_download"))
    return read_prices(table.spark, output_dir)


def read_prices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the bars and their ``outcome`` as of the last committed upsert."""
    return get_price_table(spark, output_dir).read().drop("download", "month")


def get_price_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table maintained by ``upsert_prices``. ``month`` is a YYYYMM integer."""
    return StoredTable(
        spark, f"{output_dir}/prices", [*BAR_KEY, "month"], _MONTH_PARTITIONING
    )
