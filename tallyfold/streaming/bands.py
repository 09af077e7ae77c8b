"""Maintain the latest Bollinger bands for each symbol from a stream of price bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, row_number, struct
from pyspark.sql.streaming import StreamingQuery

from tallyfold import defaults
from tallyfold.checkpoints import cached
from tallyfold.operators.bars import (
    BOLLINGER_COLUMNS,
    deduplicate_bars,
    compute_typical_prices,
    with_bollinger_bands,
)
from tallyfold.sources.stored_table import StoredTable
from tallyfold.streaming.files import start_query


def _band_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/live_bands", ["symbol"])


def stream_bands(
    bars: DataFrame,
    output_dir: str,
    interval: str | None = None,
    window_size: int = defaults.BOLLINGER_WINDOW,
    num_std: float = defaults.BOLLINGER_NUM_STD,
) -> StreamingQuery:
    """Upsert the latest bands for each micro-batch's symbols, handling late and duplicate bars.

    Each symbol's row also stores its latest ``window_size`` typical prices. No other state is
    needed, because an older bar can never re-enter the window. The merge is idempotent, so
    replaying a batch after a restart is safe.
    """
    table = _band_table(bars.sparkSession, output_dir)

    def compute_updated_bands(prices: DataFrame) -> DataFrame:
        if table.exists():
            existing_state = table.read().join(
                prices.select("symbol").distinct(), "symbol", "left_semi"
            )
            prices = existing_state.select("symbol", inline("recent")).unionByName(
                prices
            )
        recency_rank = row_number().over(
            Window.partitionBy("symbol").orderBy(desc("trade_date"))
        )
        latest_prices = (
            deduplicate_bars(prices)
            .withColumn("age", recency_rank)
            .filter(col("age") <= window_size)
        )
        return (
            with_bollinger_bands(latest_prices, window_size, num_std)
            .groupBy("symbol")
            .agg(
                F.max(struct("trade_date", *BOLLINGER_COLUMNS)).alias("latest"),
                collect_list(struct("trade_date", "typical_price")).alias("recent"),
            )
            .select("symbol", "latest.*", "recent")
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as prices:
            table.upsert(compute_updated_bands(prices))

    return start_query(
        compute_typical_prices(bars).writeStream.foreachBatch(upsert_batch),
        table.path,
        interval,
    )


def read_current_bands(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest bands written by ``stream_bands``, one row per symbol."""
    return _band_table(spark, output_dir).read().drop("recent")
