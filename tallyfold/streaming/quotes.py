"""Maintain the stored price table from a stream of price feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfold.jobs.price_upsert import upsert_prices
from tallyfold.streaming.files import start_query


def stream_quotes(
    initial_bars: DataFrame,
    downloads: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``upsert_prices`` to each micro-batch of ``downloads``.

    A bar is only overwritten by a newer download, so late and replayed batches are safe.
    """
    writer = downloads.writeStream.foreachBatch(
        lambda batch_df, _: upsert_prices(initial_bars, batch_df, output_dir)
    )
    return start_query(writer, f"{output_dir}/prices", interval)
