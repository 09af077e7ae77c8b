"""Maintain the invoice, revenue and product name tables from a stream of raw invoice lines.

Aggregates are kept in Spark's state store, with no watermark because late lines must never be
dropped. Each micro-batch writes full values instead of deltas, so replaying it after a restart is
idempotent. Read the results with ``invoice_table``, ``revenue_table`` and ``product_table``.
Choose ``state_partitions`` for the eventual state size; it cannot be changed later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size
from pyspark.sql.streaming import StreamingQuery

from tallyfold.checkpoints import cached
from tallyfold.operators.cleaning import filter_valid_sales
from tallyfold.operators.countries import aggregate_revenue_by_country_and_group
from tallyfold.operators.invoices import INVOICE_KEY, aggregate_invoices
from tallyfold.operators.joins import join_null_safe
from tallyfold.operators.products import (
    description_counts,
    get_most_frequent_descriptions,
)
from tallyfold.sources.stored_table import StoredTable
from tallyfold.streaming.files import start_query, state_settings


def invoice_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of ``stream_invoices``."""
    return StoredTable(spark, f"{output_dir}/live_invoices", INVOICE_KEY)


def revenue_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of ``stream_revenue``."""
    return StoredTable(spark, f"{output_dir}/live_revenue")


def product_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of ``stream_products``."""
    return StoredTable(spark, f"{output_dir}/live_products", ["stock_code"])


def stream_invoices(
    lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the invoices created or updated by each micro-batch of cleaned ``lines``.

    Streaming does not support distinct counts, so each invoice's state holds its set of stock
    codes. Codes are deduplicated before the shuffle, and the set is bounded by the catalogue size.
    """
    table = invoice_table(lines.sparkSession, output_dir)
    invoices = aggregate_invoices(
        lines, line_items=size(collect_set("stock_code")).cast("long")
    )
    writer = invoices.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    with state_settings(lines.sparkSession, state_partitions):
        return start_query(writer.outputMode("update"), table.path, interval)


def stream_revenue(
    lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Overwrite revenue by country and buyer group after each micro-batch of cleaned ``lines``."""
    table = revenue_table(lines.sparkSession, output_dir)
    totals = aggregate_revenue_by_country_and_group(filter_valid_sales(lines))
    writer = totals.writeStream.foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    with state_settings(lines.sparkSession, state_partitions, on_disk=False):
        return start_query(writer.outputMode("complete"), table.path, interval)


def stream_products(
    lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the most frequent descriptions for products in each micro-batch of cleaned ``lines``.

    Counts only increase, so the only candidates for a stock code are its previous top descriptions
    and those with updated counts. The table is keyed by stock code, so the upsert also removes
    descriptions that are no longer the most frequent.
    """
    table = product_table(lines.sparkSession, output_dir)

    def upsert_batch(updated_counts: DataFrame, _: int) -> None:
        with cached(updated_counts) as candidates:
            if table.exists():
                stock_codes = candidates.select("stock_code").distinct()
                existing_descriptions = join_null_safe(
                    table.read(), stock_codes, ["stock_code"], "left_semi"
                )
                candidates = (
                    existing_descriptions.unionByName(candidates)
                    .groupBy("stock_code", "description")
                    .agg(F.max("n_rows").alias("n_rows"))
                )
            table.upsert(get_most_frequent_descriptions(candidates))

    writer = description_counts(filter_valid_sales(lines)).writeStream.foreachBatch(
        upsert_batch
    )
    with state_settings(lines.sparkSession, state_partitions):
        return start_query(writer.outputMode("update"), table.path, interval)
