"""Streaming ingestion of uploaded workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfold.checkpoints import cached
from tallyfold.sources.stored_table import StoredTable
from tallyfold.sources.workbooks import (
    build_load_report,
    parse_invoice_lines,
    unpack_workbooks,
)
from tallyfold.streaming.files import start_query


def line_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of typed, uncleaned invoice lines loaded by ``stream_workbooks``."""
    return StoredTable(spark, f"{output_dir}/live_workbook_lines")


def report_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the load status table of ``stream_workbooks``, which includes rejected workbooks."""
    return StoredTable(spark, f"{output_dir}/live_workbook_report")


def stream_workbooks(
    workbooks: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each workbook's lines and status exactly once. Corrupt files do not fail the query.

    Each append is tagged with its batch ID, so a replayed batch skips writes it already committed.
    """
    lines_sink = line_table(workbooks.sparkSession, output_dir)
    report_sink = report_table(workbooks.sparkSession, output_dir)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(unpack_workbooks(batch_df.drop("uploaded_at"))) as records:
            for table, df in (
                (report_sink, build_load_report(records)),
                (lines_sink, parse_invoice_lines(records)),
            ):
                if table.tag() != str(batch_id):
                    table.upsert(df, tag=str(batch_id))

    return start_query(
        workbooks.writeStream.foreachBatch(append_batch), lines_sink.path, interval
    )
