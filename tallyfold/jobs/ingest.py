"""Ingest uploaded workbooks and price feed responses into typed tables, recording rejects."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfold.checkpoints import cached
from tallyfold.jobs.stages import Stages
from tallyfold.operators.cleaning import clean_lines
from tallyfold.sources.quotes import (
    DOWNLOAD_ORDER,
    get_latest_bars,
    parse_quotes,
    get_rejected_quotes,
)
from tallyfold.sources.tables import (
    QUOTE_DOWNLOADS_SCHEMA,
    WORKBOOKS_SCHEMA,
    check_schema,
)
from tallyfold.sources.workbooks import (
    build_load_report,
    parse_invoice_lines,
    unpack_workbooks,
)

logger = logging.getLogger(__name__)


def ingest_workbooks(workbooks: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the cleaned lines of all readable workbooks to ``workbook_lines`` and return them.

    Each workbook's status is written to ``workbook_report``. Reruns skip a completed load.
    """
    workbooks = check_schema(workbooks, WORKBOOKS_SCHEMA).drop("uploaded_at")
    stages = Stages(workbooks.sparkSession, output_dir, source=workbooks)
    with cached(unpack_workbooks(workbooks)) as records:
        report = stages.build_once(
            "workbook_report", lambda: build_load_report(records)
        )
        lines = stages.build_once(
            "workbook_lines", lambda: clean_lines(parse_invoice_lines(records))
        )
    if n_rejected := report.filter(col("status") != "ok").count():
        logger.warning("%d workbooks were rejected; see workbook_report.", n_rejected)
    return lines


def ingest_quotes(downloads: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the latest bar per symbol and date to ``quote_bars`` and return the table.

    Skipped responses and malformed lines go to ``quote_rejects``. Existing output is overwritten.
    """
    parsed = parse_quotes(check_schema(downloads, QUOTE_DOWNLOADS_SCHEMA))
    stages = Stages(downloads.sparkSession, output_dir)
    if n_rejected := stages.replace(
        "quote_rejects", get_rejected_quotes(parsed)
    ).count():
        logger.warning(
            "%d answers or lines were rejected; see quote_rejects.", n_rejected
        )
    return stages.replace("quote_bars", get_latest_bars(parsed).drop(*DOWNLOAD_ORDER))
