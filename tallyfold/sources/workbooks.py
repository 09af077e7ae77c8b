"""Read invoice lines from uploaded workbooks, parsing in Python tasks and casting in Spark SQL."""

from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    substring_index,
    timestamp_add,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.xlsx import Cells, UnreadableWorkbookError, read_first_sheet
from tallyfold.tuning import repartition_for_parallelism

# Column headers that must each appear exactly once in row 1, listed in invoice line schema order.
HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Excel serial dates count days since this epoch.
EXCEL_EPOCH = datetime(1899, 12, 30)

_RECORD_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "n_rows": pa.int64(),
        "n_columns": pa.int32(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
    }
)
_RECORDS_PER_BATCH = 5000
_MAX_BUFFER_BYTES = 8 * 1024 * 1024


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the .xlsx files under ``path`` as a workbooks table, hashing each path for its ID."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files.select(
        xxhash64("path").alias("workbook_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
    )


def unpack_workbooks(workbooks: DataFrame, with_lines: bool = True) -> DataFrame:
    """Unpack each workbook into one status record plus one record per invoice line.

    Corrupt files never fail the job. Columns other than ``content`` are copied to every record.
    ``build_load_report`` and ``parse_invoice_lines`` each select one record type, so a single
    read of the file serves both.
    """
    metadata_schema = workbooks.drop("content").schema

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns(["content"])
            for index, content in enumerate(batch["content"]):
                for records in read_workbook_records(
                    content.as_py() or b"", with_lines
                ):
                    repeated_metadata = metadata.take(np.full(len(records), index))
                    columns = repeated_metadata.columns + records.columns
                    yield pa.record_batch(
                        columns, metadata_schema.names + _RECORD_SCHEMA.names
                    )

    output_schema = StructType([*metadata_schema, *from_arrow_schema(_RECORD_SCHEMA)])
    return repartition_for_parallelism(workbooks, "workbook_id").mapInArrow(
        unpack_batches, output_schema
    )


def read_workbook_records(
    content: bytes, with_lines: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield one workbook's record batches, with memory usage independent of its row count.

    No line may be emitted until the whole file is known to be readable. Small sheets are buffered
    in memory until then; large sheets are parsed a second time.
    """
    buffered_batches, total_bytes = [], 0
    try:
        for batch in _iter_batches(content, with_lines):
            total_bytes += batch.nbytes
            buffered_batches = (
                [*buffered_batches, batch] if total_bytes <= _MAX_BUFFER_BYTES else []
            )
    except UnreadableWorkbookError:
        buffered_batches = [
            pa.RecordBatch.from_pylist([{"status": "unreadable"}], _RECORD_SCHEMA)
        ]
    yield from buffered_batches or _iter_batches(content, with_lines)


def _iter_batches(content: bytes, with_lines: bool) -> Iterator[pa.RecordBatch]:
    records, estimated_bytes = [], 0
    for record in _iter_records(read_first_sheet(content), with_lines):
        if len(records) == _RECORDS_PER_BATCH or estimated_bytes > _MAX_BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, estimated_bytes = [], 0
        records.append(record)
        estimated_bytes += sum(map(len, filter(None, record.get("cells", ()))))
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_records(
    rows: Iterator[tuple[int, Cells]], with_lines: bool
) -> Iterator[dict]:
    """Yield one record per invoice line, followed by the workbook's status record."""
    report, columns = {"status": "bad_header", "n_rows": 0, "n_columns": 0}, []
    for row_number, cells in rows:
        if row_number == 1:
            report["n_columns"], header_counts = len(cells), Counter(cells.values())
            if not report["n_rows"] and all(
                header_counts[header] == 1 for header in HEADER
            ):
                report["status"] = "ok"
                column_by_header = {header: column for column, header in cells.items()}
                columns = [column_by_header[header] for header in HEADER if with_lines]
            continue
        report["n_rows"] += 1
        values = [cells.get(column) for column in columns]
        if any(value is not None for value in values):
            is_number = [isinstance(value, Decimal) for value in values]
            text_values = [_as_text(value) for value in values]
            yield {
                "sheet_row": row_number,
                "cells": text_values,
                "is_number": is_number,
            }
    yield report


def _as_text(value: str | Decimal | None) -> str | None:
    """Convert a cell to text, formatting integers as plain digits however they were stored."""
    if isinstance(value, Decimal):
        integral = value.to_integral_value()
        return f"{integral or Decimal(0):f}" if integral == value else str(value)
    return value


def build_load_report(records: DataFrame) -> DataFrame:
    """Return each workbook's ``status`` and its non-blank row and column counts.

    The status is 'ok', 'bad_header' or 'unreadable'.
    """
    return records.where(col("sheet_row").isNull()).select(
        "workbook_id", "file_name", "status", "n_rows", "n_columns"
    )


def parse_invoice_lines(records: DataFrame) -> DataFrame:
    """Cast line records to the invoice line schema, keyed by ``workbook_id`` and ``sheet_row``.

    In numeric and date columns, text cells become null, as do numbers that do not fit the type.
    """
    text_cols = {header: get("cells", index) for index, header in enumerate(HEADER)}
    numeric_cols = {
        header: when(get("is_number", index), text_cols[header])
        for index, header in enumerate(HEADER)
    }
    return records.where(col("sheet_row").isNotNull()).select(
        "workbook_id",
        "sheet_row",
        text_cols["InvoiceNo"].alias("invoice_no"),
        text_cols["StockCode"].alias("stock_code"),
        text_cols["Description"].alias("description"),
        numeric_cols["Quantity"].try_cast("bigint").alias("quantity"),
        _excel_serial_to_timestamp(numeric_cols["InvoiceDate"]).alias("invoice_date"),
        numeric_cols["UnitPrice"].try_cast("decimal(12,3)").alias("unit_price"),
        numeric_cols["CustomerID"].try_cast("bigint").alias("customer_id"),
        text_cols["Country"].alias("country"),
    )


def _excel_serial_to_timestamp(days: Column) -> Column:
    """Convert an Excel serial date to ``timestamp_ntz``, rounded to the nearest second.

    Dates outside the years 1 to 9999 become null.
    """
    seconds = F.round(days.try_cast("decimal(30,22)") * 86400).cast("bigint")
    min_seconds, max_seconds = (
        (bound - EXCEL_EPOCH) // timedelta(seconds=1)
        for bound in (datetime.min, datetime.max)
    )
    valid_seconds = when(seconds.between(min_seconds, max_seconds), seconds)
    return timestamp_add(
        "SECOND", valid_seconds, lit(str(EXCEL_EPOCH)).cast("timestamp_ntz")
    )
