"""Incrementally merge uploaded workbooks, including late-arriving lines, into an invoice table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    left,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    when,
)

from tallyfold.functions.sales import line_amount
from tallyfold.operators.cleaning import clean_lines
from tallyfold.operators.invoices import (
    INVOICE_KEY,
    INVOICE_FLAGS,
    filter_lines_by_invoices,
    aggregate_invoices,
)
from tallyfold.sources.stored_table import Partitioning, StoredTable
from tallyfold.sources.workbooks import parse_invoice_lines, unpack_workbooks
from tallyfold.tuning import estimate_input_bytes, use_small_row_groups, use_small_tasks

# Invoice numbers are sequential, so those that differ only in their last digits share a bucket.
_BUCKETS, _LAST_DIGITS = 1024, 4


def merge_workbooks(
    initial_lines: DataFrame, workbooks: DataFrame, output_dir: str
) -> DataFrame:
    """Merge new workbooks into the ``invoices`` table and return the full table.

    Only the first run reads the raw ``initial_lines``. New workbooks, identified by content hash,
    are appended to ``uploads`` as a numbered load, and each invoice's totals and distinct stock
    codes are appended to ``invoice_codes``. Invoices affected by the load are then re-aggregated
    from their buckets in that table. Each write is atomic and tagged with its load number, so after
    a failure between writes the next run catches up the lagging tables. ``outcome`` is 'kept',
    'updated' or 'inserted'.
    """
    spark = initial_lines.sparkSession
    initial_totals = _aggregate_invoice_totals(initial_lines, load_no=0)
    # Stay backward compatible with older tables, which stored one row per ``stock_code``.
    partitioning = Partitioning(
        "bucket", f"stock_code string, {initial_totals.schema.toDDL()}"
    )
    uploads = StoredTable(spark, f"{output_dir}/uploads")
    totals = StoredTable(
        spark, f"{output_dir}/invoice_codes", partitioning=partitioning
    )
    invoices = StoredTable(spark, f"{output_dir}/invoices", INVOICE_KEY)
    if not totals.exists():
        with use_small_tasks(
            spark, estimate_input_bytes(initial_lines)
        ), use_small_row_groups(spark):
            totals.replace(initial_totals, tag="0")
    if not invoices.exists():
        stored_totals = totals.read()
        with use_small_tasks(spark, estimate_input_bytes(stored_totals)):
            invoices.replace(_roll_up(stored_totals), totals.tag())

    with use_small_row_groups(spark):
        _append_new_workbooks(uploads, workbooks)
    if _get_last_load_no(uploads) > _get_last_load_no(totals):
        pending = uploads.read().filter(col("load_no") > _get_last_load_no(totals))
        with use_small_tasks(spark, estimate_input_bytes(pending)):
            totals.upsert(
                _aggregate_invoice_totals(
                    parse_invoice_lines(pending), _get_last_load_no(uploads)
                ),
                uploads.tag(),
            )
    if _get_last_load_no(totals) > _get_last_load_no(invoices):
        new_totals = totals.read().filter(col("load_no") > _get_last_load_no(invoices))
        changes = _roll_up(
            filter_lines_by_invoices(totals.read(partitions_of=new_totals), new_totals)
        )
        invoices.upsert(changes, totals.tag())
    return invoices.read()


def _get_last_load_no(table: StoredTable) -> int:
    return int(table.tag() or 0)


def _append_new_workbooks(uploads: StoredTable, workbooks: DataFrame) -> None:
    new_workbooks = workbooks.withColumn("digest", sha2("content", 256))
    if uploads.exists():
        existing = uploads.read().filter(col("status").isNotNull())
        new_workbooks = new_workbooks.join(existing, "digest", "left_anti")
    if not new_workbooks.isEmpty():
        load_no = _get_last_load_no(uploads) + 1
        deduplicated = new_workbooks.groupBy("digest").agg(
            F.min(struct("workbook_id", "file_name", "content")).alias("upload")
        )
        records = unpack_workbooks(deduplicated.select("digest", "upload.*"))
        uploads.upsert(records.withColumn("load_no", lit(load_no)), tag=str(load_no))


def _aggregate_invoice_totals(raw_lines: DataFrame, load_no: int) -> DataFrame:
    """Aggregate lines to one row per invoice.

    Stock codes are deduplicated before the shuffle, so each set is bounded by the catalogue size.
    """
    leading_digits = left("invoice_no", length("invoice_no") - _LAST_DIGITS)
    return (
        clean_lines(raw_lines)
        .groupBy(*INVOICE_KEY, *INVOICE_FLAGS)
        .agg(
            collect_set("stock_code").alias("stock_codes"),
            F.max("invoice_date").alias("invoice_date"),
            F.sum("quantity").alias("quantity"),
            F.sum(line_amount()).alias("amount"),
        )
        .withColumn("load_no", lit(load_no))
        .withColumn("bucket", pmod(F.hash(leading_digits), lit(_BUCKETS)))
    )


def _roll_up(totals: DataFrame) -> DataFrame:
    outcome = (
        when(F.min("load_no") > 0, "inserted")
        .when(F.max("load_no") > 0, "updated")
        .otherwise("kept")
    )
    codes = flatten(collect_list(coalesce("stock_codes", array("stock_code"))))
    return aggregate_invoices(
        totals,
        line_items=size(array_compact(array_distinct(codes))).cast("bigint"),
        invoice_amount=F.sum("amount"),
        outcome=outcome,
    )
