"""Queries on the invoice table and on cancellations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint, new_scratch_path
from tallyfold.jobs.invoice_merge import merge_workbooks
from tallyfold.jobs.stages import Stages
from tallyfold.operators import invoices
from tallyfold.operators.joins import join_lookup
from tallyfold.plans import inputs
from tallyfold.sources.tables import read_table


def invoice_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize aggregated invoices once and register them for SQL queries as ``invoices``."""
    invoices_df = inputs.invoices(spark, data_dir)
    return Stages(spark, output_dir, source=invoices_df).build_once(
        "invoices", lambda: invoices_df
    )


def invoice_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge the uploaded workbooks into a stored invoice table."""
    existing_lines = read_table(spark, data_dir, "invoice_lines")
    workbooks = read_table(spark, data_dir, "workbooks")
    merged = merge_workbooks(
        existing_lines, workbooks, output_dir or new_scratch_path(spark)
    )
    return merged.drop(*invoices.INVOICE_FLAGS)


def invoice_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the invoice number alone is a unique key."""
    return invoices.invoice_key_check(inputs.invoices(spark, data_dir))


def split_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose number is shared by multiple customers or countries."""
    if inputs.is_stored(spark, data_dir, "invoices"):
        return invoices.find_split_invoices(inputs.invoices(spark, data_dir))
    # Find the duplicate invoice numbers first, so only their lines need the full aggregation.
    lines = inputs.lines(spark, data_dir)
    duplicate_numbers = invoices.find_duplicate_invoice_numbers(
        invoices.aggregate_invoices(lines)
    )
    split_lines = join_lookup(lines, duplicate_numbers, ["invoice_no"])
    return invoices.aggregate_invoices(split_lines, n_rows=F.max("n_rows"))


def invoice_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoice counts and amounts by type: regular, cancellation or another prefix."""
    return invoices.summarize_invoice_types(inputs.invoices(spark, data_dir))


def largest_cancellations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` largest cancellations, including ties."""
    return invoices.largest_cancellations(inputs.invoices(spark, data_dir), k)


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cancellations to invoices on the invoice number without its cancellation prefix."""
    if inputs.is_stored(spark, data_dir, "invoices"):
        return invoices.match_cancellations(inputs.invoices(spark, data_dir))
    # Find the relevant invoice numbers first, so only their lines are aggregated.
    lines = inputs.lines(spark, data_dir)
    matched_lines = join_lookup(
        lines, invoices.get_cancellation_numbers(lines), ["invoice_no"], "left_semi"
    )
    invoices_df = invoices.aggregate_invoices(matched_lines).drop(
        "line_items", "item_quantity"
    )
    return invoices.match_cancellations(checkpoint(invoices_df))


def invoices_by_amount(
    spark: SparkSession,
    data_dir: str,
    amounts: Sequence[str] = defaults.SUSPICIOUS_AMOUNTS,
) -> DataFrame:
    """Filter invoices by absolute amount, so both sales and their reversals are returned."""
    if inputs.is_stored(spark, data_dir, "invoices"):
        return invoices.filter_invoices_by_amount(
            inputs.invoices(spark, data_dir), amounts
        )
    # Find the matching invoices first, so only their lines need the full aggregation.
    lines = inputs.lines(spark, data_dir)
    matched_invoices = invoices.filter_invoices_by_amount(
        invoices.aggregate_invoices(lines), amounts
    )
    return invoices.aggregate_invoices(
        invoices.filter_lines_by_invoices(lines, matched_invoices)
    )


def reversed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the earlier sale that it fully reverses."""
    return invoices.find_reversed_sales(inputs.invoices(spark, data_dir))
