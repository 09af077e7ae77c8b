"""Queries that load, store and profile invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold import defaults
from tallyfold.jobs.ingest import ingest_workbooks
from tallyfold.jobs.sales_analysis import SalesSettings, run_sales_analysis
from tallyfold.jobs.stages import Stages
from tallyfold.operators import profiling
from tallyfold.plans import inputs
from tallyfold.sources.tables import read_table
from tallyfold.sources.workbooks import build_load_report, unpack_workbooks


def sales_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_map: bool = False,
    **settings,
) -> DataFrame:
    """Run the full sales analysis pipeline and return a per-stage run report.

    ``settings`` are fields of ``SalesSettings``. Set ``with_map`` to also build the revenue map,
    which requires the ``world_countries`` table.
    """
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    world_countries = (
        read_table(spark, data_dir, "world_countries") if with_map else None
    )
    return run_sales_analysis(
        raw_lines, output_dir, SalesSettings(**settings), world_countries
    )


def workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded workbooks into a stored table of typed, cleaned lines."""
    return ingest_workbooks(read_table(spark, data_dir, "workbooks"), output_dir)


def workbook_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's shape and whether it is readable and has the expected header."""
    return build_load_report(
        unpack_workbooks(read_table(spark, data_dir, "workbooks"), with_lines=False)
    )


def clean_line_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the cleaned lines once and register them for SQL queries as ``lines``."""
    lines = inputs.lines(spark, data_dir)
    return Stages(spark, output_dir, source=lines).build_once("lines", lambda: lines)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales lines, including fees, with their original descriptions."""
    return inputs.valid_lines(spark, data_dir)


def sample_lines(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = defaults.SEED
) -> DataFrame:
    """Return a uniform random sample of cleaned lines for spot checks."""
    return profiling.sample_rows(inputs.lines(spark, data_dir), n, seed)


def table_shape(
    spark: SparkSession, data_dir: str, table: str = "invoice_lines"
) -> DataFrame:
    """Return an input table's row and column counts as a sanity check after loading."""
    return profiling.get_table_shape(read_table(spark, data_dir, table))


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of lines, distinct keys and missing values."""
    return profiling.line_profile(read_table(spark, data_dir, "invoice_lines"))


def approx_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices, customers, stock codes and descriptions per month and overall."""
    return profiling.approx_line_profile(read_table(spark, data_dir, "invoice_lines"))
