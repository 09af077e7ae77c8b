"""Queries on revenue by country."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.jobs.stages import Stages
from tallyfold.operators import countries
from tallyfold.plans import inputs
from tallyfold.sources.tables import read_table


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue of valid invoices by country."""
    if inputs.is_stored(spark, data_dir, "invoices"):
        invoices = inputs.valid_invoices(spark, data_dir)
        return countries.revenue_by_country(invoices, "invoice_amount")
    return countries.revenue_by_country(inputs.valid_lines(spark, data_dir))


def country_revenue_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the revenue, revenue band and hover label for each country on the world map.

    The same rows, including geometry, are stored and registered for SQL queries as ``revenue_map``.
    """
    world_countries = read_table(spark, data_dir, "world_countries")
    map_layer = countries.revenue_map(
        revenue_by_country(spark, data_dir), world_countries
    )
    return Stages(spark, output_dir).replace("revenue_map", map_layer).drop("outline")


def unmapped_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for country names missing from the world map, with their likely matches."""
    world_countries = read_table(spark, data_dir, "world_countries")
    return countries.find_unmapped_revenue(
        revenue_by_country(spark, data_dir), world_countries
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each country's gross revenue with valid and merchandise revenue after cleaning."""
    products = inputs.products(spark, data_dir)
    return countries.reconcile_revenue(inputs.lines(spark, data_dir), products)
