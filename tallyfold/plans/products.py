"""Queries on product names, the catalog and product sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint
from tallyfold.jobs.stages import Stages
from tallyfold.operators import product_sales as sales
from tallyfold.operators import products
from tallyfold.operators.products import resolve_product_names
from tallyfold.plans import inputs


def product_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each code's most frequent descriptions, and register them for SQL as ``products``."""
    return Stages(spark, output_dir).replace(
        "products", inputs.products(spark, data_dir)
    )


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stock codes sold."""
    return products.count_products(inputs.valid_lines(spark, data_dir))


def ambiguous_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes that were sold under more than one description."""
    counts = products.description_counts(inputs.valid_lines(spark, data_dir))
    return products.find_ambiguous_products(counts)


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting descriptions and their counts, codes with the most descriptions first."""
    counts = products.description_counts(inputs.valid_lines(spark, data_dir))
    return products.find_description_conflicts(checkpoint(counts))


def relabel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel valid lines with resolved product names; ties produce one row per name."""
    lines = inputs.valid_lines(spark, data_dir)
    return products.relabel_lines(lines, resolve_product_names(lines))


def merchandise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-fee lines used by merchandise reports; tied names produce one row each."""
    merchandise = inputs.goods(spark, data_dir)
    return products.relabel_lines(merchandise, resolve_product_names(merchandise))


def merchandise_lines_single_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchandise lines with one name per product, so ties do not double-count revenue."""
    merchandise = inputs.goods(spark, data_dir)
    return products.relabel_lines(
        merchandise, resolve_product_names(merchandise, ties="first")
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all products in stock code order and classify each as regular or a variation."""
    return products.build_product_catalog(inputs.products(spark, data_dir))


def product_lookup(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[str] = defaults.LOOKUP_FAMILIES,
    codes: Sequence[str] = defaults.LOOKUP_CODES,
) -> DataFrame:
    """Look up products by code family or exact stock code."""
    return products.look_up_products(inputs.products(spark, data_dir), families, codes)


def product_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by type (regular or variation)."""
    return products.count_products_by_type(inputs.products(spark, data_dir))


def product_family_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merchandise sales by product family, rolling up each product's variations."""
    return sales.aggregate_sales_by_product_family(
        sales.code_totals(inputs.goods(spark, data_dir))
    )


def product_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product type (regular or variation)."""
    lines = inputs.valid_lines(spark, data_dir)
    return sales.aggregate_revenue_by_product_type(
        sales.code_totals(lines), resolve_product_names(lines)
    )


def top_products(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top stock codes by revenue, including fees."""
    lines = inputs.valid_lines(spark, data_dir)
    return sales.get_top_products(
        sales.code_totals(lines), resolve_product_names(lines), n
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units sold, average price and revenue share per merchandise product."""
    merchandise = inputs.goods(spark, data_dir)
    return sales.product_sales(
        sales.code_totals(merchandise), resolve_product_names(merchandise)
    )


def revenue_pareto(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Compute the top products' cumulative share of total merchandise revenue."""
    merchandise = inputs.goods(spark, data_dir)
    shares = sales.compute_revenue_shares(
        sales.code_totals(merchandise), resolve_product_names(merchandise)
    )
    return sales.revenue_pareto(shares, k)


def top_products_by_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top product names by revenue per customer group (retail or wholesale)."""
    merchandise = inputs.goods(spark, data_dir)
    totals = sales.code_totals(merchandise, by_group=True)
    return sales.get_top_products_by_group(
        totals, resolve_product_names(merchandise), k
    )
