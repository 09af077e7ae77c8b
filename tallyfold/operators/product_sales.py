"""Sales aggregations by product, product type, product family and customer group.

The reports build on ``code_totals``, so they can share one scan of the invoice lines, and
descriptions are joined only after aggregation. A stock code with tied descriptions is counted once
per description.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    row_number,
    struct,
    try_divide,
    when,
)

from tallyfold.functions.sales import (
    customer_group,
    is_variation,
    line_amount,
    percent_of,
    product_family,
    product_type,
)
from tallyfold.operators.ordering import filter_top_ranked, with_running_sums

_MEASURES = ("n_lines", "sales_amount", "sales_quantity", "price_sum", "n_prices")


def code_totals(lines: DataFrame, by_group: bool = False) -> DataFrame:
    """Aggregate additive sales measures by stock code and, optionally, ``customer_group``."""
    group_cols = [customer_group().alias("customer_group")] if by_group else []
    return lines.groupBy("stock_code", *group_cols).agg(
        count("*").alias("n_lines"),
        F.sum(line_amount()).alias("sales_amount"),
        F.sum("quantity").alias("sales_quantity"),
        F.sum("unit_price").alias("price_sum"),
        count("unit_price").alias("n_prices"),
    )


def join_product_names(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join totals to each of their product's descriptions, dropping null stock codes."""
    return products.select("stock_code", "description").join(totals, "stock_code")


def _sum_by_stock_code(totals: DataFrame) -> DataFrame:
    return totals.groupBy("stock_code").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )


def _revenue_order() -> list[Column]:
    return [desc("sales_amount"), asc("stock_code"), asc("description")]


def _with_sales_percent(sales: DataFrame) -> DataFrame:
    # Sum every measure so Spark can reuse one shuffle for the grand total and the detail rows.
    sums = [F.sum(name).alias(name) for name in _MEASURES if name in sales.columns]
    return (
        sales.withColumn("total", sales.agg(struct(*sums)).scalar())
        .withColumn(
            "sales_percent", percent_of(col("sales_amount"), col("total.sales_amount"))
        )
        .drop("total")
    )


def product_sales(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's revenue, units, unweighted mean price and revenue percentage."""
    return _with_sales_percent(
        join_product_names(_sum_by_stock_code(totals).drop("n_lines"), products)
    ).select(
        "stock_code",
        "description",
        "sales_amount",
        "sales_quantity",
        try_divide(col("price_sum").cast("double"), "n_prices").alias("avg_price"),
        "sales_percent",
    )


def compute_revenue_shares(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute only the revenue and revenue percentage measures of ``product_sales``."""
    amounts = _sum_by_stock_code(totals).select("stock_code", "sales_amount")
    return _with_sales_percent(join_product_names(amounts, products))


def revenue_pareto(sales: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` rows of ``compute_revenue_shares`` with cumulative revenue and share.

    Ties are included. ``cum_percent`` sums the rounded percentages to stay consistent with
    ``sales_percent``.
    """
    shares = sales.select("stock_code", "description", "sales_amount", "sales_percent")
    return with_running_sums(
        filter_top_ranked(shares, "sales_amount", k, "amount_rank"),
        _revenue_order(),
        cum_revenue=col("sales_amount"),
        cum_percent=col("sales_percent"),
    )


def get_top_products(totals: DataFrame, products: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` products by revenue, breaking ties by stock code, then description."""
    return (
        join_product_names(_sum_by_stock_code(totals), products)
        .select("stock_code", "description", "sales_amount")
        .orderBy(*_revenue_order())
        .limit(n)
        .withColumn(
            "sort_position", row_number().over(Window.orderBy(*_revenue_order()))
        )
    )


def get_top_products_by_group(
    totals: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return each customer group's top ``k`` descriptions by revenue, including ties.

    ``totals`` must include ``customer_group``. Stock codes that share a description are combined.
    """
    sales_by_description = (
        join_product_names(totals, products)
        .groupBy("customer_group", "description")
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )
    return filter_top_ranked(
        sales_by_description, "sales_amount", k, "amount_rank", by=["customer_group"]
    )


def aggregate_revenue_by_product_type(
    totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum revenue by product type. Fee codes end in a letter, so they count as variations."""
    return (
        join_product_names(totals, products)
        .groupBy(product_type().alias("product_type"))
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )


def aggregate_sales_by_product_family(totals: DataFrame) -> DataFrame:
    """Aggregate codes, variations, units and revenue by product family, counting each line once."""
    return totals.groupBy(product_family().alias("family")).agg(
        count_distinct("stock_code").alias("n_codes"),
        count_distinct(when(is_variation(), col("stock_code"))).alias("n_variations"),
        F.sum("sales_quantity").alias("sales_quantity"),
        F.sum("sales_amount").alias("sales_amount"),
    )
