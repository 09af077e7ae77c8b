"""Implicit ratings for the recommender, derived from the purchases of identified customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyfold.functions.predicates import is_one_of
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.ordering import with_running_sums


def filter_by_customers(df: DataFrame, customers: Sequence[int] | None) -> DataFrame:
    """Filter to the given customer IDs, or to all non-null IDs if ``customers`` is None."""
    customer_id = col("customer_id")
    return df.filter(
        customer_id.isNotNull()
        if customers is None
        else is_one_of(customer_id, customers)
    )


def purchases(lines: DataFrame, *by: str) -> DataFrame:
    """Sum ``quantity`` by non-null customer and stock code. Keeps null, zero and negative sums."""
    return (
        filter_by_customers(lines, None)
        .groupBy("customer_id", "stock_code", *by)
        .agg(F.sum("quantity").alias("quantity"))
    )


def build_item_dictionary(purchase_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Assign a numeric ``stock_id`` to every product in ``purchase_totals``.

    The ID is the stock code's rank among all ratings, so IDs have gaps and tied descriptions share
    one. It is computed from a running sum of per-product rating counts to avoid sorting the
    ratings themselves.
    """
    rating_counts = (
        purchase_totals.groupBy("stock_code")
        .agg(count("*").alias("n_ratings"))
        .join(products.select("stock_code", "description"), "stock_code")
    )
    running_counts = with_running_sums(
        rating_counts, ["stock_code", "description"], so_far=col("n_ratings")
    )
    offset = F.min(col("so_far") - col("n_ratings")).over(
        Window.partitionBy("stock_code")
    )
    return running_counts.select(
        "stock_code", "description", (offset + 1).alias("stock_id")
    )


def build_customer_ratings(
    purchase_totals: DataFrame, item_dictionary: DataFrame
) -> DataFrame:
    """Return one rating (unscaled quantity) per customer and product name, with its item ID."""
    return join_lookup(purchase_totals, item_dictionary, ["stock_code"]).select(
        "customer_id", "stock_code", "description", "quantity", "stock_id"
    )


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Return a single row with the number of ratings."""
    return ratings.agg(count("*").alias("row_count"))


def build_customer_history(
    purchase_totals: DataFrame,
    products: DataFrame,
    customers: Sequence[int] | None = None,
) -> DataFrame:
    """Rank each customer's products by descending quantity, nulls last, as ``quantity_rank``.

    Ranking runs over aggregated purchases, which have at most one row per customer and product.
    """
    product_names = products.select("stock_code", "description")
    rank = F.rank().over(Window.partitionBy("customer_id").orderBy(desc("quantity")))
    return join_lookup(
        filter_by_customers(purchase_totals, customers), product_names, ["stock_code"]
    ).select(
        "customer_id",
        "stock_code",
        "description",
        "quantity",
        rank.cast("bigint").alias("quantity_rank"),
    )
