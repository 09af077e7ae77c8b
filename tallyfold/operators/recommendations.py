"""Product recommendations, with purchase history comparison and holdout evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint
from tallyfold.operators.factors import Factors, fit_factors
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.products import get_most_frequent_descriptions
from tallyfold.operators.ratings import filter_by_customers, purchases
from tallyfold.operators.scoring import score_top_k_products


def _is_positive() -> Column:
    return col("quantity") > 0


def build_training_ratings(lines: DataFrame, *by: str) -> DataFrame:
    """Return purchases with a non-null quantity, checkpointed because training rereads them."""
    return checkpoint(purchases(lines, *by).filter(col("quantity").isNotNull()))


def recommend_products(
    factors: Factors,
    products: DataFrame,
    k: int = defaults.NUM_RECOMMENDATIONS,
    customers: Sequence[int] | None = None,
) -> DataFrame:
    """Return each customer's top ``k`` products, including past purchases, with one name each."""
    product_names = get_most_frequent_descriptions(products, ties="first").select(
        "stock_code", "description"
    )
    recommendations = score_top_k_products(
        Factors(filter_by_customers(factors.customers, customers), factors.products), k
    )
    return join_lookup(recommendations, product_names, ["stock_code"]).select(
        "customer_id", "rec_rank", "stock_code", "description", "score"
    )


def recommend_unpurchased_products(
    factors: Factors, ratings: DataFrame, k: int = defaults.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``k`` products, excluding any they have a positive rating for."""
    return score_top_k_products(factors, k, excluded=ratings.filter(_is_positive()))


def build_recommendation_review(
    factors: Factors,
    ratings: DataFrame,
    k: int = defaults.NUM_RECOMMENDATIONS,
    customers: Sequence[int] | None = None,
) -> DataFrame:
    """Compare each customer's ``bought`` codes (by descending quantity) with ``recommended``."""
    purchase = when(_is_positive(), struct(-col("quantity"), "stock_code"))
    histories = (
        filter_by_customers(ratings, customers)
        .groupBy("customer_id")
        .agg(sort_array(collect_list(purchase))["stock_code"].alias("bought"))
    )
    ranked_codes = sort_array(collect_list(struct("rec_rank", "stock_code")))[
        "stock_code"
    ]
    recommendations = (
        score_top_k_products(
            Factors(
                filter_by_customers(factors.customers, customers), factors.products
            ),
            k,
        )
        .groupBy("customer_id")
        .agg(ranked_codes.alias("recommended"))
    )
    return histories.join(recommendations, "customer_id").withColumn(
        "n_already_bought", size(array_intersect("bought", "recommended"))
    )


def hold_out_last_day(lines: DataFrame) -> DataFrame:
    """Flag lines from each customer's last purchase date as ``held_out``.

    Customers with only one purchase date have no holdout. Lines without a customer ID are dropped.
    """
    customer_lines = filter_by_customers(lines, None)
    purchase_date = col("invoice_date").cast("date")
    holdout_dates = customer_lines.groupBy("customer_id").agg(
        nullif(F.max(purchase_date), F.min(purchase_date)).alias("_last_day")
    )
    return (
        join_lookup(customer_lines, holdout_dates.dropna(), ["customer_id"], "left")
        .withColumn("held_out", coalesce(purchase_date == col("_last_day"), lit(False)))
        .drop("_last_day")
    )


def evaluate_recommender(
    lines: DataFrame,
    k: int = defaults.NUM_RECOMMENDATIONS,
    seed: int = defaults.SEED,
    blocks: int | None = None,
) -> DataFrame:
    """Return one row of last-day holdout hits for the model and a top-``k`` popularity baseline.

    Both the model and the baseline are fitted on the training split only.
    """
    ratings = build_training_ratings(hold_out_last_day(lines), "held_out")
    train_ratings = ratings.filter(~col("held_out"))
    recommendations = score_top_k_products(fit_factors(train_ratings, seed, blocks), k)
    popularity_baseline = (
        train_ratings.groupBy("stock_code")
        .agg(count_if(_is_positive()).alias("n_buyers"))
        .orderBy(desc("n_buyers"), "stock_code")
        .limit(k)
    )
    return (
        ratings.filter(col("held_out") & _is_positive())
        .join(recommendations, ["customer_id", "stock_code"], "left")
        .join(broadcast(popularity_baseline), "stock_code", "left")
        .agg(
            count_distinct("customer_id").alias("n_customers"),
            count("*").alias("n_targets"),
            count("rec_rank").alias("model_hits"),
            count("n_buyers").alias("popular_hits"),
        )
    )
