"""Purchase history and product recommendation queries for known customers.

``seed`` and ``blocks`` are model parameters passed to ``fit_factors``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.checkpoints import checkpoint
from tallyfold.defaults import SEED
from tallyfold.operators import ratings, recommendations
from tallyfold.operators.factors import build_factor_table, fit_factors
from tallyfold.operators.products import resolve_product_names
from tallyfold.operators.recommendations import build_training_ratings
from tallyfold.plans import inputs

logger = logging.getLogger(__name__)


def customer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-product quantity table with numeric item IDs and log its row count."""
    merchandise = inputs.goods(spark, data_dir)
    purchases = checkpoint(ratings.purchases(merchandise))
    ratings_df = ratings.build_customer_ratings(
        purchases,
        ratings.build_item_dictionary(purchases, resolve_product_names(merchandise)),
    )
    logger.info("There are %d ratings.", ratings_df.count())
    return ratings_df


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, one per known customer and purchased product name."""
    return ratings.count_ratings(customer_history(spark, data_dir))


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table that maps numeric item IDs to stock codes and product names."""
    merchandise = inputs.goods(spark, data_dir)
    return ratings.build_item_dictionary(
        ratings.purchases(merchandise), resolve_product_names(merchandise)
    )


def customer_history(
    spark: SparkSession, data_dir: str, customers: Sequence[int] | None = None
) -> DataFrame:
    """Return each known customer's purchases, ranked by quantity."""
    merchandise = inputs.goods(spark, data_dir)
    return ratings.build_customer_history(
        ratings.purchases(merchandise), resolve_product_names(merchandise), customers
    )


def preference_factors(
    spark: SparkSession, data_dir: str, seed: int = SEED, blocks: int | None = None
) -> DataFrame:
    """Fit latent factor vectors for all known customers and the products they purchased."""
    return build_factor_table(
        fit_factors(build_training_ratings(inputs.goods(spark, data_dir)), seed, blocks)
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    blocks: int | None = None,
    customers: Sequence[int] | None = None,
) -> DataFrame:
    """Return five recommendations per known customer, with product names."""
    merchandise = inputs.goods(spark, data_dir)
    factors = fit_factors(build_training_ratings(merchandise), seed, blocks)
    return recommendations.recommend_products(
        factors, resolve_product_names(merchandise), customers=customers
    )


def unbought_recommendations(
    spark: SparkSession, data_dir: str, seed: int = SEED, blocks: int | None = None
) -> DataFrame:
    """Recommend five products that each known customer has not yet purchased."""
    training_ratings = build_training_ratings(inputs.goods(spark, data_dir))
    return recommendations.recommend_unpurchased_products(
        fit_factors(training_ratings, seed, blocks), training_ratings
    )


def recommendation_review(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    blocks: int | None = None,
    customers: Sequence[int] | None = None,
) -> DataFrame:
    """Return each customer's recommendations alongside their purchases.

    The model is trained on all ratings, regardless of the ``customers`` filter.
    """
    training_ratings = build_training_ratings(inputs.goods(spark, data_dir))
    factors = fit_factors(training_ratings, seed, blocks)
    return recommendations.build_recommendation_review(
        factors, training_ratings, customers=customers
    )


def recommender_holdout(
    spark: SparkSession, data_dir: str, seed: int = SEED, blocks: int | None = None
) -> DataFrame:
    """Evaluate the recommender against a popularity baseline, holding out the latest purchases."""
    merchandise = inputs.goods(spark, data_dir)
    return recommendations.evaluate_recommender(merchandise, seed=seed, blocks=blocks)
