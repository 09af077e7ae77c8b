"""Latent factors from implicit feedback (Hu, Koren and Volinsky, 2008), fitted with MLlib's ALS."""

from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, count_if, lit, when

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint, checkpoint_with_metrics
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.ordering import with_running_sums

_ENTITY_COLUMNS = ("customer_id", "stock_code")
_ALS_ROLES = ("user", "item")
_MAX_ID = 2**31 - 1
_RATINGS_PER_BLOCK = 4_000_000
# Every ALS task keeps a buffer per pair of blocks, which limits the practical number of blocks.
_MIN_BLOCKS, _MAX_BLOCKS = 8, 1024


class Factors(NamedTuple):
    """Tables keyed by ``customer_id`` and ``stock_code``, with ``n_positive`` and ``factors``."""

    customers: DataFrame
    products: DataFrame


def fit_factors(
    ratings: DataFrame,
    seed: int = defaults.SEED,
    blocks: int | None = None,
    *,
    rank: int = defaults.ALS_RANK,
    regularization: float = defaults.ALS_REGULARIZATION,
    alpha: float = defaults.ALS_ALPHA,
    iterations: int = defaults.ALS_ITERATIONS,
) -> Factors:
    """Fit a latent factor vector for every customer and stock code in ``ratings``.

    ``ratings`` must have one non-null, unscaled ``quantity`` per pair, and is scanned twice.
    Customers and stock codes are each assigned contiguous ids because ALS requires 32-bit ids.
    Entities without a positive rating have an optimal vector of zeros and do not affect the others.
    They are zero-filled here because ALS may encounter a singular system for them.

    Each block initializes its own random vectors, so ``blocks`` affects the model just as ``seed``
    does. Its default depends only on the number of ratings; set it explicitly to compare fits.
    """
    n_positive = count_if(col("quantity") > 0).alias("n_positive")
    entities = ratings.groupingSets(
        [[key] for key in _ENTITY_COLUMNS], *_ENTITY_COLUMNS
    ).agg(n_positive)
    indicators = {
        role: col(key).isNotNull().cast("int")
        for key, role in zip(_ENTITY_COLUMNS, _ALS_ROLES)
    }
    is_customer = col("customer_id").isNotNull()
    dense_id = when(is_customer, col("user")).otherwise(col("item"))
    entities, max_id, n_positive_endpoints = checkpoint_with_metrics(
        with_running_sums(entities, _ENTITY_COLUMNS, **indicators).select(
            *entities.columns, is_customer.alias("is_customer"), dense_id.alias("id")
        ),
        F.max("id"),
        F.sum("n_positive"),
    )

    zeros = array_repeat(lit(0.0), rank)
    if n_positive_endpoints:
        if max_id > _MAX_ID:
            raise ValueError(f"ALS cannot number {max_id} customers or products.")
        default_blocks = min(
            max(n_positive_endpoints // 2 // _RATINGS_PER_BLOCK, _MIN_BLOCKS),
            _MAX_BLOCKS,
        )
        als = ALS(
            rank=rank,
            regParam=regularization,
            alpha=alpha,
            maxIter=iterations,
            implicitPrefs=True,
            ratingCol="quantity",
            seed=seed,
        ).setNumBlocks(blocks or default_blocks)
        model = als.fit(_with_ids(ratings, entities.filter(col("n_positive") > 0)))
        features = model.userFactors.withColumn("is_customer", lit(True)).unionByName(
            model.itemFactors.withColumn("is_customer", lit(False))
        )
        fitted = entities.join(features, ["is_customer", "id"], "left")
        vector = coalesce(col("features").cast("array<double>"), zeros)
        vectors = checkpoint(fitted.withColumn("factors", vector))
    else:
        vectors = entities.withColumn("factors", zeros)
    return Factors(
        *(
            vectors.select(key, "n_positive", "factors").dropna()
            for key in _ENTITY_COLUMNS
        )
    )


def _with_ids(ratings: DataFrame, entities: DataFrame) -> DataFrame:
    for key, role in zip(_ENTITY_COLUMNS, _ALS_ROLES):
        ids = entities.select(key, col("id").cast("int").alias(role)).dropna()
        ratings = join_lookup(ratings, ids, [key])
    return ratings


def build_factor_table(factors: Factors) -> DataFrame:
    """Union customer and product factors, keyed by ``side`` and a string ``entity_id``."""

    def to_factor_rows(vectors: DataFrame, side: str, key: str) -> DataFrame:
        entity_id = col(key).cast("string").alias("entity_id")
        return vectors.select(
            lit(side).alias("side"), entity_id, "n_positive", "factors"
        )

    customers = to_factor_rows(factors.customers, "customer", "customer_id")
    return customers.unionByName(
        to_factor_rows(factors.products, "product", "stock_code")
    )
