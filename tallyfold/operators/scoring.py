"""Exact top-k product scoring per customer, without a customer-product cross join.

A score is a dot product, so it is bounded by the product of the two vector norms. Products are
scanned by descending norm, stopping once this upper bound cannot beat the customer's k-th score
(Teflioudi, Gemulla and Mykytiuk, 2015). The highest-norm products form a fixed-size block that is
broadcast. Only customers who exhaust that block are shuffled to their remaining candidate blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint, checkpoint_with_metrics
from tallyfold.functions.arrow import flatten_with_indices, to_matrix
from tallyfold.operators.factors import Factors
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.ordering import with_row_number, with_running_max
from tallyfold.tuning import get_setting, shard_count, get_shuffle_partitions

_SCORES_SCHEMA = (
    "customer_id bigint, rec_rank int, stock_code string, score double, position bigint"
)
_CUSTOMERS_PER_STEP, _PRODUCTS_PER_STEP = 256, 128
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def score_top_k_products(
    factors: Factors,
    k: int = defaults.NUM_RECOMMENDATIONS,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``k`` top-scoring stock codes per customer, with ``rec_rank`` and ``score``.

    ``excluded`` holds pairs of ``customer_id`` and ``stock_code`` that must not be returned. Ties
    are broken by descending vector norm, then by ascending stock code.
    """
    products, last_block = checkpoint_with_metrics(
        _assign_product_blocks(factors.products), F.max("block")
    )
    excluded_slots = (
        None if excluded is None else _get_excluded_slots(excluded, products)
    )

    def with_excluded_slots(requests: DataFrame) -> DataFrame:
        if excluded_slots is None:
            return requests
        return requests.join(excluded_slots, ["customer_id", "block"], "left")

    customers = factors.customers.select("customer_id", "factors")
    scores = _score_first_block(
        with_excluded_slots(customers.withColumn("block", lit(0))), products, k
    )
    if not last_block:
        return scores.drop("position")

    scores = checkpoint(scores)
    requests = checkpoint(
        with_excluded_slots(_find_candidate_blocks(customers, scores, products, k))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "position")
    return (
        scores.unionByName(_score_block_replicas(requests, products, k))
        .withColumn("rec_rank", row_number().over(rank_window))
        .filter(col("rec_rank") <= k)
        .drop("position")
    )


class ProductBlock:
    """Top-k search over one product block within a task. ``pairs_scored`` counts dot products.

    At each step, a matrix multiplication identifies the customers whose top k could improve. Only
    their pairs are scored exactly and ranked; ``pairs_ranked`` counts those pairs.
    """

    def __init__(self, products: pa.Table):
        self._products = products.sort_by("position").combine_chunks().to_batches()[0]
        self._vectors = to_matrix(self._products["vector"]).T.copy()
        self._lengths = np.linalg.norm(self._vectors, axis=0)
        self.pairs_scored = self.pairs_ranked = 0

    def best_for(self, customers: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the block's top ``k`` products per customer, excluding the slots in ``barred``."""
        for start in range(0, len(customers), _CUSTOMERS_PER_STEP):
            chunk = customers.slice(start, _CUSTOMERS_PER_STEP)
            slots, scores = self._search(chunk, k)
            rows, ranks = np.nonzero(scores > -np.inf)
            yield pa.record_batch(
                {
                    "customer_id": chunk["customer_id"].take(rows),
                    "rec_rank": (ranks + 1).astype(np.int32),
                    "stock_code": self._products["stock_code"].take(slots[rows, ranks]),
                    "score": scores[rows, ranks],
                    "position": self._products["position"].take(slots[rows, ranks]),
                }
            )

    def _search(
        self, customers: pa.RecordBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        factors = to_matrix(customers["factors"])
        norm_bounds = np.linalg.norm(factors, axis=1) * _ROUNDING_TOLERANCE_FACTOR
        excluded_mask = np.zeros((len(factors), len(self._lengths)), bool)
        if "barred" in customers.column_names:
            row, slot = flatten_with_indices(customers["barred"])
            excluded_mask[row, np.asarray(slot)] = True
        slots = np.zeros((len(factors), k), np.int64)
        top_scores = np.full((len(factors), k), -np.inf)
        for start in range(0, len(self._lengths), _PRODUCTS_PER_STEP):
            active = np.flatnonzero(
                norm_bounds * self._lengths[start] > top_scores[:, -1]
            )
            if not len(active):
                break
            product_slice = slice(start, start + _PRODUCTS_PER_STEP)
            estimates = factors[active] @ self._vectors[:, product_slice]
            self.pairs_scored += estimates.size
            tolerance = (
                (_ROUNDING_TOLERANCE_FACTOR - 1)
                * norm_bounds[active]
                * self._lengths[start]
            )
            active = active[estimates.max(axis=1) + tolerance > top_scores[active, -1]]
            if not len(active):
                continue
            # Sum term by term, because matrix multiplication rounds differently depending on shape.
            scores = sum(
                map(
                    np.multiply.outer,
                    factors[active].T,
                    self._vectors[:, product_slice],
                )
            )
            scores[excluded_mask[active, product_slice]] = -np.inf
            self.pairs_ranked += scores.size
            candidate_scores = np.hstack([top_scores[active], scores])
            prev_slots = slots[active]
            rows = np.arange(len(active))
            for rank in range(k):
                top = candidate_scores.argmax(axis=1)
                slots[active, rank] = np.where(
                    top < k, prev_slots[rows, top % k], start + top - k
                )
                top_scores[active, rank] = candidate_scores[rows, top]
                candidate_scores[rows, top] = -np.inf
        return slots, top_scores


def _factor_norm() -> Column:
    return aggregate("factors", lit(0.0), lambda acc, x: acc + x * x, sqrt)


def _assign_product_blocks(products: DataFrame) -> DataFrame:
    """Rank products by descending vector norm and assign each a ``block`` and a ``slot`` in it."""
    block_size = get_setting(products.sparkSession, "productsPerBlock")
    vector = col("factors").alias("vector")
    with_norms = products.select("stock_code", vector, _factor_norm().alias("length"))
    index = col("position") - 1
    return with_row_number(
        with_norms, [desc("length"), "stock_code"], "position"
    ).withColumns(
        {
            "block": floor(index / block_size).cast("int"),
            "slot": (index % block_size).cast("int"),
        }
    )


def _get_excluded_slots(excluded: DataFrame, products: DataFrame) -> DataFrame:
    """Collect excluded slots per customer and block, so each array is bounded by the block size."""
    slots = products.select("stock_code", "block", "slot")
    return (
        join_lookup(excluded.select("customer_id", "stock_code"), slots, ["stock_code"])
        .groupBy("customer_id", "block")
        .agg(collect_set("slot").alias("barred"))
    )


def _score_first_block(requests: DataFrame, products: DataFrame, k: int) -> DataFrame:
    first_block = products.filter(col("block") == 0).select(
        "stock_code", "position", "vector"
    )
    broadcast_block = products.sparkSession.sparkContext.broadcast(
        first_block.toArrow()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(broadcast_block.value):
            block = ProductBlock(broadcast_block.value)
            for batch in batches:
                yield from block.best_for(batch, k)

    return requests.mapInArrow(score_batches, _SCORES_SCHEMA)


def _find_candidate_blocks(
    customers: DataFrame, scores: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return one row per customer for each block after the first that could improve ``scores``.

    Blocks (by maximum norm) and customers (by minimum required norm) are sorted together in
    descending order. A customer's candidates are the blocks that precede their row.
    """
    kth_scores = scores.filter(col("rec_rank") == k).select("customer_id", "score")
    # A customer with fewer than k results needs every block; otherwise a zero vector needs none.
    required_norm = when(col("score").isNull(), -np.inf).otherwise(
        coalesce(
            try_divide("score", _factor_norm() * _ROUNDING_TOLERANCE_FACTOR),
            lit(np.inf),
        )
    )
    thresholds = customers.join(kth_scores, "customer_id", "left").withColumn(
        "length", required_norm
    )
    max_norms = products.groupBy("block").agg(F.max("length").alias("length"))
    combined = thresholds.unionByName(max_norms, allowMissingColumns=True)
    return (
        with_running_max(
            combined, [desc("length"), "block", "customer_id"], last=col("block")
        )
        .filter(col("block").isNull() & (col("last") > 0))
        .select(*customers.columns, explode(sequence(lit(1), "last")).alias("block"))
    )


def _score_block_replicas(
    requests: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products for each requested (customer, block) pair.

    ``lane`` is a salt that identifies a block replica. Each replica is sorted ahead of its
    customers, so any number can be streamed and no block has more replicas than there are tasks.
    """
    spark = requests.sparkSession
    n_tasks = get_shuffle_partitions(spark)
    n_replicas = least(shard_count(spark, count("*")), lit(n_tasks))
    replica_counts = checkpoint(
        requests.groupBy("block").agg(n_replicas.alias("n_lanes"))
    )
    replicas = (
        products.groupBy("block")
        .agg(collect_list(struct("stock_code", "position", "vector")).alias("products"))
        .join(replica_counts, "block")
        .withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    )
    return (
        join_lookup(requests, replica_counts, ["block"])
        .withColumn("lane", pmod(xxhash64("customer_id"), "n_lanes"))
        .unionByName(replicas, allowMissingColumns=True)
        .repartition(n_tasks, "block", "lane")
        .sortWithinPartitions("block", "lane", col("products").isNull())
        .mapInArrow(partial(_score_replica_batches, k), _SCORES_SCHEMA)
    )


def _score_replica_batches(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = None
    for batch in batches:
        replica_offsets = np.flatnonzero(batch["products"].is_valid())
        for start, end in pairwise(
            np.union1d(replica_offsets, [0, len(batch)]).tolist()
        ):
            products = batch["products"][start]
            if products.is_valid:
                block = ProductBlock(pa.Table.from_struct_array(products.values))
            yield from block.best_for(batch[start + products.is_valid : end], k)
