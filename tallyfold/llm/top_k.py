"""Exact top-k search by inner product, with block-max pruning (Mallia et al., 2024)."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.checkpoints import checkpoint_to_parquet

_NO_SCORE = np.iinfo(np.int64).min + 1
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))

# Equivalent brute-force search for DuckDB, using every hundredth vector as a query.
TOP_TEN_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows whose embedding is null or has a component that is null, non-finite or overflows
    64 bits after scaling.
    """

    def scaled(x: Column) -> Column:
        return x.cast("double") * scale

    return embeddings.where(
        forall("embedding", lambda x: F.abs(scaled(x)) < 2.0**63)
    ).select(
        "vec_id", transform("embedding", lambda x: floor(scaled(x))).alias("vector")
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_rows: int = 32,
    cell_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Scores are inner products. Self-matches
    are excluded, and ties are broken by the smaller id. Rows with a null id or vector are dropped,
    and duplicate ids keep the minimum vector. Missing and null components are treated as zero.
    Raises an error rather than returning wrong results if a score could overflow 64 bits.

    Queries and vectors are each hash-partitioned into about ``cell_rows`` rows per partition, and
    each pair of partitions is cogrouped in one task; nothing is broadcast. Each task sorts its
    vectors by id into blocks of ``block_rows``. A query scans blocks by descending upper bound and
    stops when a bound falls below its k-th score. Pruning is most effective when similar vectors
    have adjacent ids, and never changes the result.
    """
    queries, vectors = _deduplicate_vectors(queries), _deduplicate_vectors(vectors)
    n_groups, n_shards = (
        max(math.ceil(df.count() / cell_rows), 1) for df in (queries, vectors)
    )
    id_range = floor(col("vec_id") / block_rows)
    left = _partition_and_replicate(
        queries, "group", col("vec_id"), n_groups, "shard", n_shards
    )
    right = _partition_and_replicate(
        vectors, "shard", id_range, n_shards, "group", n_groups
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        left.groupBy("group", "shard")
        .cogroup(right.groupBy("group", "shard"))
        .applyInArrow(
            partial(_search_cell, k, block_rows), from_arrow_schema(_RESULT_SCHEMA)
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


class BlockIndex:
    """Vectors sorted by id into blocks, with each block's component-wise minimum and maximum."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids)
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self.is_padding = slots >= len(ids)
        rows = order[np.minimum(slots, len(ids) - 1)]
        self.ids, self.forward = ids[rows], vectors[rows]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return each query's top ``k`` matches, scoring one block per active query at a time."""
        # For a negative query component, the upper bound comes from the block minimum.
        bounds = (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros_like(best_scores)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, next_blocks[active]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            ids = self.ids[blocks]
            scores = np.einsum(
                "qrd,qd->qr", self.forward[blocks], queries[active]
            ).astype(np.int64)
            scores[self.is_padding[blocks] | (ids == query_ids[active, None])] = (
                _NO_SCORE
            )
            has_candidate = scores.max(axis=1) >= best_scores[active, -1]
            to_update = active[has_candidate]
            scores = np.hstack([best_scores[to_update], scores[has_candidate]])
            ids = np.hstack([best_ids[to_update], ids[has_candidate]])
            top_indices = np.lexsort((ids, -scores), axis=1)[:, :k]
            best_scores[to_update] = np.take_along_axis(scores, top_indices, axis=1)
            best_ids[to_update] = np.take_along_axis(ids, top_indices, axis=1)
        is_match = best_scores > _NO_SCORE
        match_query_ids = query_ids[np.nonzero(is_match)[0]]
        return pa.table(
            [match_query_ids, best_ids[is_match], best_scores[is_match]],
            schema=_RESULT_SCHEMA,
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .dropna()
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    key: Column,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Hash-partition rows by ``key`` and replicate them for each partition of the other side."""
    partition_id = pmod(xxhash64(key), lit(n_partitions)).cast("int")
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
    replicated = df.withColumn(partition_col, partition_id).withColumn(
        replica_col, replica_id
    )
    return replicated.select("group", "shard", "vec_id", "vector")


def _search_cell(
    k: int, block_rows: int, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    if not len(queries) or not len(vectors):
        return _RESULT_SCHEMA.empty_table()
    columns = queries["vector"], vectors["vector"]
    width = max(pc.max(pc.list_value_length(column)).as_py() for column in columns)
    query_matrix, index_matrix = (
        _to_padded_matrix(column, width) for column in columns
    )
    score_bound = (
        np.abs(query_matrix, dtype=float)
        @ np.abs(index_matrix, dtype=float).max(axis=0)
    ).max()
    if score_bound >= 2.0**62:
        raise OverflowError(
            "Inner products may exceed 64 bits; quantize with a smaller scale."
        )
    if (
        max(
            score_bound,
            np.abs(query_matrix).max(initial=0),
            np.abs(index_matrix).max(initial=0),
        )
        < 2**31
    ):
        query_matrix, index_matrix = query_matrix.astype(np.int32), index_matrix.astype(
            np.int32
        )
    index = BlockIndex(vectors["vec_id"].to_numpy(), index_matrix, block_rows)
    query_ids = queries["vec_id"].to_numpy()
    batches = (
        slice(i, i + _QUERY_BATCH_SIZE)
        for i in range(0, len(query_matrix), _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(
        index.search(query_ids[batch], query_matrix[batch], k) for batch in batches
    )


def _to_padded_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(lists), width), np.int64)
    is_present = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[is_present] = pc.list_flatten(lists).fill_null(0).to_numpy()
    return matrix
