"""Tests for pruned top-k search against brute-force scoring of all pairs."""

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyfold.llm import queries
from tallyfold.llm.top_k import (
    TOP_TEN_INNER_PRODUCTS_SQL,
    BlockIndex,
    quantize,
    top_k_inner_products,
)
from tallyfold.sources.tables import table_path
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        ranked = sorted(
            (-int(v @ vectors[query_id]), i)
            for i, v in enumerate(vectors)
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 10**8], ids=["many ties", "beyond 32 bits"])
def test_results_match_brute_force_across_blocks_and_cells(spark, largest):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (400, 5))
    vectors[::3], vectors[5] = vectors[0], 0
    df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA).withColumn(
        "shard", lit("x")
    )
    top_k_df = top_k_inner_products(df.filter("vec_id % 5 = 0"), df.union(df), 7, 4, 50)
    assert sorted(top_k_df.collect()) == list(
        reference_top_k(range(0, 400, 5), vectors, 7)
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (50, 16)).repeat(40, 0) + rng.integers(
        -5, 5, (2000, 16)
    )
    index = BlockIndex(np.arange(2000), vectors, 8)
    query_ids = np.arange(0, 2000, 100)
    actual = index.search(query_ids, vectors[query_ids], 10)
    assert actual["vec_id"].to_pylist() == [
        row[2] for row in reference_top_k(query_ids, vectors, 10)
    ]
    assert index.blocks_scored < 0.05 * len(query_ids) * 250


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan")], [float("inf")], [1e30]]
    rows = [*enumerate([[1.0, -0.0001], [0.5], [], *invalid_embeddings]), (None, [1.0])]
    vectors = quantize(table(spark, rows, "vec_id long, embedding array<float>"))
    assert [row.vector for row in vectors.collect()] == [[1024, -1], [512], [], [1024]]
    top_k_df = top_k_inner_products(vectors.filter("vec_id = 0"), vectors)
    assert sorted(top_k_df.collect()) == [(0, 1, 1, 1024 * 512), (0, 2, 2, 0)]
    assert top_k_inner_products(vectors, vectors.limit(0)).isEmpty()
    assert top_k_inner_products(vectors.limit(0), vectors).isEmpty()


def test_raises_when_score_overflows_64_bits(spark):
    df = table(spark, [(0, [2**40]), (1, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(Exception, match="exceed 64 bits"):
        top_k_inner_products(df, df).collect()


def test_query_matches_reference_sql(spark, data):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(TOP_TEN_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(queries.exact_top_k(spark, data).collect()) == sorted(expected) != []
