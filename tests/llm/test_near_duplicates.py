"""Tests for SimHash fingerprints and near-duplicate groups against bitwise and all-pairs references."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col, explode, lit

from tallyfold.llm import queries
from tallyfold.llm.inputs import read_documents
from tallyfold.llm.linking import link_similar_nodes
from tallyfold.llm.near_duplicates import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
    simhash_fingerprints,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    brute_force_components,
    generate_text,
    table,
)


def plain_fingerprint(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [tokens[pos : pos + 3] for pos in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    return brute_force_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        "É é a a a a",
        generate_text(70_000, 1),
    ]
    actual = collect_by_id(simhash_fingerprints(documents(spark, texts)), "fingerprint")
    assert [actual[i] % 2**64 for i in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance, segments, tile_rows", [(3, 2, 16), (5, 4, 512)])
def test_components_match_brute_force(spark, distance, segments, tile_rows):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
        values.append(
            rng.choice([values[0], rng.choice(values)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = dict(zip(rng.sample(range(1000), len(values)), values))
    rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    df = table(spark, rows, "doc_id long, fingerprint long")
    actual = collect_by_id(
        hamming_components(df, distance, segments, tile_rows), "component_id"
    )
    assert actual == reference_components(fingerprints, distance)


def test_skewed_bucket_is_split_and_yields_far_fewer_edges_than_pairs(spark):
    def all_similar(items):
        assert len(items) <= 260
        return [[True] * len(items)] * len(items)

    entries = spark.range(1000).select(
        lit(7).alias("bucket"),
        col("id").alias("node"),
        col("id").alias("item"),
        explode(lit([True, False])).alias("is_probe"),
    )
    assert (
        999 <= link_similar_nodes(entries, all_similar, tile_rows=100).count() < 20_000
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3000, 1)
    rows = [
        (5, text),
        (5, text),
        (6, text.upper()),
        (7, text + " more"),
        (8, generate_text(50, 2)),
    ]
    rows += [(1, None), (2, ""), (3, " "), (None, text), (None, None)]
    colliding_columns = dict.fromkeys(["row", "repeat", "component_id"], lit("mine"))
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumns(colliding_columns)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        5,
        8,
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    texts = collect_by_id(read_documents(spark, small_data), "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    groups = reference_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.simhash_groups(spark, small_data).collect()) == expected
    assert len(set(groups.values())) < len(groups)
