"""Near-duplicate document detection using SimHash and multi-index hashing."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyfold.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from tallyfold.llm.documents import sanitized_text
from tallyfold.llm.fingerprints import (
    hamming_ball_masks,
    segment_keys,
    simhash_of_group,
)
from tallyfold.llm.linking import link_similar_nodes
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import join_lookup

_KEYS_PER_TASK = 500_000


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return one row per ``doc_id`` with the 64-bit SimHash ``fingerprint`` of its full text.

    Text is split on ASCII whitespace, with A to Z lowercased. Every shingle, including duplicates,
    is hashed as the XXH64 of its space-joined words. A text shorter than a shingle is treated as
    one shingle, and a null or blank text has fingerprint 0. Rows sharing an id form one document,
    and duplicating them does not change its fingerprint. Rows with a null id are dropped.
    """
    lowered = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowered, lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words = size("words")
    starts = sequence(lit(0), greatest(n_words - shingle_words, lit(0)))
    shingle = concat_ws(
        " ", *(get("words", col("start") + k) for k in range(shingle_words))
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", words.alias("words"))
        .withColumn("start", explode(starts))
        .select(
            "doc_id", when(n_words > 0, xxhash64(shingle)).otherwise(0).alias("hash")
        )
        .groupBy("doc_id")
        .agg(simhash_of_group(col("hash")).alias("fingerprint"))
    )


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    tile_rows: int = 512,
) -> DataFrame:
    """Add ``component_id``, the smallest connected id, to (``doc_id``, ``fingerprint``) rows.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and links are
    followed transitively. Fingerprints are deduplicated, then indexed by segment key. Each probes
    the Hamming ball around its keys, and candidates are verified on all 64 bits. The result is
    exact for any ``n_segments`` and ``tile_rows``. ``fingerprints`` is scanned twice.
    """
    distinct, n_distinct = checkpoint_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        ),
        count("*"),
    )
    # Size tasks by the exploded key count; Spark would size them by the far fewer fingerprints.
    masks = hamming_ball_masks(n_segments, max_distance)
    n_tasks = n_distinct * n_segments * len(masks) // _KEYS_PER_TASK + 1
    members = distinct.repartition(n_tasks, "node").select(
        explode(segment_keys(col("fingerprint"), n_segments)).alias("bucket"),
        "node",
        col("fingerprint").alias("item"),
        lit(False).alias("is_probe"),
    )
    probe_key = col("bucket").bitwiseXOR(col("flip"))
    # Hamming distance is symmetric, so only the larger key of a pair needs to probe the smaller.
    probes = (
        members.withColumn("flip", explode(lit(masks)))
        .filter(probe_key <= col("bucket"))
        .select(probe_key.alias("bucket"), "node", "item", lit(True).alias("is_probe"))
    )
    edges = link_similar_nodes(
        members.unionByName(probes),
        partial(_pairwise_within_distance, max_distance),
        tile_rows,
    )
    groups = (
        distinct.join(
            connected_components(checkpoint_to_parquet(edges), "node", "parent"),
            "node",
            "left",
        )
        .filter((col("n") > 1) | col("component").isNotNull())
        .select("fingerprint", coalesce("component", "node").alias("component"))
    )
    return join_lookup(fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` and its group's ``component_id``.

    Null and blank texts form one group. Duplicate rows are merged, and null ids are dropped.
    """
    fingerprints = checkpoint_to_parquet(simhash_fingerprints(docs, shingle_words))
    return hamming_components(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` in each group, plus all rows with a null id."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    dedup_window = Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    return (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", struct("*").alias("row"))
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _pairwise_within_distance(max_distance: int, fingerprints: pa.Array) -> np.ndarray:
    bits = fingerprints.to_numpy().view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance
