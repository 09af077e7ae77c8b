"""Passage deduplication within and across documents, using paragraph-level MinHash."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyfold.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from tallyfold.llm.documents import (
    DOC_KEY,
    join_doc_results,
    doc_key_columns,
    sanitized_text,
)
from tallyfold.llm.grouping import with_group_aggregates
from tallyfold.llm.linking import link_similar_nodes
from tallyfold.llm.paragraphs import SCHEMA, DedupConfig, cut_paragraphs, jaccard_matrix
from tallyfold.llm.passage_search import find_similar_passages
from tallyfold.llm.spans import let, merge_spans, replace_spans, span_texts
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import join_lookup, estimate_total_bytes
from tallyfold.tuning import get_setting


def find_duplicate_passages(
    docs: DataFrame, rule: DedupConfig = DedupConfig(), tile_rows: int = 512
) -> DataFrame:
    """Find every occurrence of a paragraph that has an exact or near duplicate.

    Returns ``doc_id``, ``text_hash``, ``start`` and ``end`` in code points, ``first_id``,
    ``is_first`` and ``is_shared``. Clusters are the connected components of similar paragraphs.
    A cluster's first occurrence is the earliest in the document with the minimum id, ``first_id``.
    If a cluster spans multiple documents, each has at least one paragraph flagged ``is_shared``.
    Similar passages within or across lines are reported pairwise, with the earlier one marked as
    first, so their spans may overlap.

    See the ``paragraphs`` module for how texts are split. Rows with a null id are ignored.
    Duplicate rows count as one document: they repeat its results but do not match each other.
    """
    if not rule.shingle_words <= rule.min_words <= rule.passage_words:
        raise ValueError("Expected shingle_words <= min_words <= passage_words.")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        *doc_key_columns(), sanitized_text().alias("text")
    )
    paragraphs = checkpoint_to_parquet(
        texts.mapInArrow(partial(cut_paragraphs, rule), SCHEMA)
    )
    lines = paragraphs.filter(col("lead").isNull())
    seed_contexts = _with_repeated_seeds(paragraphs.filter(col("lead").isNotNull()))

    candidates = _prune_unmatchable_nodes(
        _with_shingles(_find_lsh_candidates(lines), texts, rule), rule
    )
    edges = checkpoint_to_parquet(_build_similarity_links(candidates, rule, tile_rows))
    members = checkpoint_to_parquet(
        candidates.select("node", "place").join(
            connected_components(edges, "node", "parent"), "node"
        )
    )
    cluster_bounds = members.groupBy("component").agg(
        F.min("place").alias("first"), F.max("place.doc_id").alias("last_id")
    )
    near_duplicates = join_lookup(members, cluster_bounds, ["component"]).select(
        col("node").alias("digest"),
        explode(array("first.doc_id", "last_id")).alias("doc_id"),
        (col("place") != col("first")).alias("follows"),
    )
    columns = [*DOC_KEY, "start", "end", "digest", "again"]
    exact_candidates = lines.select(columns).union(seed_contexts.select(columns))
    # A paragraph with a near duplicate gets extra rows for the first and last id of its cluster.
    occurrences = with_group_aggregates(
        exact_candidates.unionByName(near_duplicates, allowMissingColumns=True),
        "digest",
        n_rows=count("*"),
        first_id=F.min("doc_id"),
        last_id=F.max("doc_id"),
        n_follows=count_if("follows"),
    )
    is_canonical = (col("n_follows") == 0) & (col("doc_id") == col("first_id"))
    duplicates = occurrences.filter(
        (col("n_rows") > 1) & col("follows").isNull()
    ).select(
        *DOC_KEY,
        "start",
        "end",
        "first_id",
        (is_canonical & ~col("again")).alias("is_first"),
        (col("first_id") < col("last_id")).alias("is_shared"),
    )
    return duplicates.unionByName(
        find_similar_passages(_build_excerpts(seed_contexts, texts), rule, tile_rows)
    )


def remove_duplicate_passages(
    docs: DataFrame, rule: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove all but the first paragraph of each cluster from ``text``.

    See ``find_duplicate_passages``. All rows are preserved and gain ``removed_spans`` (offsets into
    the original text), ``removed_chars`` and ``duplicate_of``: the minimum id of a document that
    retains a removed passage. Rows with no removals, including null and empty texts, keep their
    text and have a null ``duplicate_of``. ``shares_passage`` flags all documents that shared a
    paragraph with another, whether or not they retain it.

    A passage embedded in other text is removed from its first shared shingle to its last. Parts of
    a long passage may remain where dense edits put them below the similarity threshold.
    """
    should_remove = ~col("is_first")
    removals = (
        find_duplicate_passages(docs, rule)
        .groupBy(*DOC_KEY)
        .agg(
            collect_set(when(should_remove, struct("start", "end"))).alias("spans"),
            F.min(when(should_remove, col("first_id"))).alias("of"),
            bool_or("is_shared").alias("is_shared"),
        )
        .withColumn("spans", merge_spans(col("spans")))
    )
    spans = coalesce("spans", array())
    cleaned = replace_spans(sanitized_text(), spans, "")
    return join_doc_results(
        docs,
        removals,
        {
            "text": when(col("of").isNull(), col("text")).otherwise(cleaned),
            "removed_spans": spans,
            "removed_chars": aggregate(
                spans, lit(0), lambda acc, s: acc + s.end - s.start
            ),
            "duplicate_of": col("of"),
            "shares_passage": col("is_shared").eqNullSafe(True),
        },
    )


def _with_repeated_seeds(seed_contexts: DataFrame) -> DataFrame:
    """Keep rows whose ``seed`` repeats, setting ``varies`` if its contexts differ.

    Seeds that occur in the same documents get the same blocking key, ``circle``.
    """
    digest_parts = {
        "seed": substring("digest", 9, 8),
        "digest": substring("digest", 1, 8),
    }
    seed_stats = with_group_aggregates(
        seed_contexts.drop("bands").withColumns(digest_parts),
        "seed",
        n_rows=count("*"),
        least=F.min(xxhash64("digest")),
        greatest=F.max(xxhash64("digest")),
        circle=F.sum(F.hash(*DOC_KEY)),
    )
    return checkpoint_to_parquet(
        seed_stats.filter(col("n_rows") > 1)
        .withColumn("digest", concat("digest", "seed"))
        .withColumn("varies", col("least") < col("greatest"))
        .drop("n_rows", "least", "greatest")
    )


def _build_excerpts(seed_contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract ``text`` around ``seeds`` whose contexts vary, at each context's first occurrence.

    Overlapping contexts with the same blocking key are merged into one excerpt, so a near duplicate
    is shuffled as a single row.
    """
    location = struct(*DOC_KEY, "start", "end", "lead", "seed", "circle")
    offset_window = Window.partitionBy(*DOC_KEY, "circle").orderBy("start", "end")
    excerpts_by_doc = checkpoint_to_parquet(
        seed_contexts.filter("varies")
        .groupBy("digest")
        .agg(F.min(location).alias("place"))
        .select("place.*")
        .repartition(*DOC_KEY)
        .withColumn("opens", col("start") > lag("end").over(offset_window))
        .withColumn("excerpt", count_if("opens").over(offset_window))
        .groupBy(*DOC_KEY, "circle", "excerpt")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_list(struct("start", "end", "lead", "seed")).alias("seeds"),
        )
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("circle", "start", "end", "seeds")).alias("excerpts"))
    )
    enriched = zip_with(
        "excerpts",
        span_texts(col("text"), col("excerpts")),
        lambda excerpt, text: excerpt.withField("text", text),
    )
    # The seeds are too large to broadcast, so shuffle the matching texts in a sort-merge join.
    joined = _holders(texts, excerpts_by_doc).join(
        excerpts_by_doc.hint("merge"), list(DOC_KEY)
    )
    return checkpoint_to_parquet(joined.select(*DOC_KEY, inline(enriched)))


def _holders(texts: DataFrame, required_docs: DataFrame) -> DataFrame:
    """Deduplicate ``texts``, prefiltering to ``required_docs`` if their ids fit in a broadcast."""
    ids, size_bytes = checkpoint_with_metrics(
        required_docs.select("doc_id"), estimate_total_bytes()
    )
    if size_bytes <= get_setting(texts.sparkSession, "broadcastBytes"):
        texts = texts.join(broadcast(ids), "doc_id", "left_semi")
    return texts.dropDuplicates(DOC_KEY)


def _find_lsh_candidates(lines: DataFrame) -> DataFrame:
    """Return each distinct paragraph (``node``) that shares LSH ``buckets`` with another."""
    # A 64-bit hash is enough for candidate generation and keeps rows small in the largest shuffle.
    lines = lines.withColumn("line", xxhash64("digest"))
    entries = lines.select("line", explode("bands").alias("bucket"))
    collisions = (
        with_group_aggregates(
            entries, "bucket", least=F.min("line"), greatest=F.max("line")
        )
        .filter(col("least") < col("greatest"))
        .groupBy("line")
        .agg(collect_set("bucket").alias("buckets"), count("*").alias("n_entries"))
    )
    return (
        join_lookup(lines, collisions, ["line"])
        .groupBy(col("digest").alias("node"), "buckets", "n_entries")
        .agg(F.min(struct(*DOC_KEY, "start", "end")).alias("place"))
    )


def _with_shingles(nodes: DataFrame, texts: DataFrame, rule: DedupConfig) -> DataFrame:
    """Add each node's set of ``shingles``, computed from the first document that contains it."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - rule.shingle_words + 1)
        return transform(
            starts, lambda pos: xxhash64(F.slice(words, pos, rule.shingle_words))
        )

    def add_shingles(node: Column, text: Column) -> Column:
        words = split(lower(text), r"[\x20\x09-\x0D]+")
        return node.withField("shingles", array_distinct(let(words, hash_shingles)))

    nodes_by_doc = nodes.groupBy(
        *(col("place")[name].alias(name) for name in DOC_KEY)
    ).agg(collect_list(struct(*nodes.columns)).alias("nodes"))
    enriched = zip_with(
        "nodes", span_texts(col("text"), col("nodes.place")), add_shingles
    )
    return checkpoint_to_parquet(
        join_lookup(texts, nodes_by_doc, DOC_KEY).select(inline(enriched))
    )


def _prune_unmatchable_nodes(nodes: DataFrame, rule: DedupConfig) -> DataFrame:
    """Drop nodes with too many unshared shingles to reach the similarity threshold.

    Such nodes are lines that share only some boilerplate, and they dominate the largest buckets.
    """
    unshared_counts = (
        nodes.select(
            xxhash64("node").alias("owner"), explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), count("*").alias("n_owners"))
        .filter(col("n_owners") == 1)
        .groupBy("owner")
        .agg(count("*").alias("n_lonely"))
    )
    n_shingles = size("shingles")
    return checkpoint_to_parquet(
        nodes.join(unshared_counts, xxhash64("node") == col("owner"), "left")
        .filter(
            (n_shingles - coalesce("n_lonely", lit(0))) / n_shingles
            >= rule.min_similarity
        )
        .drop("owner", "n_lonely")
    )


def _build_similarity_links(
    nodes: DataFrame, rule: DedupConfig, tile_rows: int
) -> DataFrame:
    """Build edges that connect all similar nodes sharing a bucket.

    Each node is first compared with its bucket's leader, the most central node. Matching nodes are
    connected through the leader, which resolves a large group of near duplicates in linear time.
    Only unmatched nodes are compared with the whole bucket.
    """
    sets = nodes.select("node", "shingles")
    members = nodes.select(
        "node", "n_entries", "shingles", explode("buckets").alias("bucket")
    )
    leader = F.max(struct("n_entries", "node"))["node"].alias("parent")
    leaders = members.groupBy("bucket").agg(leader, count("*").alias("n_members"))
    with_leader = join_lookup(members, leaders, ["bucket"])

    n_shared = size(array_intersect("shingles", "parent_shingles"))
    similarity = n_shared / (size("shingles") + size("parent_shingles") - n_shared)
    pairs = (
        with_leader.filter("node != parent")
        .select("node", "parent")
        .distinct()
        .join(sets, "node")
    )
    matched = checkpoint_to_parquet(
        join_lookup(pairs, sets.toDF("parent", "parent_shingles"), ["parent"])
        .filter(similarity >= rule.min_similarity)
        .select("node", "parent")
    )

    candidates = with_leader.filter(col("n_members") > 2).withColumnRenamed(
        "shingles", "item"
    )
    unmatched = candidates.filter("node != parent").join(
        matched, ["node", "parent"], "left_anti"
    )
    entries = candidates.withColumn("is_probe", lit(False)).unionByName(
        unmatched.withColumn("is_probe", lit(True))
    )
    return matched.unionByName(
        link_similar_nodes(entries, partial(_pairwise_similar, rule), tile_rows)
    )


def _pairwise_similar(rule: DedupConfig, sets: pa.Array) -> np.ndarray:
    return jaccard_matrix(sets) >= rule.min_similarity
