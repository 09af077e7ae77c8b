"""Detect benchmark contamination in documents using only built-in DataFrame functions.

A window is a span of consecutive words with the same length as a benchmark item, or the whole
document if it is shorter. A window leaks the item if

1. the SimHash fingerprints of their words are within a Hamming radius, and
2. it contains enough of the item's shingles, each weighted by its rarity in the benchmark.

Windows start at every word, for every item size. Fingerprinting them all would take words times
sizes fingerprints, so windows that provably fail the second test against every item of their size
are pruned. Pruning does not affect results.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lead,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyfold.checkpoints import checkpoint_to_parquet
from tallyfold.llm.documents import (
    DOC_KEY,
    join_doc_results,
    doc_key_columns,
    sanitized_text,
)
from tallyfold.llm.fingerprints import (
    hamming_ball_masks,
    hamming_distance,
    segment_keys,
    simhash_of_array,
)
from tallyfold.operators.joins import join_lookup

# Weights are stored as integer thousandths, so sums do not depend on summation order.
WEIGHT_SCALE = 1000


class LeakConfig(NamedTuple):
    """Leak detection settings. The number of index ``blocks`` affects only performance."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 15
    blocks: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the best window for each document and leaked benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash``, ``item_id``, ``start`` and ``size`` in words,
    ``distance`` in bits, and ``similarity``: the fraction of the item's shingle weight found in the
    window. Words are lowercased runs of letters, marks and digits, so matching ignores case,
    spacing and punctuation. A shingle in d of n distinct items has weight ln(1 + n / d). Ties are
    broken by smallest Hamming distance, then by earliest window.

    Items that are null or shorter than a shingle are ignored, and identical items are deduplicated,
    keeping the lowest id. Null and empty texts never match. Duplicate documents are reported once.
    """
    if not 0 < config.min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be in (0, 1], got {config.min_similarity}."
        )
    items = _build_weighted_items(benchmark, config)
    texts = docs.select(*doc_key_columns(), "text")
    windows = _build_windows(texts, _find_candidate_starts(texts, items, config))
    candidates = _join_within_radius(windows, items, config)

    matched_weight = aggregate(
        "by_weight",
        lit(0).cast("long"),
        lambda acc, group: acc
        + group.weight * F.size(array_intersect(group.shingles, "held")),
    )
    best_match = F.min(
        struct((-col("similarity")).alias("loss"), "distance", "start", "size")
    )
    return (
        join_lookup(
            candidates, items.select("item", "item_id", "total", "by_weight"), ["item"]
        )
        .withColumn("similarity", matched_weight / col("total"))
        .groupBy(*DOC_KEY, "item", "item_id")
        .agg(best_match.alias("best"), F.max("similarity").alias("similarity"))
        .filter(col("similarity") >= config.min_similarity)
        .select(
            *DOC_KEY,
            "item_id",
            "best.start",
            "best.size",
            "best.distance",
            "similarity",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_leaks`` and the highest ``similarity`` (0 if no leaks) to each row.

    See ``find_leaks``. Duplicate rows and rows with a null id are evaluated like any other.
    """
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy(*DOC_KEY)
    return join_doc_results(
        docs,
        leaks_by_doc.agg(count("*").alias("n"), F.max("similarity").alias("highest")),
        {
            "contaminated": col("n").isNotNull(),
            "n_leaks": coalesce("n", lit(0)),
            "similarity": coalesce("highest", lit(0.0)),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged. See ``find_leaks``."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        flag_contaminated(packed, benchmark, config)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _word_hashes() -> Column:
    words = regexp_extract_all(lower(sanitized_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _shingle_starts(config: LeakConfig) -> Column:
    last_start = F.size("words") - config.shingle_words
    return when(last_start >= 0, sequence(lit(0), last_start))


def _shingle(start: Column, config: LeakConfig) -> Column:
    return xxhash64(
        *(get("words", start + offset) for offset in range(config.shingle_words))
    )


def _shingles(config: LeakConfig) -> Column:
    return array_distinct(
        transform(_shingle_starts(config), lambda pos: _shingle(pos, config))
    )


def _build_weighted_items(benchmark: DataFrame, config: LeakConfig) -> DataFrame:
    """Return distinct items with their fingerprint, shingles grouped by weight and total weight."""
    items = checkpoint_to_parquet(
        benchmark.select("item_id", _word_hashes().alias("words"))
        .filter(F.size("words") >= config.shingle_words)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .select(
            xxhash64("words").alias("item"),
            "item_id",
            F.size("words").alias("size"),
            simhash_of_array(col("words")).alias("item_print"),
            _shingles(config).alias("shingles"),
        )
    )
    idf_weight = F.round(WEIGHT_SCALE * log1p(items.count() / count("*"))).cast("long")
    shingles = items.withColumn("shingle", explode("shingles")).drop("shingles")
    weights = shingles.groupBy("shingle").agg(idf_weight.alias("weight"))
    item_columns = ["item", "item_id", "size", "item_print"]
    return checkpoint_to_parquet(
        join_lookup(shingles, weights, ["shingle"])
        .repartition("item")
        .groupBy(*item_columns, "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy(*item_columns)
        .agg(
            F.sum(col("weight") * F.size("shingles")).alias("total"),
            collect_list(struct("weight", "shingles")).alias("by_weight"),
        )
    )


def _find_candidate_starts(
    texts: DataFrame, items: DataFrame, config: LeakConfig
) -> DataFrame:
    """Return each document's ``runs`` of window starts that could meet the similarity threshold.

    The upper bound pools the shingles of all items of one size and divides the matched weight by
    the smallest total weight among those items.
    """
    min_totals = items.groupBy("size").agg(F.min("total").alias("lightest"))
    pooled_shingles = (
        items.select("size", inline("by_weight"))
        .select("size", "weight", explode("shingles").alias("shingle"))
        .distinct()
    )
    doc_shingles = (
        texts.select(*DOC_KEY, _word_hashes().alias("words"))
        .withColumn("at", explode(_shingle_starts(config)))
        .select(*DOC_KEY, "at", _shingle(col("at"), config).alias("shingle"))
    )
    matches = join_lookup(
        doc_shingles, join_lookup(pooled_shingles, min_totals, ["size"]), ["shingle"]
    ).distinct()

    # Sweep line: a match adds its weight to every window from the first that contains it through
    # the one that starts at it.
    pos = col("at")
    size = col("size")
    weight = col("weight")
    enter_event = struct(
        (pos + config.shingle_words - size).alias("first"), weight.alias("change")
    )
    exit_event = struct((pos + 1).alias("first"), (-weight).alias("change"))
    window_spec = Window.partitionBy(*DOC_KEY, "size").orderBy("first")
    return (
        matches.repartition(*DOC_KEY)
        .select(*DOC_KEY, "size", "lightest", inline(array(enter_event, exit_event)))
        .withColumn("bound", F.sum("change").over(window_spec) / col("lightest"))
        .withColumn("last", lead("first").over(window_spec) - 1)
        .filter((col("bound") >= config.min_similarity) & (col("first") <= col("last")))
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("size", "first", "last")).alias("runs"))
    )


def _build_windows(texts: DataFrame, candidate_starts: DataFrame) -> DataFrame:
    """Return each document's distinct candidate windows, keeping the earliest start of each."""
    start, size = col("start"), col("size")
    return (
        join_lookup(texts, candidate_starts, DOC_KEY)
        .select(*DOC_KEY, _word_hashes().alias("words"), "runs")
        .select(*DOC_KEY, "words", inline("runs"))
        .withColumn("start", explode(sequence("first", "last")))
        .filter((start == 0) | ((start > 0) & (start + size <= F.size("words"))))
        .select(
            *DOC_KEY, "start", "size", F.slice("words", start + 1, size).alias("words")
        )
        .groupBy(*DOC_KEY, "size", "words")
        .agg(F.min("start").alias("start"))
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, config: LeakConfig
) -> DataFrame:
    """Join each window and its shingles (``held``) to every item within the Hamming radius.

    The join uses the window's target size; the output ``size`` is its actual word count.
    """
    flip_mask = explode(lit(hamming_ball_masks(config.blocks, config.max_distance)))
    item_index = (
        items.withColumn("key", explode(segment_keys(col("item_print"), config.blocks)))
        .withColumn("flip", flip_mask)
        .select(
            "size",
            col("key").bitwiseXOR(col("flip")).alias("key"),
            "item",
            "item_print",
        )
    )
    keyed_windows = windows.select(
        *DOC_KEY,
        "start",
        "size",
        F.size("words").alias("n_words"),
        _shingles(config).alias("held"),
        simhash_of_array(col("words")).alias("window_print"),
    ).withColumn("key", explode(segment_keys(col("window_print"), config.blocks)))
    return (
        join_lookup(keyed_windows, item_index, ["size", "key"])
        .filter(hamming_distance("window_print", "item_print") <= config.max_distance)
        .withColumn("distance", hamming_distance("window_print", "item_print"))
        .select(
            *DOC_KEY, "start", col("n_words").alias("size"), "held", "item", "distance"
        )
        .distinct()
    )
