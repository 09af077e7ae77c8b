"""Similarity self-join of excerpts, using tiles of bounded size to find similar passages.

Excerpts are grouped by the blocking key ``circle``. A normal-sized group gets an all-pairs
comparison. A skewed group, such as one around a line of boilerplate, is split by prefix filtering:
with shingles ordered from rare to common, the first that two similar excerpts share is not among
the few most common of either (Chaudhuri, Ganti and Kaushik, 2006). So the excerpts containing each
rare shingle form a subgroup, and those without any are dropped. Excerpts with a full passage of
common shingles stay in their group, and are mostly resolved against its earliest excerpts.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from tallyfold.llm.documents import DOC_KEY
from tallyfold.llm.excerpts import list_shingles
from tallyfold.llm.grouping import with_group_aggregates
from tallyfold.llm.near_passages import MATCH_SCHEMA, match_passages
from tallyfold.llm.paragraphs import DedupConfig
from tallyfold.operators.joins import join_lookup
from tallyfold.tuning import get_shuffle_partitions

_EXCERPT_KEY = ["circle", *DOC_KEY, "start"]
# Up to this many partitions, replicating an excerpt to each is cheaper than shuffling its shingles.
_MAX_PARTITIONS = 8
_ROWS_PER_LEADER = 4


def find_similar_passages(
    excerpts: DataFrame, rule: DedupConfig, tile_rows: int
) -> DataFrame:
    """Find pairs of similar passages within each group of the checkpointed ``excerpts``."""
    group_sizes = excerpts.groupBy("circle").count()
    hot_keys, n_hot_keys = checkpoint_with_metrics(
        group_sizes.where(col("count") > _MAX_PARTITIONS * tile_rows).select("circle"),
        count("*"),
    )
    if n_hot_keys:
        skewed, normal = (
            join_lookup(excerpts, hot_keys, ["circle"], how)
            for how in ("left_semi", "left_anti")
        )
        rare, common = _split_large_groups(skewed, rule, tile_rows)
        matches = _compare_tiles(
            _build_all_pairs_tiles(normal.unionByName(rare), tile_rows), rule
        )
        matches = matches.unionByName(_compare_earliest_first(common, rule, tile_rows))
    else:
        matches = _compare_tiles(_build_all_pairs_tiles(excerpts, tile_rows), rule)
    return matches.where(col("end").isNotNull()).drop("circle")


def _split_large_groups(
    excerpts: DataFrame, rule: DedupConfig, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return excerpts regrouped by rare shingle, and those that may match on common ones alone."""
    keyed = checkpoint_to_parquet(
        excerpts.dropDuplicates(_EXCERPT_KEY).withColumn(
            "owner", xxhash64(*_EXCERPT_KEY)
        )
    )
    postings = keyed.select("owner", "circle", "text").mapInArrow(
        partial(list_shingles, rule.shingle_words), "owner long, shingle long"
    )
    shingle_stats = with_group_aggregates(
        checkpoint_to_parquet(postings),
        "shingle",
        n_rows=count("*"),
        holders=F.sum(F.hash("owner")),
    )
    is_rare = col("n_rows") <= tile_rows
    rarest_first = sort_array(collect_list(when(is_rare, struct("n_rows", "holders"))))
    prefix_length = greatest(count("*") - rule.min_shared + 1, lit(0)).cast("int")
    assignments = checkpoint_to_parquet(
        shingle_stats.where(col("n_rows") > 1)
        .groupBy("owner")
        .agg(
            array_distinct(F.slice(rarest_first["holders"], 1, prefix_length)).alias(
                "circles"
            ),
            (count_if(~is_rare) >= rule.min_shared).alias("is_common"),
        )
    )
    subgroups = (
        assignments.select("owner", "is_common", explode("circles").alias("circle"))
        .withColumn(
            "meet_anyway", bool_and("is_common").over(Window.partitionBy("circle"))
        )
        .where(~col("meet_anyway"))
    )
    rare = keyed.drop("circle").join(subgroups, "owner")
    common = join_lookup(
        keyed, assignments.where("is_common").select("owner"), ["owner"], "left_semi"
    )
    return checkpoint_to_parquet(rare.select(excerpts.columns)), common.select(
        excerpts.columns
    )


def _compare_earliest_first(
    excerpts: DataFrame, rule: DedupConfig, tile_rows: int
) -> DataFrame:
    """Compare excerpts with their group's earliest, then unresolved ones with the whole group."""
    rank = row_number().over(Window.partitionBy("circle").orderBy(*DOC_KEY, "start"))
    n_leaders = math.ceil(tile_rows / _ROWS_PER_LEADER)
    leaders = (
        excerpts.withColumn("age", rank).where(col("age") <= n_leaders).drop("age")
    )
    first_pass = _compare_tiles(
        _build_probe_member_tiles(excerpts, checkpoint_to_parquet(leaders), tile_rows),
        rule,
    )
    unresolved_keys = first_pass.where(col("end").isNull()).select(_EXCERPT_KEY)
    unresolved = join_lookup(excerpts, unresolved_keys, _EXCERPT_KEY, "left_semi")
    return first_pass.unionByName(
        _compare_tiles(_build_probe_member_tiles(unresolved, excerpts, tile_rows), rule)
    )


def _partition_counts(
    excerpts: DataFrame, tile_rows: int, output_col: str
) -> DataFrame:
    return excerpts.groupBy("circle").agg(
        ceil(count("*") / tile_rows).alias(output_col)
    )


def _partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64(*DOC_KEY, "start"), n_partitions)


def _build_all_pairs_tiles(excerpts: DataFrame, tile_rows: int) -> DataFrame:
    """Tile each group for all-pairs comparison. Large groups get one tile per partition pair."""
    large_groups = _partition_counts(excerpts, tile_rows, "parts").where(
        col("parts") > 1
    )
    n_parts = coalesce("parts", lit(1))
    part_id = _partition_id(n_parts)
    other_id = col("other")
    return (
        join_lookup(excerpts, large_groups, ["circle"], "left")
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .where((part_id != other_id) | (n_parts == 1))
        .withColumn(
            "tile", least(part_id, other_id) * n_parts + greatest(part_id, other_id)
        )
        .withColumns({"is_probe": lit(True), "is_member": lit(True)})
    )


def _build_probe_member_tiles(
    probes: DataFrame, members: DataFrame, tile_rows: int
) -> DataFrame:
    """Build one tile per pair of ``probes`` and ``members`` partitions within each group."""
    grids = _partition_counts(probes, tile_rows, "height").join(
        _partition_counts(members, tile_rows, "width"), "circle"
    )
    is_probe = col("is_probe")
    height = col("height")
    width = col("width")
    part_id = _partition_id(when(is_probe, height).otherwise(width))
    other_id = col("other")
    other_ids = sequence(lit(0), when(is_probe, width).otherwise(height) - 1)
    entries = probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False))
    )
    return (
        join_lookup(entries, grids, ["circle"])
        .withColumn("other", explode(other_ids))
        .withColumn(
            "tile",
            when(is_probe, part_id * width + other_id).otherwise(
                other_id * width + part_id
            ),
        )
        .withColumn("is_member", ~is_probe)
    )


def _compare_tiles(tiles: DataFrame, rule: DedupConfig) -> DataFrame:
    return checkpoint_to_parquet(
        tiles.select(*_EXCERPT_KEY, "tile", "is_probe", "is_member", "seeds", "text")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "circle", "tile")
        .sortWithinPartitions("circle", "tile")
        .mapInArrow(partial(match_passages, rule), from_arrow_schema(MATCH_SCHEMA))
    )
