"""Frequent itemset mining over market baskets.

The input is the result of ``build_mining_baskets``, or any DataFrame with ``invoice_no``,
``items`` and ``n_baskets`` columns.
"""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint, checkpoint_with_metrics
from tallyfold.functions.bitmaps import (
    count_baskets,
    build_item_bitmaps,
    find_frequent_pairs,
)
from tallyfold.operators.baskets import min_support_count
from tallyfold.operators.joins import join_null_safe, estimate_total_bytes
from tallyfold.operators.ordering import with_row_number
from tallyfold.tuning import get_setting, shard_count

_SHARD_SCHEMA = pa.schema(
    {
        "names": pa.list_(pa.string()),
        "freq": pa.list_(pa.int64()),
        "bitmaps": pa.binary(),
    }
)
_MIN_PASS_BYTES = 2048


class _Itemsets(NamedTuple):
    rows: DataFrame
    n_rows: int
    n_bytes: int


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = defaults.MIN_SUPPORT,
    *,
    by: Sequence[str] = (),
    min_freq: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Find all itemsets that meet ``min_support`` within their ``by`` group, with exact counts.

    Returns sorted ``items``, their ``freq`` and their ``support``.

    Mining is level-wise, using count distribution (Agrawal and Shafer, 1996). Each group is split
    into shards of bounded size, each checkpointed as one row with a bitmap per item. The frequent
    k-itemsets are broadcast to the shards, which count (k + 1)-item candidates locally, so only
    counts are shuffled. A level too large for one broadcast is processed in multiple passes.
    MLlib's FP-Growth would instead send all baskets containing a popular item to a single task.
    """
    spark = baskets.sparkSession
    n_baskets = col("n_baskets")
    n_shards = shard_count(spark, n_baskets)
    min_count = min_support_count(min_support, min_freq)
    group_cols = [*by, "n_baskets"]
    group_ddl = baskets.select(*group_cols).schema.toDDL()

    shards = checkpoint(
        baskets.withColumn("shard", pmod(xxhash64("invoice_no"), n_shards))
        .groupBy(*group_cols, "shard")
        .applyInArrow(
            lambda table: _prepend_group_keys(
                _build_shard_row(table), table, group_cols
            ),
            f"{group_ddl}, names array<string>, freq array<bigint>, bitmaps binary",
        )
    )

    def aggregate_and_prune(counts: DataFrame) -> _Itemsets:
        totals = counts.groupBy(*group_cols, "items").agg(F.sum("freq").alias("freq"))
        frequent = totals.filter(col("freq") >= min_count)
        return _Itemsets(
            *checkpoint_with_metrics(frequent, F.count("*"), estimate_total_bytes())
        )

    def count_candidates(itemsets: DataFrame) -> DataFrame:
        grouped = itemsets.groupBy(*group_cols).agg(
            sort_array(collect_list("items")).alias("sets")
        )
        # With one shard per group, local counts are final, so infrequent sets can be pruned early.
        shard_min_count = when(n_shards == 1, min_count).otherwise(1)
        return (
            join_null_safe(shards, broadcast(grouped), group_cols)
            .withColumn("floor", shard_min_count)
            .mapInArrow(
                partial(_count_in_shards, group_cols),
                f"{group_ddl}, items array<string>, freq bigint",
            )
        )

    def mine_next_level(level: _Itemsets) -> _Itemsets:
        bytes_per_pass = max(get_setting(spark, "broadcastBytes"), _MIN_PASS_BYTES)
        n_passes = math.ceil(level.n_bytes / bytes_per_pass)
        pass_id = pmod(
            xxhash64(*group_cols, F.slice("items", 1, size("items") - 1)), lit(n_passes)
        )
        results = [
            aggregate_and_prune(count_candidates(level.rows.filter(pass_id == i)))
            for i in range(n_passes)
        ]
        dfs, row_counts, byte_counts = zip(*results)
        return _Itemsets(
            reduce(DataFrame.unionByName, dfs), sum(row_counts), sum(byte_counts)
        )

    item_counts = shards.select(*group_cols, inline(arrays_zip("names", "freq")))
    levels = [aggregate_and_prune(item_counts.withColumn("items", array("names")))]
    # A frequent (k + 1)-itemset has k + 1 frequent k-item subsets, so stop if there are fewer.
    while len(levels) != max_size and levels[-1].n_rows > len(levels):
        levels.append(mine_next_level(levels[-1]))
    return reduce(DataFrame.unionByName, (level.rows for level in levels)).select(
        *by, "items", "freq", (col("freq") / n_baskets).alias("support")
    )


def _prepend_group_keys(
    result: pa.Table, group: pa.Table, keys: Sequence[str]
) -> pa.Table:
    """Prepend the group's key columns to ``result``, repeating their values on every row."""
    for key in reversed(keys):
        result = result.add_column(
            0, key, group[key].take(np.zeros(len(result), np.int64))
        )
    return result


def _build_shard_row(baskets: pa.Table) -> pa.Table:
    """Encode a shard as one row of item names, per-item basket counts and item bitmaps."""
    names, bitmaps = build_item_bitmaps(baskets["items"])
    row = {
        "names": names.to_pylist(),
        "freq": count_baskets(bitmaps),
        "bitmaps": bitmaps.tobytes(),
    }
    return pa.Table.from_pylist([row], _SHARD_SCHEMA)


def _count_in_shards(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            shard = pa.table(batch.slice(row_index, 1))
            yield from _prepend_group_keys(
                _count_unions(shard), shard, keys
            ).to_batches()


def _count_unions(shard: pa.Table) -> pa.Table:
    """Count a shard's candidates: unions of two ``sets`` that differ only in their last item."""
    (row,) = shard.to_pylist()
    bitmaps = np.frombuffer(row["bitmaps"], np.uint64).reshape(
        len(row["names"]) or 1, -1
    )
    bitmap_by_item = dict(zip(row["names"], bitmaps))
    local_itemsets = (
        items for items in row["sets"] if bitmap_by_item.keys() >= set(items)
    )
    candidates, counts = [], []
    for prefix, prefix_itemsets in groupby(local_itemsets, lambda items: items[:-1]):
        last_items = [items[-1] for items in prefix_itemsets]
        itemset_bitmaps = np.stack([bitmap_by_item[item] for item in last_items])
        for item in prefix:
            itemset_bitmaps &= bitmap_by_item[item]
        for i, j, count in find_frequent_pairs(itemset_bitmaps, row["floor"]).tolist():
            candidates.append([*prefix, last_items[i], last_items[j]])
            counts.append(count)
    schema = pa.schema({"items": pa.list_(pa.string()), "freq": pa.int64()})
    return pa.table([candidates, counts], schema=schema)


def approx_frequent_pairs(
    baskets: DataFrame,
    min_support: float = defaults.MIN_SUPPORT,
    max_error: float = 0.002,
) -> DataFrame:
    """Find approximate frequent item pairs in a single pass, without shuffling the baskets.

    Each batch emits only pairs whose local support exceeds ``max_error`` (lossy counting, Manku
    and Motwani, 2002). As a result, ``support`` is never overestimated and is underestimated by at
    most ``max_error``. Every pair that meets ``min_support`` is returned, and no pair below
    ``min_support - max_error`` is.
    """
    if not 0 <= max_error < min_support:
        raise ValueError("max_error must be at least 0 and below min_support.")

    def count_local_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, bitmaps = build_item_bitmaps(batch["items"])
            batch_min_count = math.floor(max_error * len(batch)) + 1
            (frequent_idx,) = np.nonzero(count_baskets(bitmaps) >= batch_min_count)
            i, j, freq = find_frequent_pairs(bitmaps[frequent_idx], batch_min_count).T
            pairs = {
                "item_a": names.take(frequent_idx[i]),
                "item_b": names.take(frequent_idx[j]),
                "freq": freq,
            }
            yield from _prepend_group_keys(
                pa.table(pairs), pa.table(batch), ["n_baskets"]
            ).to_batches()

    min_count = min_support_count(Decimal(str(min_support)) - Decimal(str(max_error)))
    return (
        baskets.filter(size("items") > 1)
        .select("items", "n_baskets")
        .mapInArrow(
            count_local_pairs,
            "n_baskets bigint, item_a string, item_b string, freq bigint",
        )
        .groupBy("item_a", "item_b", "n_baskets")
        .agg(F.sum("freq").alias("freq"))
        .filter(col("freq") >= min_count)
        .select("item_a", "item_b", (col("freq") / col("n_baskets")).alias("support"))
    )


def build_itemset_report(itemsets: DataFrame, n: int = 20) -> DataFrame:
    """Format multi-item sets as word cloud labels; ``in_top_<n>`` flags the ``n`` most frequent."""
    labeled = itemsets.filter(size("items") > 1).withColumn(
        "itemset", array_join("items", "-")
    )
    return with_row_number(labeled, [desc("freq"), "itemset", "items"]).select(
        "itemset", "freq", (col("sort_position") <= n).alias(f"in_top_{n}")
    )
