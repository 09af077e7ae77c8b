"""Join helpers for data with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tallyfold.checkpoints import checkpoint_with_metrics
from tallyfold.tuning import get_setting, get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` with few rows per key, using null-safe equality.

    The lookup is checkpointed and its size estimated. If it fits within
    ``spark.tallyfold.broadcastBytes``, it is broadcast to avoid shuffling the facts. Otherwise
    both sides are shuffled, and each hot key is salted in proportion to its row count. ``how``
    must be an inner or left join type.
    """
    lookup, lookup_bytes = checkpoint_with_metrics(lookup, estimate_total_bytes())
    if lookup_bytes <= get_setting(lookup.sparkSession, "broadcastBytes"):
        return join_null_safe(facts, broadcast(lookup), keys, how)
    return _join_salted(facts, lookup, keys, how)


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting both sides to spread each hot key's output across tasks.

    Spark detects skew from a task's input size, so it misses small inputs that produce a large
    join output. Such keys are split by a hash of the whole row into a grid of buckets, each with
    about ``spark.tallyfold.rowsPerSalt`` output rows. Both sides are read twice.
    """
    rows_per_salt = get_setting(left.sparkSession, "rowsPerSalt")

    def count_salts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            ceil(count("*") / math.sqrt(rows_per_salt)).alias(output_col)
        )

    hot_keys = (
        count_salts(left, "_row")
        .join(count_salts(right, "_column"), key)
        .filter("_row * _column > 1")
    )
    hot_keys, n_hot_keys = checkpoint_with_metrics(hot_keys, count("*"))
    if not n_hot_keys:
        return left.join(right, key)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(name, lit(1)) for name in (salt_col, replica_col)
        )
        return (
            join_lookup(df, hot_keys, [key], "left")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), n_salts))
            .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
            .repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        )

    join_keys = [key, "_row", "_column"]
    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), join_keys
    )
    return joined.drop("_row", "_column")


def estimate_total_bytes() -> Column:
    """Return an aggregate expression that estimates a DataFrame's broadcast size in bytes."""
    return zeroifnull(F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES))


def _join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    spark = facts.sparkSession
    salts_needed = ceil(count("*") / get_setting(spark, "rowsPerSalt"))
    hot_keys, hot_keys_bytes, max_salts = checkpoint_with_metrics(
        facts.groupBy(*keys)
        .agg(salts_needed.alias("_salts"))
        .filter(col("_salts") > 1),
        estimate_total_bytes(),
        F.max("_salts"),
    )
    if max_salts is None:
        return join_null_safe(facts, lookup.hint("merge"), keys, how)
    # Salt by input partition ID, which also spreads exact duplicates and is stable on task retry.
    facts = facts.withColumn("_salt", spark_partition_id())
    if hot_keys_bytes <= get_setting(spark, "broadcastBytes"):
        hot_keys = broadcast(hot_keys)
        facts = join_null_safe(facts, hot_keys, keys, "left")
    else:
        # Without a broadcast, the join that adds salt counts is skewed too, so salt it uniformly.
        replicated_keys = hot_keys.withColumn(
            "_salt", explode(sequence(lit(0), lit(max_salts - 1)))
        )
        facts = facts.withColumn("_salt", col("_salt") % max_salts)
        facts = join_null_safe(
            facts, replicated_keys.hint("merge"), [*keys, "_salt"], "left"
        )
    n_salts = coalesce("_salts", lit(1))
    left = facts.withColumn("_salt", col("_salt") % n_salts).drop("_salts")
    right = (
        join_null_safe(lookup, hot_keys, keys, "left")
        .withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        .drop("_salts")
    )
    return join_null_safe(left, right.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
