"""Size thresholds for partitioning work. They affect query plans but never change exact results.

Each can be overridden in the session config as ``spark.tallyfold.<name>``.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, greatest, least, lit

TUNING_DEFAULTS = {
    # Maximum measured size of a lookup table that is broadcast instead of shuffled.
    "broadcastBytes": 64 * 1024 * 1024,
    # Rows of a skewed key sent to each task of a salted shuffle join.
    "rowsPerSalt": 2_000_000,
    # Baskets or customers processed per NumPy call.
    "shardSize": 65_536,
    # Products that a customer is scored against at a time.
    "productsPerBlock": 16_384,
    # Compressed input bytes for a task that buffers all its rows (tens of times larger in memory).
    "bytesPerTask": 4 * 1024 * 1024,
}

_MIN_SHARD_SIZE = 2048
_MIN_PARTITION_BYTES = 32 * 1024
_MAX_PARTITION_BYTES = 32 * 1024 * 1024
# Pack the same number of small files into a task as Spark's defaults do.
_FILES_PER_TASK = 32
# Map-side aggregation lets one shuffle partition hold the output of several scan tasks.
_SCANS_PER_PARTITION = 4


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a tuning setting from the session config, falling back to ``TUNING_DEFAULTS``."""
    return int(spark.conf.get(f"spark.tallyfold.{name}", str(TUNING_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_count(spark: SparkSession, group_size: Column) -> Column:
    """Return a shard count that caps shard size and uses every core if the group is big enough."""
    min_shards = ceil(group_size / get_setting(spark, "shardSize"))
    num_cores = lit(spark.sparkContext.defaultParallelism)
    return greatest(
        min_shards, least(num_cores, ceil(group_size / _MIN_SHARD_SIZE)), lit(1)
    )


def repartition_for_parallelism(
    df: DataFrame, partition_key: str, max_bytes_per_core: int = _MAX_PARTITION_BYTES
) -> DataFrame:
    """Repartition a small but compute-intensive batch DataFrame by ``partition_key``.

    Spark sizes partitions by bytes, which would leave most cores idle. Inputs that exceed
    ``max_bytes_per_core`` are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size_bytes > num_cores * max_bytes_per_core:
        return df
    return df.repartition(
        min(num_cores, size_bytes // _MIN_PARTITION_BYTES + 2), partition_key
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total source size of ``df`` from plan statistics, ignoring unknown sizes."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size != unknown_size)


def use_small_tasks(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions to aggregate ``input_bytes`` of data in memory.

    A task buffers nearly all its input rows when groups are tiny, and all of them with
    ``collect_set``, for which Spark sorts the input. Scan partitions are therefore limited to
    ``bytesPerTask`` (but at least one Parquet row group), and the shuffle partition count scales
    with ``input_bytes``. Settings that already give smaller partitions are preserved.
    """
    bytes_per_task = get_setting(spark, "bytesPerTask")
    options = {}
    bytes_per_core = input_bytes / spark.sparkContext.defaultParallelism
    if bytes_per_task < min(bytes_per_core, spark._jconf.filesMaxPartitionBytes()):
        options["spark.sql.files.maxPartitionBytes"] = bytes_per_task
        options["spark.sql.files.openCostInBytes"] = bytes_per_task // _FILES_PER_TASK
    num_partitions = math.ceil(input_bytes / (bytes_per_task * _SCANS_PER_PARTITION))
    if num_partitions > get_shuffle_partitions(spark):
        options["spark.sql.shuffle.partitions"] = num_partitions
        options["spark.sql.adaptive.coalescePartitions.enabled"] = False
    return session_options(spark, options)


def use_small_row_groups(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write small Parquet row groups so ``use_small_tasks`` can split the files."""
    return session_options(
        spark, {"parquet.block.size": get_setting(spark, "bytesPerTask")}
    )


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily set session config ``options``. This affects all threads sharing the session."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
