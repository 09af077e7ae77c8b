"""Helpers for streaming Parquet input tables and starting checkpointed queries."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfold.sources.tables import SCHEMAS, has_table, table_path
from tallyfold.tuning import session_options

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition holds a write buffer in memory between micro-batches (64 MB by default).
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table's existing and new files using its declared schema."""
    # Spark requires a directory unless the path is a glob, which can also match a single file.
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", table_path(data_dir, table_name))
    glob_pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)


def get_table_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the current size of an input table in bytes, or 0 if it does not exist."""
    if not has_table(spark, data_dir, table_name):
        return 0
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table_name))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )


def start_query(
    writer: DataStreamWriter, table_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query whose checkpoint is stored next to its output table.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise it
    processes all available files in micro-batches and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{table_dir}.checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_settings(
    spark: SparkSession, partitions: int | None, on_disk: bool = True
) -> Iterator[None]:
    """Configure the state store for stateful queries started in this context.

    The settings are fixed when a query first starts. ``partitions`` is the number of state
    partitions and defaults to ``spark.sql.shuffle.partitions``. ``on_disk`` selects RocksDB so that
    state can exceed memory, unless the session already configures another provider.
    """
    store_conf = _ROCKSDB_STATE_CONF if on_disk else {}
    overrides = {
        key: value
        for key, value in store_conf.items()
        if spark.conf.get(key, None) is None
    }
    if partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = partitions
    with session_options(spark, overrides):
        yield
