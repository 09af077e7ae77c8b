"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    A session that has neither gets a new folder in its warehouse, which every executor can reach
    as well. That folder lasts until the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
        checkpoint_dir = sc.getCheckpointDir()
        _remove_at_exit(spark, checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage for a job with no output directory."""
    return f"{shared_folder(spark).rstrip('/')}/tallyfold-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and truncate its lineage, preserving partitions."""
    spark = df.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return ``checkpoint(df)`` followed by its ``aggregates``, computed in the same pass."""
    observed = df.observe("checkpointed", *aggregates)
    checkpointed = checkpoint(observed)
    # Avoid Observation: it blocks on an event that a full listener queue may drop.
    metrics = observed._jdf.queryExecution().observedMetrics().get("checkpointed")
    if metrics.isEmpty():
        return checkpointed, *checkpointed.agg(*aggregates).first()
    return checkpointed, *map(metrics.get().get, range(len(aggregates)))


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which is smaller and supports column pruning.

    The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    _remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost blocks are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
