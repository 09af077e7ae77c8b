"""Materialize each stage of a job once, so that an interrupted job can resume."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyfold.checkpoints import new_scratch_path
from tallyfold.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

_MAX_CONCURRENT_STAGES = 4


class Stages:
    """Store a job's named tables under ``output_dir`` and register each as a temp view.

    A completed table is reused only if it was built with the same ``settings`` from a ``source``
    with the same file names. Read its current data with ``spark.read.parquet`` at
    ``output_dir/name``. Without ``output_dir``, a new directory under ``spark.checkpoint.dir`` is
    used.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        settings: Mapping | None = None,
        source: DataFrame | None = None,
    ):
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark)
        self._tag = _fingerprint(settings, source)

    def build_once(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, calling ``builder`` only if no completed table can be reused."""
        return self._register(name, self._table(name).build_once(builder, self._tag))

    def build_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run ``build_once`` concurrently for several independent tables."""
        tasks = (
            partial(self.build_once, name, builder)
            for name, builder in builders.items()
        )
        return dict(zip(builders, run_concurrently(self.spark, *tasks)))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        return self._register(name, self._table(name).replace(df, self._tag))

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_dir}/{name}", keep_previous=False)

    def _register(self, name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(name)
        logger.info("Table ready: %s/%s", self.output_dir, name)
        return df


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent tasks in a thread pool so that small Spark jobs do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STAGES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def _fingerprint(settings: Mapping | None, source: DataFrame | None) -> str:
    if settings is None and source is None:
        return ""
    input_files = [] if source is None else sorted(source.inputFiles())
    payload = json.dumps([settings, input_files], sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:12]
