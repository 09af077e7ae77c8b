"""Helpers for reading document text and adding result columns to document rows."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallyfold.operators.joins import join_lookup

# Join key that identifies a document in intermediate results. Duplicate rows share a key, but rows
# with different text do not, even if their ids are equal or null.
DOC_KEY = ("doc_id", "text_hash")

# Bytes of text a task processes at a time. Intermediate arrays use about 30 times as much memory.
_SLICE_BYTES = 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    The JVM and the Python worker each hold off-heap copies of a batch. Results are unaffected.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * _SLICE_BYTES)


def sanitized_text(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def doc_key_columns() -> list[Column]:
    """Return the column expressions for ``DOC_KEY``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def join_doc_results(
    docs: DataFrame, results: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add ``columns`` computed from them and ``text``.

    ``results`` must have at most one row per ``DOC_KEY``; unmatched documents get nulls. The other
    columns of ``docs`` are temporarily renamed by position to avoid name collisions.
    """
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    keyed_docs = docs.select("*", *doc_key_columns(), "text").toDF(
        *aliases, *DOC_KEY, "text"
    )
    output = {
        alias: col("text" if name == "text" else alias).alias(name)
        for alias, name in zip(aliases, docs.columns)
    }
    name_to_alias = {name.lower(): alias for alias, name in zip(aliases, docs.columns)}
    output |= {
        name_to_alias.get(name, name): column.alias(name)
        for name, column in columns.items()
    }
    return join_lookup(keyed_docs, results, DOC_KEY, "left").select(*output.values())


def with_struct_fields(docs: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add fields of ``struct`` as columns, evaluating it once without a temporary column name."""
    struct_name = names[0]
    fields = {name: col(struct_name)[name] for name in names}
    return docs.withColumn(struct_name, struct).withColumns(fields)


def slice_by_size(sizes: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to at most ``limit`` plus one row."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a bounded amount of ``text``."""
    with _release_memory_on_exit():
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["text"])):
                yield batch[row_slice]


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Column:
    """Apply ``func`` to each task's text slices as an Arrow UDF returning ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from func(
                texts[row_slice]
                for texts in batches
                for row_slice in slice_by_size(pc.binary_length(texts))
            )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in a filter.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitized_text()
    )


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share NumPy's allocator, and release unused memory to the OS on exit.

    Python workers are reused and would otherwise retain each allocator's peak memory indefinitely.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        system_pool.release_unused()
