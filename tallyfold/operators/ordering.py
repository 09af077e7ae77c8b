"""Global row numbers, running aggregates and ranks that avoid moving all rows to one partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from tallyfold.checkpoints import checkpoint_with_metrics
from tallyfold.operators.joins import join_null_safe

SortOrder = Sequence[Column | str]


def with_running_sums(df: DataFrame, order: SortOrder, **values: Column) -> DataFrame:
    """Add running sums that include the current row. ``order`` must be unique per row."""
    return _with_running_aggregate(
        df, order, values, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def with_running_max(df: DataFrame, order: SortOrder, **values: Column) -> DataFrame:
    """Add each value's running maximum, ignoring nulls. ``order`` must be unique per row."""
    return _with_running_aggregate(df, order, values, F.max, greatest)


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str = "sort_position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order`` must be unique per row."""
    return with_running_sums(df, order, **{output_col: lit(1)})


def _with_running_aggregate(
    df: DataFrame,
    order: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per range partition, then apply preceding partitions' offsets."""
    # Range bounds are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_slice", spark_partition_id()
    )
    checkpointed, max_partition_id = checkpoint_with_metrics(
        partitioned, F.max("_slice")
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = {
        name: aggregate(value).over(running_window) for name, value in values.items()
    }
    if not max_partition_id:
        return checkpointed.withColumns(local_aggs).drop("_slice")

    # There is one offset row per shuffle partition, so this window and the broadcast stay small.
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        checkpointed.groupBy("_slice")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumns(
            {name: aggregate(col(name)).over(preceding_window) for name in values}
        )
    )
    global_aggs = {
        name: combine(col(name), value) for name, value in local_aggs.items()
    }
    return (
        checkpointed.join(broadcast(offsets), "_slice")
        .withColumns(global_aggs)
        .drop("_slice")
    )


def filter_top_ranked(
    df: DataFrame,
    value_col: str,
    k: int,
    rank_col: str,
    *,
    by: Sequence[str] = (),
    lowest_first: bool = False,
) -> DataFrame:
    """Return rows whose non-null ``value_col`` ranks in the top ``k`` of their ``by`` group.

    Ties share a rank. Only the first ``k`` values per group are ranked and then joined back to
    the rows, so tied rows stay distributed however many there are. ``df`` is read twice, so
    ``value_col`` must be exact, not a floating-point sum.
    """
    non_null = df.filter(col(value_col).isNotNull())
    order = asc(value_col) if lowest_first else desc(value_col)
    # Sort by every column so both branches have an identical shuffle, which Spark can reuse.
    candidates = non_null if by else non_null.orderBy(order, *non_null.columns).limit(k)
    ranks = (
        candidates.select(*by, value_col)
        .withColumn(rank_col, row_number().over(Window.partitionBy(*by).orderBy(order)))
        .filter(col(rank_col) <= k)
        .groupBy(*by, value_col)
        .agg(F.min(rank_col).cast("bigint").alias(rank_col))
    )
    return join_null_safe(non_null, ranks if by else broadcast(ranks), [*by, value_col])
