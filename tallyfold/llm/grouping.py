"""Attach group aggregates to every row when group sizes are heavily skewed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count

from tallyfold.checkpoints import checkpoint_with_metrics
from tallyfold.tuning import get_shuffle_partitions

# A key is hot once it has about a quarter as many rows as an average task receives.
_DRAWS_PER_TASK, _DRAWS_OF_HOT_KEY = 200, 50


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add to each row the exact ``aggregates`` over all rows sharing its non-null ``key``.

    Regular keys use a window, which shuffles their rows once. Rows with hot keys are not shuffled:
    they are aggregated map-side and the results are joined back by broadcast. There are at most
    about four hot keys per task. They are detected by sampling, which affects the execution plan
    but never the result. ``df`` is scanned several times, so pass a materialized table.
    """
    sample_size = _DRAWS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sampled_keys = df.select(key).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    frequent_keys = (
        sampled_keys.groupBy(key).count().filter(col("count") >= _DRAWS_OF_HOT_KEY)
    )
    hot_keys, n_hot_keys = checkpoint_with_metrics(
        frequent_keys.select(key), count("*")
    )
    window_cols = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    if not n_hot_keys:
        return df.withColumns(window_cols)

    hot_df, regular_df = (
        df.join(broadcast(hot_keys), key, how) for how in ("semi", "anti")
    )
    hot_aggs = hot_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return regular_df.withColumns(window_cols).unionByName(
        df.join(broadcast(hot_aggs), key)
    )
