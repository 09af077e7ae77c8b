"""Tests for group aggregates against an equivalent window aggregation."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from tallyfold.llm.grouping import with_group_aggregates


@pytest.mark.parametrize("n_rows", [0, 30, 9000])
def test_aggregates_are_exact_and_hot_key_does_not_skew_partitions(
    spark, beyond_limits, n_rows
):
    key = when(col("id") % 3 > 0, floor(col("id") / 2)).otherwise(-1)
    df = spark.range(0, n_rows, 1, 8).withColumn("key", key)
    actual = with_group_aggregates(df, "key", total=F.sum("id")).select(
        "*", spark_partition_id()
    )
    expected = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    actual = actual.collect()
    assert sorted((row.id, row.key, row.total) for row in actual) == sorted(
        expected.collect()
    )
    assert max(Counter(row[-1] for row in actual).values(), default=0) < 1000
