"""Test the operators for large and skewed data against single-machine reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from tallyfold import checkpoints
from tallyfold.operators.cleaning import clean_lines
from tallyfold.operators.components import connected_components
from tallyfold.operators.invoices import get_cancellation_numbers, aggregate_invoices
from tallyfold.operators.itemsets import frequent_itemsets
from tallyfold.operators.joins import join_lookup, join_many_to_many
from tallyfold.operators.ordering import (
    filter_top_ranked,
    with_running_max,
    with_running_sums,
)
from tallyfold.plans import (
    baskets,
    countries,
    customers,
    forecasts,
    inputs,
    invoices,
    prices,
    products,
)
from tests.events import logged_tasks, rows_scanned
from tests.support import make_baskets_df, make_input_df, line, collect_sorted_tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def skewed(spark):
    """Return a fact table and its lookup. A third of the fact rows are duplicates of one key."""
    key = when(col("id") % 3 > 0, col("id") % 100).alias("key")
    lookup_df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (1, "c")], "key bigint, name string"
    )
    return spark.range(0, 3000, 1, 16).select(key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, configure, how):
    facts_df, lookup_df = skewed(spark)
    broadcast_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert "hashpartitioning" not in get_executed_plan(broadcast_df)
    configure({"spark.tallyfold.broadcastBytes": 10, "spark.tallyfold.rowsPerSalt": 50})
    salted_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(broadcast_df)
    expected_counts = {
        "inner": 1040,
        "left": 3020,
        "left_semi": 1020,
        "left_anti": 1980,
    }
    assert salted_df.count() == expected_counts[how]


def test_salted_join_spreads_hot_key_across_partitions(spark, beyond_limits):
    joined_df = join_lookup(*skewed(spark), ["key"]).select("key", spark_partition_id())
    rows_per_partition = Counter(
        partition for key, partition in collect_sorted_tuples(joined_df) if key is None
    )
    assert len(rows_per_partition) >= 5 and max(rows_per_partition.values()) <= 400


def test_running_aggregates_carry_across_partitions_and_nulls(spark, beyond_limits):
    rng = random.Random(1)
    values = [None] * 60 + [rng.choice([None, rng.randint(-9, 99)]) for _ in range(200)]
    rows = rng.sample(list(enumerate(values)), len(values))
    df = spark.createDataFrame(rows, "position int, value int")

    def compute_expected(agg_func):
        def step(acc, x):
            return x if acc is None else acc if x is None else agg_func((acc, x))

        return list(accumulate(values, step))

    for operator, agg_func in ((with_running_sums, sum), (with_running_max, max)):
        result_df = operator(df, ["position"], running=col("value"))
        assert [row[2] for row in collect_sorted_tuples(result_df)] == compute_expected(
            agg_func
        )


def test_filter_top_ranked_keeps_ties_and_leaves_rank_gaps(spark):
    df = spark.createDataFrame([(v,) for v in [9, 9, *[5] * 500, 4, None]], "value int")
    assert (
        collect_sorted_tuples(filter_top_ranked(df, "value", 3, "rank"))
        == [(5, 3)] * 500 + [(9, 1)] * 2
    )
    assert collect_sorted_tuples(
        filter_top_ranked(df, "value", 1, "rank", lowest_first=True)
    ) == [(4, 1)]


def test_connected_components_handles_long_chain_random_graph_and_self_loop(spark):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(100), 100)), (300, 300)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    reachable = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        reachable.update(
            dict.fromkeys(reachable[a] | reachable[b], reachable[a] | reachable[b])
        )
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(nodes)) for node, nodes in reachable.items()
    )


@pytest.mark.parametrize("limit", [3, 1_000_000])
def test_frequent_itemsets_match_brute_force_at_exact_support_threshold(
    spark, configure, limit
):
    configure(
        {"spark.tallyfold.shardSize": limit, "spark.tallyfold.broadcastBytes": limit}
    )
    rng = random.Random(1)
    transactions = [
        sorted(rng.sample("abcdefgh", rng.randint(0, 6))) for _ in range(93)
    ] + [["z"]] * 7
    counts = Counter(
        s for items in transactions for n in range(1, 7) for s in combinations(items, n)
    )
    assert 0.07 * 100 > 7
    expected = sorted(
        (list(items), n, n / 100) for items, n in counts.items() if n >= 7
    )
    assert (
        collect_sorted_tuples(
            frequent_itemsets(make_baskets_df(spark, transactions), 0.07)
        )
        == expected
    )


def test_itemset_mining_scans_twice_without_per_shard_shuffles(
    spark, data, configure, tmp_path
):
    def mine_itemsets(shard_size):
        configure({"spark.tallyfold.shardSize": shard_size})
        with logged_tasks(spark, tmp_path / str(shard_size)) as tasks:
            itemsets = collect_sorted_tuples(baskets.frequent_itemsets(spark, data))
        return itemsets, tasks

    (expected, baseline_tasks), (actual, sharded_tasks) = mine_itemsets(
        1000
    ), mine_itemsets(16)
    assert actual == expected
    assert rows_scanned(sharded_tasks) == 2 * inputs.lines(spark, data).count()
    for metric in ("rows_shuffled", "bytes_shuffled"):
        baseline, sharded = (
            [getattr(task, metric) for task in run]
            for run in (baseline_tasks, sharded_tasks)
        )
        assert max(sharded) < 1.5 * max(baseline) and sum(sharded) < 1.5 * sum(baseline)


@pytest.mark.parametrize(
    "query, scans",
    [
        (customers.top_customers, 1),
        (customers.approx_invoice_quantiles, 1),
        (invoices.largest_cancellations, 1),
        (products.product_sales, 2),
        (products.top_products_by_group, 2),
    ],
)
def test_reports_reuse_shuffle_without_checkpointing(
    spark, small_data, monkeypatch, tmp_path, query, scans
):
    monkeypatch.setattr(checkpoints, "shared_folder", None)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        assert query(spark, small_data).collect()
    assert rows_scanned(tasks) == scans * inputs.lines(spark, small_data).count()


def test_many_to_many_join_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.tallyfold.rowsPerSalt": 400})
    key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    left_df, right_df = (
        spark.range(300).select(key, col("id").alias(name)) for name in "ab"
    )
    rows = collect_sorted_tuples(
        join_many_to_many(left_df, right_df, "key").select("*", spark_partition_id())
    )
    assert [row[:3] for row in rows] == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize(
    "query", [forecasts.adf_test, forecasts.ar1_fit, prices.bollinger_bands]
)
def test_symbol_and_date_filters_are_pushed_down(spark, awkward_data, configure, query):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    result_df = query(
        spark, awkward_data, symbols=["FLAT", "?"], start="2019-01-02", end="2019-03-01"
    )
    pushed_filters = (
        "In(symbol",
        "GreaterThanOrEqual(trade_date,2019-01-02",
        "LessThan(trade_date,2019-03",
    )
    assert all(
        predicate in get_executed_plan(result_df) for predicate in pushed_filters
    )
    assert {row[0] for row in collect_sorted_tuples(result_df)} == {"FLAT"}


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    history_plan = get_executed_plan(
        prices.price_history(spark, small_data, symbols=["A", "B"])
    )
    assert (
        "GreaterThanOrEqual(trade_date,2019-01-01)" in history_plan
        and "In(symbol" in history_plan
    )
    assert "StringStartsWith(stock_code,15056)" in get_executed_plan(
        products.product_lookup(spark, small_data)
    )
    cancellations_plan = get_executed_plan(
        get_cancellation_numbers(inputs.lines(spark, small_data))
    )
    assert "StringStartsWith(invoice_no,C)" in cancellations_plan
    for query in (countries.revenue_by_country, invoices.invoice_type_summary):
        plan = get_executed_plan(query(spark, small_data))
        assert "description" not in plan and "stock_code" not in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (countries.revenue_by_country, 1),
        (products.product_lookup, 2),
        (prices.recent_price_chart, 2),
        (forecasts.price_pacf, 2),
        (forecasts.differencing_order, 2),
        (forecasts.forecast_intervals, 2),
        (forecasts.walk_forward_backtest, 2),
    ],
)
def test_plans_run_in_jvm_with_expected_shuffle_count(
    spark, small_data, query, shuffles
):
    plan = get_executed_plan(query(spark, small_data))
    assert plan.count("Exchange") == shuffles
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_aggregate_invoices_pre_aggregates_lines_before_shuffle(spark, tmp_path):
    stock_codes = explode(sequence(lit(1), lit(500)).cast("array<string>"))
    raw_df = make_input_df(spark, "invoice_lines", [line("1"), line("1"), line("2")])
    with logged_tasks(spark, tmp_path / "log") as tasks:
        invoices_df = aggregate_invoices(
            clean_lines(raw_df.withColumn("stock_code", stock_codes))
        )
        assert collect_sorted_tuples(
            invoices_df.select("invoice_no", "line_items")
        ) == [("1", 500), ("2", 500)]
    assert sum(task.rows_shuffled for task in tasks) < 50
