"""Test that aggregations too large for one task use more tasks instead of spilling."""

import random

import pytest

from tallyfold.jobs.invoice_merge import merge_workbooks
from tallyfold.operators.cleaning import clean_lines
from tallyfold.plans import inputs, invoices_sql, lines, lines_sql, streams
from tallyfold.sources.tables import read_table
from tallyfold.sources.workbooks import HEADER
from tallyfold.streaming.files import stream_table
from tallyfold.streaming.sales import stream_invoices
from tallyfold.tuning import (
    estimate_input_bytes,
    get_shuffle_partitions,
    use_small_tasks,
)
from tests import awkward
from tests.events import logged_tasks
from tests.support import (
    add_input_file,
    assert_matches_sql,
    make_input_df,
    line,
    collect_sorted_tuples,
)

GB = 1024**3
ROOM = 2500


def generate_invoice_lines():
    """Generate 30,000 lines across 3,000 invoices."""
    rng = random.Random(1)
    return [
        line(
            str(n // 10 * 100), str(rng.randrange(1000)), quantity=rng.randrange(10**6)
        )
        for n in range(30_000)
    ]


def bytes_spilled(tasks):
    return sum(task.bytes_spilled for task in tasks)


def get_max_collect_set_input_rows(tasks):
    """Return the largest input row count of a ``collect_set`` task, which must sort every row."""
    return max(task.rows_collected for task in tasks)


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory):
    """Large dataset with nulls, duplicates, an empty file and a hot invoice key (20% of rows)."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    rows = generate_invoice_lines() + awkward.invoice_lines() * 2
    hot_key_rows = [line(None, str(code), customer_id=None) for code in range(250)]
    for start in range(0, len(rows), 1000):
        add_input_file(
            data_dir, "invoice_lines", rows[start : start + 1000] + hot_key_rows
        )
    add_input_file(data_dir, "invoice_lines", [])
    return data_dir


@pytest.fixture
def little_room(spark, configure):
    """Default the session to one task per stage and force sorts to spill above ``ROOM`` rows."""
    configure(
        {
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.shuffle.partitions": 1,
            "spark.tallyfold.bytesPerTask": 8192,
        }
    )
    conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", str(ROOM))
    yield
    conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")


def test_shuffle_partitions_scale_with_input_and_are_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    with use_small_tasks(spark, GB):
        partitions = get_shuffle_partitions(spark)
    with pytest.raises(InterruptedError), use_small_tasks(spark, 10 * GB):
        assert get_shuffle_partitions(spark) == 10 * partitions
        raise InterruptedError("stopped for the test")
    assert spark.conf.getAll == original_conf


def test_config_is_unchanged_for_small_inputs_or_finer_partitioning(spark, configure):
    fine_grained_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.shuffle.partitions": 5000,
    }
    for input_bytes, options in ((0, {}), (1000, {}), (GB, fine_grained_conf)):
        configure(options)
        original_conf = spark.conf.getAll
        with use_small_tasks(spark, input_bytes):
            assert spark.conf.getAll == original_conf


def test_input_size_estimate_ignores_tables_of_unknown_size(spark, crowded_data):
    lines_df = inputs.lines(spark, crowded_data)
    unknown_size_df = spark.sparkContext.parallelize([("1",)]).toDF("invoice_no string")
    assert (
        estimate_input_bytes(lines_df.join(unknown_size_df, "invoice_no"))
        == estimate_input_bytes(lines_df)
        > 0
    )


def test_sales_analysis_does_not_spill(spark, crowded_data, little_room, tmp_path):
    with logged_tasks(spark, tmp_path / "log") as tasks:
        ledger_df = lines.sales_analysis_run(
            spark, crowded_data, str(tmp_path), min_support=0.05
        )
    assert 0 < get_max_collect_set_input_rows(tasks) <= ROOM
    assert_matches_sql(ledger_df, crowded_data, lines_sql.SALES_LEDGER)
    assert_matches_sql(spark.table("invoices"), crowded_data, invoices_sql.INVOICES)
    assert bytes_spilled(tasks) == 0


def test_initial_invoice_load_does_not_spill(
    spark, crowded_data, little_room, tmp_path
):
    existing_df = read_table(spark, crowded_data, "invoice_lines")
    with logged_tasks(spark, tmp_path / "log") as tasks:
        merged_df = merge_workbooks(
            existing_df, make_input_df(spark, "workbooks", []), str(tmp_path)
        )
    assert 0 < get_max_collect_set_input_rows(tasks) <= ROOM
    assert_matches_sql(merged_df.drop("outcome"), crowded_data, invoices_sql.INVOICES)
    assert bytes_spilled(tasks) == 0


def test_merging_large_upload_does_not_spill(spark, little_room, tmp_path):
    rows = (
        [n % 200 or None, str(n % 1000), "X", 2, 45292, 5, 7, "France"]
        for n in range(10_000)
    )
    upload_df = make_input_df(
        spark, "workbooks", awkward.make_workbook_rows(awkward.xlsx([HEADER, *rows]))
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        merged_df = merge_workbooks(
            make_input_df(spark, "invoice_lines", [line()]), upload_df, str(tmp_path)
        )
    assert 0 < get_max_collect_set_input_rows(tasks) <= ROOM
    actual = collect_sorted_tuples(
        merged_df.select("invoice_no", "line_items", "item_quantity", "outcome")
    )
    assert actual[:2] == [(None, 5, 100, "inserted"), ("1", 6, 101, "updated")]
    assert [row[1:] for row in actual[2:]] == [(5, 100, "inserted")] * 198
    assert bytes_spilled(tasks) == 0


def test_stream_processes_backlog_without_spilling(
    spark, crowded_data, little_room, tmp_path
):
    with logged_tasks(spark, tmp_path / "log") as tasks:
        invoices_df = streams.stream_invoice_upsert(spark, crowded_data, str(tmp_path))
    assert 0 < get_max_collect_set_input_rows(tasks) <= ROOM
    assert_matches_sql(invoices_df, crowded_data, invoices_sql.INVOICES)
    assert bytes_spilled(tasks) == 0


def test_stream_keeps_state_partition_count_as_input_grows(spark, configure, tmp_path):
    configure({"spark.tallyfold.bytesPerTask": 2048})
    input_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    for partitions in (2, None):
        add_input_file(
            input_dir,
            "invoice_lines",
            generate_invoice_lines() + awkward.invoice_lines(),
        )
        invoices_df = streams.stream_invoice_upsert(
            spark, input_dir, str(output_dir), partitions
        )
    assert_matches_sql(invoices_df, input_dir, invoices_sql.INVOICES)
    changelogs = output_dir.glob("*.checkpoint/state/0/*/*.changelog")
    assert {path.parent.name for path in changelogs} == {"0", "1"}


def test_invoice_state_partition_uses_bounded_memory(spark, tmp_path):
    add_input_file(
        tmp_path,
        "invoice_lines",
        [line(str(invoice_no)) for invoice_no in range(250_000)],
    )
    stream_df = clean_lines(stream_table(spark, str(tmp_path), "invoice_lines"))
    query = stream_invoices(stream_df, str(tmp_path / "out"), state_partitions=1)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].memoryUsedBytes < 32 * 1024**2
