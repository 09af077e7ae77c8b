"""Test that streams match the batch results regardless of micro-batch boundaries and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.operators.cleaning import clean_lines
from tallyfold.plans import (
    countries_sql,
    invoices_sql,
    lines,
    prices_sql,
    products_sql,
    streams,
)
from tallyfold.sources.stored_table import StoredTable
from tallyfold.sources.tables import read_table
from tallyfold.sources.workbooks import HEADER
from tallyfold.streaming import sales
from tallyfold.streaming.files import stream_table
from tallyfold.streaming.uploads import report_table
from tests import awkward
from tests.events import logged_tasks, rows_scanned
from tests.support import (
    add_input_file,
    assert_matches_sql,
    assert_same_rows,
    make_bars,
    line,
    collect_sorted_tuples,
)


def run_and_stop_before_commit(query, *query_args):
    """Run the stream and fail it after its first write, before the micro-batch commits."""
    original_write = StoredTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            query(*query_args)


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (streams.stream_invoice_upsert, "invoice_lines", invoices_sql.INVOICES),
        (
            streams.stream_country_revenue,
            "invoice_lines",
            countries_sql.REVENUE_BY_COUNTRY_AND_GROUP,
        ),
        (streams.stream_product_names, "invoice_lines", products_sql.PRODUCTS),
        (streams.stream_latest_bands, "daily_prices", prices_sql.LATEST_BANDS),
    ],
    ids=["invoices", "revenue", "products", "bands"],
)
def test_batch_replay_is_idempotent(spark, tmp_path, query, table, sql):
    rows = getattr(awkward, table)()
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for batch_index in range(3):
        add_input_file(input_dir, table, rows[batch_index::3])
        if batch_index == 1:
            run_and_stop_before_commit(query, spark, input_dir, output_dir)
        assert_matches_sql(query(spark, input_dir, output_dir), input_dir, sql)


@pytest.mark.parametrize(
    "query", [streams.stream_invoice_upsert, streams.stream_product_names]
)
def test_stream_scans_input_once_and_checkpoints_configured_state_partitions(
    spark, small_data, tmp_path, query
):
    original_conf = spark.conf.getAll
    with logged_tasks(spark, tmp_path / "log") as tasks:
        query(spark, small_data, str(tmp_path), state_partitions=3)
    changelogs = tmp_path.glob("*.checkpoint/state/0/*/*.changelog")
    assert {path.parent.name for path in changelogs} == {"0", "1", "2"}
    assert rows_scanned(tasks) == read_table(spark, small_data, "invoice_lines").count()
    assert spark.conf.getAll == original_conf


def test_late_or_replayed_download_does_not_overwrite_newer_data(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    add_input_file(input_dir, "daily_prices", awkward.daily_prices())
    for batch_index in (2, 1, 0):
        add_input_file(
            input_dir, "quote_downloads", awkward.quote_downloads()[batch_index::3]
        )
        run_and_stop_before_commit(
            streams.stream_price_upsert, spark, input_dir, output_dir
        )
        prices_df = streams.stream_price_upsert(spark, input_dir, output_dir)
        assert_matches_sql(prices_df, input_dir, prices_sql.UPSERTED_BARS)


def test_workbook_lines_are_appended_exactly_once(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    content = awkward.xlsx([HEADER, [1, "A", "MUG", 2, 45292, 5, 7, "EIRE"]])
    for first_id in (1, 3, 5):
        add_input_file(
            input_dir,
            "workbooks",
            awkward.make_workbook_rows(content, b"cut off", first_id=first_id),
        )
        if first_id == 3:
            for _ in ("report", "lines"):
                run_and_stop_before_commit(
                    streams.stream_workbook_ingest, spark, input_dir, output_dir
                )
        loaded_df = streams.stream_workbook_ingest(spark, input_dir, output_dir)
    assert collect_sorted_tuples(loaded_df["workbook_id", "country"]) == [
        (1, "EIRE"),
        (3, "EIRE"),
        (5, "EIRE"),
    ]
    statuses = [
        row[2] for row in collect_sorted_tuples(report_table(spark, output_dir).read())
    ]
    assert statuses == ["ok", "unreadable"] * 3


def test_streaming_workbook_ingest_matches_batch_ingest(spark, data):
    streamed_df = streams.stream_workbook_ingest(spark, data)
    assert_same_rows(clean_lines(streamed_df), lines.workbook_ingest(spark, data))


def test_most_frequent_product_names_update_as_counts_change(spark, tmp_path):
    def ingest_and_collect_names(*descriptions):
        add_input_file(
            tmp_path, "invoice_lines", [line("1", None, text) for text in descriptions]
        )
        names_df = streams.stream_product_names(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_tuples(names_df.drop("stock_code"))

    assert ingest_and_collect_names("OLD", "OLD", None) == [("OLD", 2)]
    assert ingest_and_collect_names(None, None) == [(None, 3)]
    assert ingest_and_collect_names("OLD") == [(None, 3), ("OLD", 3)]


def test_late_bar_completes_rolling_window(spark, tmp_path):
    def ingest_and_collect_bands(rows):
        add_input_file(tmp_path, "daily_prices", rows)
        bands_df = streams.stream_latest_bands(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_tuples(bands_df["trade_date", "mavg"])

    bars = make_bars("A", range(1, 21))
    assert ingest_and_collect_bands(bars[:4] + bars[5:] * 2) == [
        (date(2019, 1, 20), None)
    ]
    assert ingest_and_collect_bands(bars[3:6]) == [(date(2019, 1, 20), 10.5)]


def test_running_stream_publishes_after_every_batch(spark, awkward_data, tmp_path):
    stream_df = clean_lines(
        stream_table(spark, awkward_data, "invoice_lines", files_per_batch=1)
    )
    query = sales.stream_revenue(stream_df, str(tmp_path), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        revenue_df = sales.revenue_table(spark, str(tmp_path)).read()
        assert_matches_sql(
            revenue_df, awkward_data, countries_sql.REVENUE_BY_COUNTRY_AND_GROUP
        )
        assert (tmp_path / "live_revenue" / "stored_as=000000003-full").exists()
    finally:
        query.stop()
