"""Test that jobs write their output tables, resume after an interruption, and are idempotent."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tallyfold.jobs.invoice_merge import merge_workbooks
from tallyfold.jobs.price_upsert import get_price_table, read_prices, upsert_prices
from tallyfold.jobs.sales_analysis import SalesSettings
from tallyfold.jobs.stages import Stages
from tallyfold.operators.invoices import INVOICE_KEY
from tallyfold.plans import (
    baskets,
    countries,
    customers,
    invoices,
    invoices_sql,
    lines,
    prices,
    prices_sql,
    products,
)
from tallyfold.sources.stored_table import Partitioning, StoredTable
from tallyfold.sources.tables import read_table, table_path
from tallyfold.sources.workbooks import HEADER
from tests.awkward import make_workbook_rows, xlsx
from tests.events import logged_tasks, rows_scanned
from tests.support import (
    MONDAY,
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    line,
    run_duckdb_query,
    collect_sorted_tuples,
)


def list_committed_writes(store_dir):
    return {marker.parent for marker in store_dir.glob("*/*/_SUCCESS")}


def interrupt_last_write(table_dir):
    """Simulate an interrupted write by deleting the table's latest _SUCCESS marker."""
    max(table_dir.glob("*/_SUCCESS")).unlink()


def test_sales_analysis_writes_all_tables_and_resumes(spark, awkward_data, tmp_path):
    def run_analysis():
        settings = {
            "ties": "first",
            "min_support": 0.2,
            "n_recommendations": 2,
            "with_map": True,
        }
        ledger_df = lines.sales_analysis_run(
            spark, awkward_data, str(tmp_path), **settings
        )
        return {stage: totals for stage, *totals in collect_sorted_tuples(ledger_df)}

    stage_totals = run_analysis()
    initial_writes = list_committed_writes(tmp_path)
    assert stage_totals["lines"][1] == stage_totals["invoices"][1]
    output_tables = {write_dir.parent.name for write_dir in initial_writes}
    assert {
        "lines",
        "invoices",
        "products",
        "line_profile",
        "invoice_key_check",
    } <= output_tables
    assert {
        "largest_cancellations",
        "revenue_map",
        "top_customers",
        "revenue_pareto",
    } <= output_tables
    assert {
        "frequent_itemsets",
        "association_rules",
        "rule_nodes",
        "rule_edges",
    } <= output_tables
    assert not any(spark.table(name).isEmpty() for name in output_tables)
    assert collect_sorted_tuples(
        spark.sql("SELECT DISTINCT rec_rank FROM recommendations")
    ) == [(1,), (2,)]
    assert spark.sql(
        "SELECT 1 FROM products GROUP BY stock_code HAVING count(*) > 1"
    ).isEmpty()

    interrupted_tables = {"invoices", "rule_edges", "sales_ledger"}
    for name in interrupted_tables:
        interrupt_last_write(tmp_path / name)
    assert run_analysis() == stage_totals
    assert {
        write_dir.parent.name
        for write_dir in list_committed_writes(tmp_path) - initial_writes
    } == interrupted_tables


def test_stage_is_rebuilt_when_settings_change(spark, tmp_path):
    def build_stage(seed, num_rows):
        stages = Stages(spark, str(tmp_path), SalesSettings(seed=seed))
        return stages.build_once("numbers", lambda: spark.range(num_rows)).count()

    assert [build_stage(1, 10), build_stage(1, 20), build_stage(2, 30)] == [10, 10, 30]


@pytest.mark.parametrize(
    "store, table",
    [
        (lines.clean_line_store, "lines"),
        (invoices.invoice_store, "invoices"),
        (lines.workbook_ingest, "workbook_lines"),
    ],
)
def test_store_is_reused_unless_write_was_interrupted(
    spark, awkward_data, tmp_path, store, table
):
    initial_rows = collect_sorted_tuples(store(spark, awkward_data, str(tmp_path)))
    writes = list_committed_writes(tmp_path)
    assert (
        collect_sorted_tuples(store(spark, awkward_data, str(tmp_path))) == initial_rows
    )
    assert list_committed_writes(tmp_path) == writes
    interrupt_last_write(tmp_path / table)
    assert (
        collect_sorted_tuples(store(spark, awkward_data, str(tmp_path))) == initial_rows
    )
    assert len(list_committed_writes(tmp_path) - writes) == 1
    assert collect_sorted_tuples(spark.table(table)) == initial_rows


def test_direct_read_of_overwritten_store_returns_only_current_rows(
    spark, awkward_data, small_data, tmp_path
):
    for data_dir in (small_data, small_data, awkward_data):
        current_rows = collect_sorted_tuples(
            products.product_store(spark, data_dir, str(tmp_path))
        )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/products").drop("stored_as")
        )
        == current_rows
    )
    assert collect_sorted_tuples(spark.table("products")) == current_rows
    assert len(list((tmp_path / "products").iterdir())) == 1


def test_store_is_rebuilt_when_input_changes(spark, awkward_data, small_data, tmp_path):
    for data_dir in (awkward_data, small_data):
        stored_df = lines.clean_line_store(spark, data_dir, str(tmp_path))
        assert stored_df.count() == read_table(spark, data_dir, "invoice_lines").count()


@pytest.mark.parametrize(
    "store, report",
    [
        (invoices.invoice_store, countries.revenue_by_country),
        (invoices.invoice_store, customers.top_customers),
        (invoices.invoice_store, invoices.split_invoices),
        (invoices.invoice_store, invoices.cancellation_matches),
        (invoices.invoice_store, invoices.invoices_by_amount),
        (products.product_store, products.product_catalog),
        (lines.clean_line_store, products.product_sales),
    ],
)
def test_reports_run_from_store_without_raw_lines(
    spark, awkward_data, tmp_path, store, report
):
    store(spark, awkward_data, str(tmp_path))
    assert_same_rows(report(spark, str(tmp_path)), report(spark, awkward_data))


def test_price_upsert_prunes_month_partitions_and_skips_write_on_rerun(
    spark, data, tmp_path
):
    existing_df = read_table(spark, data, "daily_prices")
    body = "Date,Open,High,Low,Close,Adj Close,Volume\n2020-03-02,1,1,1,1,1,5"
    download_df = make_input_df(spark, "quote_downloads", [(1, "NEW", MONDAY, body)])
    upsert_prices(existing_df, download_df, str(tmp_path))
    writes = list_committed_writes(tmp_path)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        upsert_prices(existing_df, download_df, str(tmp_path))
    assert 0 < rows_scanned(tasks) < existing_df.count() / 10
    assert list_committed_writes(tmp_path) == writes
    march_df = get_price_table(spark, str(tmp_path)).read(
        partitions_of=spark.sql("SELECT 202003 month")
    )
    assert (
        "PartitionFilters: []"
        not in march_df._jdf.queryExecution().executedPlan().toString()
    )


def test_incremental_merge_skips_raw_lines_and_reads_only_affected_buckets(
    spark, tmp_path
):
    existing_df = make_input_df(
        spark, "invoice_lines", [line(str(number)) for number in range(0, 200_000, 100)]
    )
    merge_workbooks(existing_df, make_input_df(spark, "workbooks", []), str(tmp_path))
    new_workbooks = make_workbook_rows(
        xlsx([HEADER, [150_000, "A", "X", 2, 45292, 5, 7, "France"]])
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        merged_df = merge_workbooks(
            existing_df.limit(0),
            make_input_df(spark, "workbooks", new_workbooks),
            str(tmp_path),
        )
    assert 0 < rows_scanned(tasks) < 300
    changed_df = merged_df.filter("outcome != 'kept'").select(
        "invoice_no", "line_items", "invoice_amount"
    )
    assert collect_sorted_tuples(changed_df) == [("150000", 2, 11)]


def test_merge_pre_aggregates_lines_before_shuffle(spark, tmp_path):
    stock_codes = explode(sequence(lit(1), lit(500)).cast("array<string>"))
    existing_df = make_input_df(
        spark, "invoice_lines", [line("1"), line("2")]
    ).withColumn("stock_code", stock_codes)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        merged_df = merge_workbooks(
            existing_df, make_input_df(spark, "workbooks", []), str(tmp_path)
        )
    assert sum(task.rows_shuffled for task in tasks) < 50
    assert collect_sorted_tuples(merged_df.select("invoice_no", "line_items")) == [
        ("1", 500),
        ("2", 500),
    ]


def test_merge_supports_store_with_one_row_per_stock_code(spark, tmp_path):
    existing_df = make_input_df(spark, "invoice_lines", [line("1")]).withColumn(
        "stock_code", lit("B")
    )
    merge_workbooks(existing_df, make_input_df(spark, "workbooks", []), str(tmp_path))
    code_sets_df = StoredTable(spark, f"{tmp_path}/invoice_codes").read()
    exploded_df = code_sets_df.withColumn("stock_code", explode("stock_codes")).drop(
        "stock_codes"
    )
    partitioning = Partitioning("bucket", exploded_df.schema)
    StoredTable(spark, f"{tmp_path}/invoice_codes", partitioning=partitioning).replace(
        exploded_df, "0"
    )
    new_workbooks = make_workbook_rows(
        xlsx([HEADER, [1, "A", "X", 2, 45292, 5, 7, "France"]])
    )
    merged_df = merge_workbooks(
        existing_df.limit(0),
        make_input_df(spark, "workbooks", new_workbooks),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        merged_df.select("line_items", "invoice_amount", "outcome")
    ) == [(2, 11, "updated")]


def test_input_schema_mismatch_raises_error(spark, tmp_path):
    invalid_df = make_input_df(spark, "invoice_lines", [line()]).drop("country")
    invalid_df = invalid_df.withColumn("quantity", invalid_df.quantity.cast("double"))
    invalid_df.write.parquet(table_path(str(tmp_path), "invoice_lines"))
    with pytest.raises(
        ValueError, match="quantity should be bigint but is double; country"
    ):
        lines.clean_line_store(spark, str(tmp_path))


def test_revenue_map_includes_country_outlines(spark, awkward_data):
    countries.country_revenue_map(spark, awkward_data)
    outline_sizes = collect_sorted_tuples(
        spark.sql("SELECT country, size(outline) FROM revenue_map")
    )
    assert outline_sizes == [("Fiji", 3), ("France", 3), ("Ireland", 3), ("Peru", 3)]


def test_rule_network_nodes_match_edge_endpoints(spark, awkward_data):
    edges = collect_sorted_tuples(baskets.basket_rule_network(spark, awkward_data))
    endpoints = {
        (edge[side], "1", edge[side + 3], 20) for edge in edges for side in (0, 1)
    }
    assert collect_sorted_tuples(spark.table("rule_nodes")) == sorted(endpoints)


def test_rejected_quotes_are_reported_with_download_id(spark, awkward_data):
    prices.quote_ingest(spark, awkward_data)
    assert_same_rows(
        spark.table("quote_rejects"), prices.quote_rejects(spark, awkward_data)
    )
    assert collect_sorted_tuples(
        spark.sql("SELECT download_id, line_no, problem FROM quote_rejects")
    ) == [
        (1, 4, "bad_date"),
        (1, 5, "bad_format"),
        (1, 6, "no_values"),
        (1, 7, "bad_format"),
        (1, 8, "volume_out_of_range"),
        (1, 11, "field_count"),
        *((1, line_no, "bad_format") for line_no in (12, 13, 14, 15)),
        *((download_id, 1, "no_header") for download_id in (6, 7, 8, 9)),
    ]


def test_price_upsert_is_order_independent_idempotent_and_resumable(
    spark, awkward_data, tmp_path
):
    existing_df = read_table(spark, awkward_data, "daily_prices")
    downloads_df = read_table(spark, awkward_data, "quote_downloads")
    initial_rows = collect_sorted_tuples(
        upsert_prices(
            existing_df, downloads_df.filter("download_id = 3"), str(tmp_path)
        )
    )
    upsert_prices(existing_df, downloads_df, str(tmp_path))
    interrupt_last_write(tmp_path / "prices")
    assert_same_rows(read_prices(spark, str(tmp_path)), initial_rows)
    for batch_df in (downloads_df.filter("download_id != 3"), downloads_df):
        upserted_df = upsert_prices(existing_df, batch_df, str(tmp_path))
        assert_matches_sql(upserted_df, awkward_data, prices_sql.UPSERTED_BARS)


def test_workbooks_merge_exactly_once_across_batches_and_interruptions(spark, tmp_path):
    def make_workbook(*items):
        return xlsx(
            [
                HEADER,
                *(
                    [invoice_no, code, "X", 2, 45292, 5, None, "EIRE"]
                    for invoice_no, code in items
                ),
            ]
        )

    def merge(*contents, first_id):
        workbooks_df = make_input_df(
            spark, "workbooks", make_workbook_rows(*contents, first_id=first_id)
        )
        merged_df = merge_workbooks(
            make_input_df(spark, "invoice_lines", existing_lines),
            workbooks_df,
            str(tmp_path),
        )
        return collect_sorted_tuples(
            merged_df.select("invoice_no", "line_items", "invoice_amount", "outcome")
        )

    existing_lines = [
        line(invoice_no, "A", customer_id=None, country="Ireland")
        for invoice_no in (None, "1", "2")
    ]
    first = make_workbook((1, "A"), (1, "B"), (3, "A"), (3, "A"))
    second = make_workbook((3, "A"), (None, "C"))
    first_merge_rows = [
        (None, 1, 1, "kept"),
        ("1", 2, 21, "updated"),
        ("2", 1, 1, "kept"),
    ]
    assert merge(first, first, b"", first_id=1) == [
        *first_merge_rows,
        ("3", 1, 20, "inserted"),
    ]

    final_rows = merge(first, second, first_id=4)
    assert final_rows == [
        (None, 2, 11, "updated"),
        *first_merge_rows[1:],
        ("3", 1, 30, "inserted"),
    ]
    interrupt_last_write(tmp_path / "invoices")
    assert StoredTable(spark, f"{tmp_path}/invoices", INVOICE_KEY).read().count() == 4
    assert merge(first_id=6) == final_rows
    writes = list_committed_writes(tmp_path)
    assert merge(second, b"", first, first_id=6) == final_rows
    assert list_committed_writes(tmp_path) == writes


def test_incremental_merge_matches_full_recompute(spark, data, tmp_path):
    deduplicated_ids = run_duckdb_query(
        data, "SELECT min(workbook_id) FROM workbooks GROUP BY content"
    )
    existing_df = read_table(spark, data, "invoice_lines")
    ingested_df = lines.workbook_ingest(spark, data)
    new_df = ingested_df.filter(
        ingested_df.workbook_id.isin(deduplicated_ids[0].to_pylist())
    )
    existing_df.union(new_df.select(existing_df.columns)).write.parquet(
        table_path(str(tmp_path), "invoice_lines")
    )
    expected = run_duckdb_query(str(tmp_path), invoices_sql.INVOICES)
    merged_df = invoices.invoice_store_merge(spark, data).drop("outcome")
    assert_same_rows(merged_df, expected.select(merged_df.columns))
