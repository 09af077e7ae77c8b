"""Test spreadsheet ingestion using synthetic workbooks, both valid and corrupted."""

import random
import tracemalloc
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from tallyfold.plans import lines
from tallyfold.sources.workbooks import (
    EXCEL_EPOCH,
    HEADER,
    build_load_report,
    read_workbook_files,
    parse_invoice_lines,
    unpack_workbooks,
    read_workbook_records,
)
from tallyfold.sources.xlsx import UnreadableWorkbookError, read_first_sheet
from tests.awkward import make_workbook_rows, xlsx
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)

RAW_ROW = [536365, "85123A", "MUG", 6, 45292.5, 2.55, 17850, "EIRE"]
EXPECTED_LINE = (
    "536365",
    "85123A",
    "MUG",
    6,
    datetime(2024, 1, 1, 12),
    Decimal("2.55"),
    17850,
    "EIRE",
)


def unpack_workbook_contents(spark, *contents):
    return unpack_workbooks(
        make_input_df(spark, "workbooks", make_workbook_rows(*contents))
    )


def test_invoice_lines_round_trip_through_workbook(spark, small_data):
    def to_excel_value(value):
        return (
            (value - EXCEL_EPOCH) / timedelta(days=1)
            if isinstance(value, datetime)
            else value
        )

    def trim_to_null(value):
        return value.strip(" ") or None if isinstance(value, str) else value

    rows = collect_sorted_tuples(run_duckdb_query(small_data, "FROM invoice_lines"))
    content = xlsx(
        [HEADER, *([to_excel_value(value) for value in row] for row in rows)]
    )
    expected = [
        (1, row_number, *map(trim_to_null, row))
        for row_number, row in enumerate(rows, 2)
    ]
    assert_same_rows(
        parse_invoice_lines(unpack_workbook_contents(spark, content)), expected
    )


def test_resolves_columns_by_header_and_preserves_row_numbers(spark):
    headers = ["Note", *(f" {header} " for header in reversed(HEADER))]
    content = xlsx(
        [
            headers,
            [None, *reversed(RAW_ROW)],
            [],
            ["only a note"],
            [" "],
            ["x", *RAW_ROW[::-1]],
        ]
    )
    unpacked_df = unpack_workbook_contents(spark, content)
    assert collect_sorted_tuples(parse_invoice_lines(unpacked_df)) == [
        (1, 2, *EXPECTED_LINE),
        (1, 6, *EXPECTED_LINE),
    ]
    assert collect_sorted_tuples(build_load_report(unpacked_df)) == [
        (1, "1.xlsx", "ok", 3, 9)
    ]


def test_rejected_workbooks_are_reported_and_yield_no_lines(spark):
    valid_content = xlsx([HEADER, RAW_ROW])
    cases = [
        (b"", ("unreadable", None, None)),
        (b"export failed", ("unreadable", None, None)),
        (valid_content[: len(valid_content) // 2], ("unreadable", None, None)),
        (xlsx("<row><c>"), ("unreadable", None, None)),
        (xlsx([]), ("bad_header", 0, 0)),
        (xlsx([[], HEADER, RAW_ROW]), ("bad_header", 2, 0)),
        (xlsx([HEADER[1:], RAW_ROW]), ("bad_header", 1, 7)),
        (xlsx([[*HEADER, "Country"], RAW_ROW]), ("bad_header", 1, 9)),
        (xlsx([[header.lower() for header in HEADER], RAW_ROW]), ("bad_header", 1, 8)),
        (xlsx([HEADER]), ("ok", 0, 8)),
    ]
    unpacked_df = unpack_workbook_contents(spark, *(content for content, _ in cases))
    assert [
        row[2:] for row in collect_sorted_tuples(build_load_report(unpacked_df))
    ] == [report for _, report in cases]
    assert parse_invoice_lines(unpacked_df).isEmpty()


@pytest.mark.parametrize(
    "title, values",
    [
        ("InvoiceNo", {12.0: "12", Decimal("1.2E+3"): "1200", 1.5: "1.5", -0.0: "0"}),
        ("StockCode", {" 007 ": "007", " ": None, 1e30: "1" + "0" * 30}),
        (
            "Description",
            {"\tA\n": "\tA\n", "A_x000D_B": "A\rB", "_x005F_x000D_": "_x000D_"},
        ),
        (
            "Quantity",
            {-3.0: -3, 1.5: None, "4": None, 2**63 - 1: 2**63 - 1, 2**63: None},
        ),
        ("CustomerID", {7_000_000_001: 7_000_000_001, "guest": None, 1e300: None}),
        (
            "UnitPrice",
            {
                Decimal("1.8999999999999999"): Decimal("1.9"),
                -0.0005: Decimal("-0.001"),
                1e-300: Decimal(0),
                1e9: None,
                "1.5": None,
            },
        ),
        (
            "InvoiceDate",
            {
                Decimal("45292.333333333328"): datetime(2024, 1, 1, 8),
                45292.999999: datetime(2024, 1, 2),
                43408 + 1 / 48: datetime(2018, 11, 4, 0, 30),
                -0.5: datetime(1899, 12, 29, 12),
                3e6: None,
                1e300: None,
                "today": None,
            },
        ),
    ],
)
def test_cells_are_cast_to_column_type_or_null(spark, title, values):
    column_index = HEADER.index(title)
    content = xlsx(
        [
            HEADER,
            *(
                [*RAW_ROW[:column_index], cell, *RAW_ROW[column_index + 1 :]]
                for cell in values
            ),
        ]
    )
    actual = [
        row[2 + column_index]
        for row in collect_sorted_tuples(
            parse_invoice_lines(unpack_workbook_contents(spark, content))
        )
    ]
    assert actual == list(values.values())


def test_parses_shared_string_runs_formulas_and_cells_without_references():
    shared_strings_xml = "<si><r><rPr><b/></rPr><t>RED </t></r><r><t>MUG</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c/><c t="b"><v>1</v></c></row>'
        '<row r="5"><c r="AA5" t="str"><f>A1</f><v>text</v></c><c><f>1+1</f><v>2</v></c></row>'
        '<row><c t="e"><v>#N/A</v></c></row>'
    )
    expected = {1: {1: "RED MUG", 3: "TRUE"}, 5: {27: "text", 28: 2}, 6: {1: "#N/A"}}
    assert dict(read_first_sheet(xlsx(rows_xml, shared_strings_xml))) == expected


def test_single_byte_corruption_raises_or_leaves_cells_unchanged():
    valid_content = xlsx([HEADER, RAW_ROW])
    rng = random.Random(1)
    expected = list(read_first_sheet(valid_content))
    for offset in range(len(valid_content)):
        corrupted_content = bytearray(valid_content)
        corrupted_content[offset] ^= rng.randrange(1, 256)
        with suppress(UnreadableWorkbookError):
            assert list(read_first_sheet(bytes(corrupted_content))) == expected


def build_large_workbook(n_rows, trailing_xml=""):
    header_xml = "".join(f'<c t="str"><v>{header}</v></c>' for header in HEADER)
    row_xml = '<row><c t="s"><v>0</v></c></row>'
    return xlsx(
        f"<row>{header_xml}</row>{row_xml * n_rows}{trailing_xml}",
        f"<si><t>{'9' * 500}</t></si>",
    )


def test_large_sheet_is_fully_read_in_bounded_memory():
    content = build_large_workbook(200_000)
    n_records = 0
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    for batch in read_workbook_records(content):
        n_records += len(batch)
        peak_arrow_bytes = max(
            peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
        )
    _, peak_python_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_records == 200_001
    assert peak_python_bytes + peak_arrow_bytes < 40 * 1024 * 1024


@pytest.mark.parametrize("ending", ["<row><c>", '<row r="2"/>'])
def test_large_sheet_with_trailing_corruption_yields_no_lines(ending):
    (batch,) = read_workbook_records(build_large_workbook(30_000, ending))
    assert batch["status"].to_pylist() == ["unreadable"]


def test_reads_workbook_files_from_directory_recursively(spark, tmp_path):
    (tmp_path / "january").mkdir()
    (tmp_path / "january" / "till.xlsx").write_bytes(xlsx([HEADER, RAW_ROW]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    unpacked_df = unpack_workbooks(read_workbook_files(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        build_load_report(unpacked_df).drop("workbook_id")
    ) == [("till.xlsx", "ok", 1, 8)]
    assert collect_sorted_tuples(
        parse_invoice_lines(unpacked_df).drop("workbook_id")
    ) == [(2, *EXPECTED_LINE)]


def test_ingested_lines_are_cleaned_and_consistent_with_load_report(
    spark, data, tmp_path
):
    loaded_df = lines.workbook_ingest(spark, data, str(tmp_path))
    report_df = lines.workbook_load_report(spark, data)
    assert_same_rows(spark.table("workbook_report"), report_df)
    assert report_df.count() == len(
        run_duckdb_query(data, "SELECT workbook_id FROM workbooks")
    )
    reported_counts = dict(
        collect_sorted_tuples(
            report_df.filter("status = 'ok' AND n_rows > 0")["workbook_id", "n_rows"]
        )
    )
    loaded_counts = dict(
        collect_sorted_tuples(loaded_df.groupBy("workbook_id").count())
    )
    assert loaded_counts.keys() == reported_counts.keys() and all(
        loaded_counts[key] <= reported_counts[key] for key in reported_counts
    )
    rows = collect_dicts(loaded_df)
    assert "EIRE" not in {row["country"] for row in rows}
    assert "C" in {row["invoice_prefix"] for row in rows}
