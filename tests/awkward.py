"""Small synthetic input tables covering edge cases such as nulls, ties and duplicates."""

import io
import random
import zipfile
from datetime import date, datetime
from string import ascii_uppercase
from xml.sax.saxutils import escape

import numpy as np

from tallyfold.sources import quotes, workbooks
from tests.support import add_input_file, make_bars, line

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_input_tables(data_dir):
    """Write the five input tables, splitting the two large ones across multiple files."""
    for table_name, rows in (
        ("invoice_lines", invoice_lines()),
        ("daily_prices", daily_prices()),
    ):
        for part in range(3):
            add_input_file(data_dir, table_name, rows[part::3])
    add_input_file(data_dir, "quote_downloads", quote_downloads())
    add_input_file(data_dir, "world_countries", world_countries())
    sheet = [workbooks.HEADER, [1000, 10001, "MUG", 2, 45292.5, 1.5, 7, "EIRE"]]
    add_input_file(
        data_dir,
        "workbooks",
        make_workbook_rows(xlsx(sheet), b"", xlsx(sheet), xlsx([])),
    )


def invoice_lines():
    rng = random.Random(5)
    descriptions = {
        "10001": ["MUG", "MUG", "MUG", "mug", "MUG ", None],
        "10002": ["TEA"],
        "10003": ["MUG + TEA"],
        "10004": [None, None, None, "LOST"],
        "10005": [""],
        "15056BL": ["CAF\u00c9", "CAFE\u0301"],
        "15056é": ["TEA"],
        "16014": ["\U0001f600 A-B"],
        "16161": ["\uff21\nB"],
        "m": ["manual"],
        "POST": ["POSTAGE"],
        "": ["BLANK CODE"],
        None: ["NO CODE", "no code"],
    }
    customer_ids = [None, None, 1, 2, 3, 2**40, *range(10, 30)]
    countries = ["France"] * 6 + ["EIRE", "Ireland", " france", None, None, "Atlantis"]
    invoice_numbers = [str(1000 + i) for i in range(110)] + [
        None,
        None,
        "",
        " 1001",
        "\u04211002",
    ]
    invoice_numbers += [
        "581483",
        "C581483",
        "c1003",
        "A1004",
        "C1005",
        "CC1005",
        "C",
        "1005",
        "1006",
    ]
    rows = []
    for invoice_no in invoice_numbers:
        buyer = {
            "customer_id": rng.choice(customer_ids),
            "country": rng.choice(countries),
        }
        day = rng.choice([None, *range(70)])
        stock_codes = rng.sample(list(descriptions), rng.randint(1, 6)) + [
            "10001",
            "10002",
        ] * rng.randint(0, 1)
        prices = rng.choices([None, "0", "-1", "2.5", "2.5", "0.333"], k=9)
        line_items = [
            (
                code,
                rng.choice(descriptions[code]),
                rng.choice([None, -1, 0, 1, 2, 2, 6]),
                price,
            )
            for code, price in zip(stock_codes, prices)
        ]
        rows += [line(invoice_no, *item, day=day, **buyer) for item in line_items]
        if rng.random() < 0.25:
            cancellation_no = rng.choice([f"C{invoice_no}", f"C9{len(rows)}"])
            rows += [
                line(cancellation_no, c, d, q and -q, p, day=day, **buyer)
                for c, d, q, p in line_items
            ]
    rows += rng.sample(rows, 30)
    rows += [
        line("2000", "20000", description, 3, "4", customer_id=1)
        for description in ("A", "B", None)
    ]
    rows += [line("2001", "30000", "BIG", 2, "19485", country="Peru")]
    rows += [
        line("2002", "30001", "UNPRICED", None, None, customer_id=98, country="Chad")
    ]
    rows += [
        line("2003", "30002", "RETURNED", -1, "2.5", customer_id=99, country="Fiji")
    ]
    rows += [line(f"C3{i}", quantity=-4, price="25") for i in range(12)]
    rows += [line(f"4{i}", quantity=4, price="25") for i in range(12)]
    rng.shuffle(rows)
    return rows


def daily_prices():
    rng = np.random.default_rng(5)

    def make_prices(log_returns_pct):
        return np.round(100 * np.exp(np.cumsum(log_returns_pct) / 100), 4)

    rows = []
    for length in (1, 2, 9, 10, 12, 13, 28, 100, 260):
        rows += make_bars(f"N{length}", make_prices(rng.normal(size=length)))
    rows += make_bars("FLAT", [0.1] * 45)
    rows += make_bars("ZIGZAG", [10, 11] * 20)
    rows += make_bars("DOUBLING", [2**t for t in range(30)])
    rows += make_bars("LINEAR", [10 + t / 10 for t in range(60)])
    rows += make_bars("ONE_JUMP", [5] * 30 + [6] * 30)
    rows += make_bars("DRIFTING", make_prices(np.cumsum(rng.normal(size=150)) / 5))
    rows += make_bars(
        "CURVING", make_prices(np.cumsum(np.cumsum(rng.normal(0.5, size=120))) / 2000)
    )
    rows += make_bars("EARLY", make_prices(rng.normal(size=60)), date(2018, 12, 1))
    rows += make_bars("LATE", make_prices(rng.normal(size=60)), date(2020, 12, 1))
    rows += make_bars("UNUSABLE", [None, 0, -1])
    dirty_prices = list(make_prices(rng.normal(size=70)))
    for t, value in zip((0, 8, 25, 33, 50, 69), (None, 0, -3, np.nan, np.inf, None)):
        dirty_prices[t] = value
    rows += make_bars("DIRTY", dirty_prices) * 3
    random.Random(5).shuffle(rows)
    return rows


def quote_downloads():
    earlier_ts = datetime(2021, 3, 1)
    later_ts = datetime(2021, 3, 2)
    edge_case_lines = [
        "2019-01-02,1,2,3,4,5,6",
        "2019-01-02,,null,0,-1.5,,null",
        "2019-02-30,1,2,3,4,5,6",
        "2021-2-1,1,2,3,4,5,6",
        "2021-02-02,null,null,,null,null,null",
        "2021-02-03,1e3,2,3,4,5,6",
        "2021-02-04,1,2,3,4,5,9223372036854775808",
        "2021-02-05,1,2,3,4,5,9223372036854775807",
        "",
        "2021-02-06,1,2,3,4,5,1,200",
        "2021-02-07, 1,2,3,4,5,6",
        "2021-02-08,1,2,3,4,5,6.0",
        "2021-02-09,NaN,2,3,4,5,6",
        "2021-02-10,1,2,3,4,5,6\r",
    ]
    return [
        (1, "N10", earlier_ts, "\n".join([quotes.HEADER, *edge_case_lines])),
        (2, "NEW", later_ts, f"{quotes.HEADER}\r\n2021-02-01,2,2,2,2,2,2\r\n"),
        (3, "NEW", later_ts, f"{quotes.HEADER}\n2021-02-01,3,3,3,3,,3"),
        (
            4,
            "NEW",
            earlier_ts,
            f"{quotes.HEADER}\n2021-02-01,4,4,4,4,4,4\n2021-02-02,4,4,4,4,4,4\n",
        ),
        (5, "new", earlier_ts, f"{quotes.HEADER}\n2021-02-01,5,5,5,5,5,5\n"),
        (6, "NEW", later_ts, None),
        (7, "NEW", later_ts, ""),
        (8, "NEW", later_ts, "<html>Busy</html>\n2021-02-01,8,8,8,8,8,8"),
        (9, "NEW", later_ts, f"{quotes.HEADER},Extra\n2021-02-01,9,9,9,9,9,9"),
        (10, "NEW", later_ts, quotes.HEADER),
    ]


def world_countries():
    ring = [
        {"lon": 0.0, "lat": 0.0},
        {"lon": 1.0, "lat": 1.0},
        {"lon": 0.0, "lat": 0.0},
    ]
    iso_codes = {
        "France": "FRA",
        "Ireland": "IRL",
        "Peru": None,
        "Chad": "TCD",
        "Fiji": "FJI",
    }
    return [(name, code, None, ring) for name, code in iso_codes.items()]


def make_workbook_rows(*contents, first_id=1):
    """Build one row of the workbooks table for each file's contents."""
    return [
        (workbook_id, f"{workbook_id}.xlsx", datetime(2024, 1, 1), content)
        for workbook_id, content in enumerate(contents, first_id)
    ]


def xlsx(rows, shared_strings_xml=""):
    """Build a workbook with ``rows`` in its first sheet, which is stored as ``sheet2.xml``.

    ``rows`` is either a list of lists of strings, numbers and None, or the raw XML of the rows.
    """
    if not isinstance(rows, str):
        rows = "".join(
            _row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
    parts = {
        "_rels/.rels": _relationships_xml(officeDocument=["xl/workbook.xml"]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            worksheet=["worksheets/sheet1.xml", "/xl/worksheets/sheet2.xml"],
            sharedStrings=["sharedStrings.xml"],
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet r:id="worksheet1"/><sheet r:id="worksheet0"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData>'
        "</worksheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _row(row_number, values):
    cells = "".join(
        _cell_xml(f"{letter}{row_number}", v)
        for letter, v in zip(ascii_uppercase, values)
    )
    return f'<row r="{row_number}">{cells}</row>'


def _cell_xml(address, value):
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _relationships_xml(**targets):
    relationships = "".join(
        f'<Relationship Id="{rel_type}{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_type, paths in targets.items()
        for i, path in enumerate(paths)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{relationships}</Relationships>'
