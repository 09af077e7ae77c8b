"""Tests for WARC files: round trips, interoperability and recovery from simulated corruption."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyfold.llm import queries
from tallyfold.llm.inputs import read_corpus_table
from tallyfold.llm.warc import read_warc, write_warc
from tallyfold.llm.warc_records import Gap, Record, format_record, scan_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
BLOCKS = [generate_text(40, seed).encode() for seed in range(5)]
COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"


def reference_records(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        first_id = page_id
        if page_id is not None and len(payload) >= min_revisit_bytes:
            first_id = min(
                i for i, other in payloads if other == payload and i is not None
            )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


@pytest.mark.parametrize("min_revisit_bytes", [0, 2])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, min_revisit_bytes):
    nested_record = format_record(FIELDS, b"a record inside a page").decode()
    pages = [
        (i, f"http://a.example/{i}", html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, nested_record] * 2)
    ]
    pages += [(-5, None, "x"), (None, "é \r\nPage-ID: 1", "x"), pages[7]]
    pages.append((99, "", "y" * 17_000_000))
    pages_df = table(spark, pages, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "content": lit(2)}
    )
    write_warc(pages_df, f"{tmp_path}/out", min_revisit_bytes)
    rows = read_warc(spark, f"{tmp_path}/out").collect()
    expected = Counter(reference_records(pages, min_revisit_bytes))
    assert Counter(tuple(row[name] for name in COLUMNS) for row in rows) == expected
    stored_payloads = {row.payload for row in rows if row.record_type == "response"}
    assert stored_payloads == {(html or "").encode() for *_, html in pages}
    assert {"about:blank", "%C3%A9%20%0D%0APage-ID:%201"} <= {row.url for row in rows}

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    )
    headers = [record.fields for record in scan_records(decompressed)]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert len(headers) == len(pages)
    assert {
        header["warc-refers-to"] for header in headers if "warc-refers-to" in header
    } <= response_ids


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_scan_isolates_corrupt_record_and_covers_every_byte(pack):
    rng = random.Random(1)
    for _ in range(300):
        parts = [pack(format_record(FIELDS, block)) for block in BLOCKS]
        corrupt_index = rng.randrange(5)
        pos = rng.randrange(1, len(parts[corrupt_index]))
        suffix = rng.choice(
            [b"", parts[corrupt_index][pos + 1 :], parts[corrupt_index][pos:]]
        )
        parts[corrupt_index] = (
            parts[corrupt_index][:pos] + rng.randbytes(rng.choice([0, 1, 50])) + suffix
        )
        scanned = list(scan_records(b"".join(parts)))
        blocks = [item.block for item in scanned if isinstance(item, Record)]
        assert blocks in (BLOCKS, BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :])
        end_offsets = [item.offset + item.length for item in scanned]
        assert [0, *end_offsets] == [
            *(item.offset for item in scanned),
            sum(map(len, parts)),
        ]


@pytest.mark.parametrize(
    "old, new, reason",
    [
        (b"Content-Length: ", b"Content-Length: 9", "block does not end at its length"),
        (b"Content-Length: ", b"Content-Length: -", "length is no number"),
        (b"WARC-Date", b"WARC-Data", "a required field is missing"),
        (b"WARC/1.1", b"WARC/7.1", "no valid header"),
        (BLOCKS[0], BLOCKS[0].upper(), "block digest differs"),
    ],
)
def test_gap_reports_validation_failure_reason(old, new, reason):
    corrupted = format_record(FIELDS, BLOCKS[0]).replace(old, new)
    gap, record = scan_records(corrupted + format_record(FIELDS, BLOCKS[1]))
    assert (gap, record.block) == (Gap(0, len(corrupted), reason), BLOCKS[1])


def test_gaps_are_quarantined_with_raw_bytes(spark, tmp_path):
    member = gzip.compress(format_record(FIELDS, BLOCKS[0]))
    (tmp_path / "a.warc.gz").write_bytes(b"junk" + member + member[:30])
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path)).select(
        "offset", "record_type", "payload", "problem"
    )
    assert records_df.collect() == [
        (0, "gap", b"junk", "no valid header"),
        (4, "resource", BLOCKS[0], None),
        (4 + len(member), "gap", member[:30], "gzip member is cut off"),
    ]


def test_empty_input_writes_no_records_and_existing_path_raises(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_warc(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")


def test_query_returns_every_page(spark, small_data):
    pages = read_corpus_table(spark, small_data, "pages").collect()
    actual = queries.warc_round_trip(spark, small_data).collect()
    assert sorted(actual) == list(reference_records(pages))
