"""WARC sink and source, with payload deduplication on write and corruption recovery on read."""

import gzip
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.llm.documents import slice_by_size
from tallyfold.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    format_record,
    scan_records,
    sha1_base32,
)
from tallyfold.operators.joins import join_lookup

SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, "
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long, problem string"
)
GAP = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\r?$")
_CHUNK_BYTES = 1024 * 1024


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_megabytes: int = 32,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to the new directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest id becomes the response record and the rest
    become revisit records with no payload. Rows with a null id are always responses, and duplicate
    rows produce duplicate records. A null URL is written as ``about:blank``, and characters not
    allowed in a header are percent-encoded.

    Each file is a standard archive with one gzip member per record, holding about
    ``archive_megabytes`` before compression. Output goes through Spark's text writer, so any file
    system works, failed tasks leave no partial output, and files are named ``part-*.txt``.
    """
    payload = coalesce(col("html").cast("string").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        payload.alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        hashed_pages.where(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(F.min(struct("page_id", "url")).alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    original = when(col("page_id") != col("original.page_id"), col("original"))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    (
        join_lookup(hashed_pages, originals, ["content"], "left")
        .select("page_id", "url", "payload", original.alias("original"))
        .mapInArrow(partial(_serialize_batches, date), "value binary")
        .select(col("value").cast("string"))
        .write.option("maxRecordsPerFile", archive_megabytes)
        .text(path, compression="none", lineSep="\0")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path``, returning one ``SCHEMA`` row per valid record or gap.

    Archives may be plain or gzip. Corrupt data never fails the job: bytes up to the next valid
    record are quarantined in a ``gap`` row, with the error in ``problem`` and the raw bytes in
    ``payload``. Revisit records have a null payload but report the original's size and digest.
    Empty files produce no rows.

    Files are read in parallel but are not split, so a task needs several times the size of the
    largest file in memory.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))
    return files.select("path", "content").mapInArrow(
        partial(_read_files, schema), SCHEMA
    )


def _serialize_batches(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of gzip members minus the trailing NUL, which the line separator restores."""
    for batch in batches:
        sizes = pc.add(pc.binary_length(batch["payload"]), len(_HTTP_HEADER))
        for rows in slice_by_size(sizes, _CHUNK_BYTES):
            records = (
                _format_page_record(date, **page) for page in batch[rows].to_pylist()
            )
            chunk = b"".join(gzip.compress(record, 6, mtime=0) for record in records)
            # The last byte is the high byte of gzip's ISIZE. If nonzero, append an empty member.
            if chunk[-1]:
                chunk += gzip.compress(b"", mtime=0)
            yield pa.record_batch({"value": [chunk[:-1]]})


def _format_page_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = sha1_base32(payload)

    def make_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(**original),
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = _HTTP_HEADER % len(payload) + BLANK_LINE + (b"" if original else payload)
    return format_record(fields, block)


def _read_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            archive = content.as_py()
            for entry in scan_records(archive):
                row = (
                    _gap_row(entry, archive)
                    if isinstance(entry, Gap)
                    else _record_row(entry)
                )
                rows.append(
                    {"archive": path, "offset": entry.offset, "length": entry.length}
                    | row
                )
                buffered_bytes += entry.length + len(row["payload"] or b"")
                if buffered_bytes > 4 * _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _gap_row(gap: Gap, archive: bytes) -> dict:
    raw = archive[gap.offset : gap.offset + gap.length]
    return {"record_type": GAP, "payload": raw, "problem": gap.reason}


def _record_row(record: Record) -> dict:
    fields = record.fields
    header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(header)
        payload = None
        size = int(length_match[1]) if length_match else None
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
    }


def _parse_page_id(text: str) -> int | None:
    is_long = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_long else None
