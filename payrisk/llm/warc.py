"""Write pages as WARC 1.1 archives, and read records back by byte range.

Each record is a separate gzip member, which allows random access. Payloads are deduplicated: each
is stored once in a response record, and other pages with that payload get a revisit record.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    sha1,
    shiftright,
    struct,
)

from payrisk.llm.files import GzipMemberWriter, qualify_path, read_members
from payrisk.llm.frames import map_rows
from payrisk.scale.ranking import first_per_key
from payrisk.session import SHUFFLE_PARTITIONS_SETTING, cut_lineage

UNKNOWN_URL = "about:blank"
# The profile that WARC 1.1 defines for a revisit with an unchanged payload.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MAX_FILE_RECORDS = 100_000
_CAPTURE_SCHEMA = (
    "page_id long, url string, sha1 string, record_id string, timestamp string,"
    " filename string, offset long, length long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string,"
    " payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 6,
) -> DataFrame:
    """Archive every row of `pages` (`page_id`, `url`, `html`) and return the record locations.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with the same payload, the
    one with the lowest id (nulls last) gets the response record. The rest, including duplicate
    rows, get revisit records. A null or empty URL is recorded as `about:blank`. Spaces, control
    characters and non-ASCII characters are percent-encoded in headers. Other columns are ignored.
    The result never references orphaned files from failed tasks.
    """
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    output_path = qualify_path(pages.sparkSession, output_dir)

    def write_records(df: DataFrame) -> DataFrame:
        def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
            return _write_files(
                _build_records(rows, capture_time),
                output_path,
                file_bytes,
                compression_level,
            )

        return cut_lineage(map_rows(df, write_partition, _CAPTURE_SCHEMA))

    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit(UNKNOWN_URL)).alias("url"),
        sha1(payload).alias("sha1"),
        payload.alias("payload"),
    )
    responses = write_records(
        first_per_key(hashed_pages, ["sha1"], [asc_nulls_last("page_id"), "url"])
    )
    key_columns = ["page_id", "url", "sha1"]
    originals = responses.select(
        "sha1", struct("page_id", "url", "record_id").alias("original")
    )
    is_original = expr("page_id <=> original.page_id AND url = original.url")
    revisits = (
        hashed_pages.groupBy(key_columns)
        .count()
        .join(originals, "sha1")
        .withColumn("count", col("count") - is_original.cast("long"))
        .filter("count > 0")
    )
    return responses.unionByName(write_records(revisits))


def read_records(captures: DataFrame, input_dir: str) -> DataFrame:
    """Read the record at each `filename`, `offset` and `length`, and verify its digest.

    A revisit record has a null `payload` and references its response in `refers_to_record`.
    """
    input_path = qualify_path(captures.sparkSession, input_dir)
    # Fix the partition count, or Spark would coalesce these small rows despite their read cost.
    n_partitions = int(captures.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    locations = (
        captures.select("filename", "offset", "length")
        .repartition(n_partitions, "filename", shiftright("offset", 20))
        .sortWithinPartitions("filename", "offset")
    )

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (parse_record(record) for _, record in read_members(input_path, rows))

    return map_rows(locations, read_partition, _RECORD_SCHEMA)


def parse_record(record: bytes) -> dict:
    """Parse a response or revisit record into its fields. Raise `ValueError` if it is corrupt."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("Not the start of a WARC record")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = None
    if fields["warc-type"] == "response":
        payload = body[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
        if _base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} doesn't match its digest"
            )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def _build_records(
    pages: Iterable[dict], capture_time: datetime
) -> Iterator[tuple[dict, bytes]]:
    """Yield capture metadata and record bytes for each page's response or its `count` revisits."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    for page in pages:
        page_key = {name: page[name] for name in ("page_id", "url", "sha1")}
        for copy_idx in range(page.get("count", 1)):
            record_uuid = uuid.uuid5(
                uuid.NAMESPACE_URL, repr((page_key, date, "original" in page, copy_idx))
            )
            capture = {
                **page_key,
                "record_id": f"<{record_uuid.urn}>",
                "timestamp": timestamp,
            }
            yield capture, _format_record(page, capture["record_id"], date)


def _format_record(page: Mapping, record_id: str, date: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block += page.get("payload", b"")
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(page["sha1"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original := page.get("original"):
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _write_files(
    records: Iterator[tuple[dict, bytes]],
    output_dir: str,
    file_bytes: int,
    compression_level: int,
) -> Iterator[dict]:
    for first in records:
        writer = GzipMemberWriter(output_dir, compression_level)
        pending_captures = []
        for capture, record in chain([first], records):
            pending_captures.append((capture, *writer.add(record)))
            if writer.size >= file_bytes or len(pending_captures) >= _MAX_FILE_RECORDS:
                break
        filename = writer.publish(".warc.gz")
        for capture, offset, length in pending_captures:
            yield {**capture, "filename": filename, "offset": offset, "length": length}


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
