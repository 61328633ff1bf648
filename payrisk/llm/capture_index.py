"""A two-level index from URLs to record locations in WARC archives.

The lower level stores all captures as CDXJ lines, sorted by a key that starts with the reversed
host and compressed in blocks. The upper level is a sparse index with one entry per block. A lookup
binary-searches this block index, range-reads only the blocks that may contain its keys, and
searches those. A URL, a path prefix, a host and a whole domain each map to a single key range.

Each sorted part file stores its block index in a footer, and a manifest table lists the parts.
Only the manifest, with one row per part file, is collected to the driver.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
)

from payrisk.llm.files import GzipMemberWriter, qualify_path, read_members
from payrisk.llm.frames import map_rows

MAX_PARTS = 200_000
_BLOCKS_PER_PART = 4096
_LOCATION_SCHEMA = "filename string, offset long, length long"
_ENTRY_SCHEMA = f"url string, page_id long, sha1 string, {_LOCATION_SCHEMA}"
_LINE_SCHEMA = "low string, key string, timestamp string, entry string"
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(\[[^\]/?#]*\]|[^/?#:]*)(?::(?:80|443)(?![^/?#]))?([^/?#]*)/?([^?#]*)\??([^#]*)"
)
# Keys compare lexicographically. Every key character is at least "!" and below this one.
_MAX_UNICODE_CHAR = "\U0010ffff"


def _split_url(url: Column) -> tuple[Column, Column]:
    normalized = regexp_replace(
        lower(trim(url)), f"[\\x00-\\x20{_MAX_UNICODE_CHAR}]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    labels = reverse(array_remove(split(host, r"\."), ""))
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    suffix = concat(port, lit(")/"), concat_ws("?", path, sorted_query))
    return concat(array_join(labels, ","), lit(",")), suffix


def url_key(url: Column) -> Column:
    """The sort key of a URL: `com,example,blog,)/a?x=1&y=2` for `blog.example.com/A?y=2&x=1`.

    Case, the scheme, credentials, a leading `www`, default ports, the order of the arguments and
    the fragment make no difference. Any text has a key, and null has none.
    """
    return concat(*_split_url(url))


def key_range(url: Column, scope: str) -> tuple[Column, Column]:
    """Return the half-open key range for a scope: `url`, `prefix`, `host` or `domain`."""
    host, suffix = _split_url(url)
    scope_suffixes = {
        "url": suffix,
        "prefix": suffix,
        "host": lit(")"),
        "domain": lit(""),
    }
    if scope not in scope_suffixes:
        raise ValueError(f"The scope must be one of {', '.join(scope_suffixes)}")
    low = concat(host, scope_suffixes[scope])
    return low, concat(low, lit("!" if scope == "url" else _MAX_UNICODE_CHAR))


def write_index(captures: DataFrame, index_dir: str, block_lines: int = 3000) -> None:
    """Write an index of the `write_warc` output to a new directory.

    Captures are sorted by key, timestamp and location, so a hot URL can span blocks and tasks.
    """
    index_path = qualify_path(captures.sparkSession, index_dir)
    entry = to_json(struct("url", "page_id", "sha1", "filename", "offset", "length"))
    sort_columns = ["key", "timestamp", "filename", "offset"]
    lines = (
        captures.withColumn("key", url_key(col("url")))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .select("key", concat_ws(" ", "key", "timestamp", entry).alias("line"))
    )

    def write_parts(rows: Iterator[dict]) -> Iterator[dict]:
        blocks = batched(rows, block_lines)
        for first_block in blocks:
            writer = GzipMemberWriter(index_path, level=6)
            block_index = []
            for block in chain([first_block], islice(blocks, _BLOCKS_PER_PART - 1)):
                location = writer.add(
                    "".join(row["line"] + "\n" for row in block).encode()
                )
                block_index.append(
                    _make_span(block[0]["key"], block[-1]["key"], *location)
                )
            location = writer.add(json.dumps(block_index).encode())
            part = _make_span(
                block_index[0]["first"], block_index[-1]["last"], *location
            )
            yield {**part, "filename": writer.publish(".cdx.gz")}

    parts = map_rows(
        lines, write_parts, f"first string, last string, {_LOCATION_SCHEMA}"
    )
    parts.write.parquet(f"{index_dir}/parts")


def lookup_captures(urls: DataFrame, index_dir: str, scope: str = "url") -> DataFrame:
    """Return the captures in the `scope` of each `url`, with the matching range's `low` key.

    Key ranges are deduplicated before lookup; null and unknown URLs return no rows. The blocks of
    a wide range are read in parallel across tasks.
    """
    spark = urls.sparkSession
    index_path = qualify_path(spark, index_dir)
    manifest = (
        spark.read.parquet(f"{index_dir}/parts")
        .orderBy("first", "last")
        .take(MAX_PARTS + 1)
    )
    if len(manifest) > MAX_PARTS:
        raise ValueError(
            f"The index has over {MAX_PARTS} parts; write it with fewer partitions"
        )
    parts = [part.asDict() for part in manifest]

    def find_parts(requests: Iterator[dict]) -> Iterator[dict]:
        return (
            narrowed
            for request in requests
            for narrowed in _narrow_request(request, parts)
        )

    def find_blocks(requests: Iterator[dict]) -> Iterator[dict]:
        for request, block_index in _decode_members(index_path, requests, json.loads):
            yield from _narrow_request(request, block_index)

    def find_lines(requests: Iterator[dict]) -> Iterator[dict]:
        for request, lines in _decode_members(
            index_path, requests, lambda text: text.split("\n")[:-1]
        ):
            start, end = bisect_left(lines, request["low"]), bisect_left(
                lines, request["high"]
            )
            for key, timestamp, entry in (
                line.split(" ", 2) for line in lines[start:end]
            ):
                yield {
                    "low": request["low"],
                    "key": key,
                    "timestamp": timestamp,
                    "entry": entry,
                }

    def partition_by_member(requests: DataFrame) -> DataFrame:
        return requests.repartition("filename", "offset").sortWithinPartitions(
            "filename", "offset"
        )

    low, high = key_range(col("url"), scope)
    ranges = (
        urls.filter(isnotnull("url"))
        .select(low.alias("low"), high.alias("high"))
        .distinct()
    )
    request_schema = f"low string, high string, {_LOCATION_SCHEMA}"
    part_requests = partition_by_member(map_rows(ranges, find_parts, request_schema))
    block_requests = partition_by_member(
        map_rows(part_requests, find_blocks, request_schema)
    )
    matches = map_rows(block_requests, find_lines, _LINE_SCHEMA).withColumn(
        "entry", from_json("entry", _ENTRY_SCHEMA)
    )
    return matches.select("low", "key", "timestamp", "entry.*")


def _make_span(first_key: str, last_key: str, offset: int, length: int) -> dict:
    return {"first": first_key, "last": last_key, "offset": offset, "length": length}


def _narrow_request(request: dict, spans: Sequence[dict]) -> Iterator[dict]:
    """Yield the request merged with each of the sorted `spans` that overlaps its key range."""
    start = bisect_left(spans, request["low"], key=itemgetter("last"))
    end = bisect_left(spans, request["high"], key=itemgetter("first"))
    return (request | span for span in spans[start:end])


def _decode_members(
    index_dir: str, requests: Iterator[dict], decode: Callable
) -> Iterator[tuple]:
    """Pair requests with decoded gzip members. Consecutive requests for a member decode it once."""
    previous_content = decoded = None
    for request, content in read_members(index_dir, requests):
        if content is not previous_content:
            previous_content = content
            decoded = decode(content.decode())
        yield request, decoded
