"""Round-trip tests for WARC archives and their capture index."""

import gzip
from collections import Counter

import pytest
from pyspark.sql.functions import col

from payrisk.llm.capture_index import lookup_captures, url_key, write_index
from payrisk.llm.warc import parse_record, read_records, write_warc
from tests.compare import collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://example.com/a", "same"),
    (3, "https://www.example.com/A#top", "same"),
    (3, "https://www.example.com/A#top", "same"),
    (None, "http://blog.example.com/", "same"),
    (6, "http://example.com/ab?y=2&x=1", None),
    (7, None, ""),
    (8, "http://example.community/ä b\r\nWARC-Type: revisit", EMBEDDED_WARC_HEADER),
    (9, "not a url", "x" * 2_000_000),
    *((100 + i, "http://hot.example.org/", f"page {i}") for i in range(40)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = spark.createDataFrame(PAGES, PAGE_SCHEMA).selectExpr(
        "*", "1 AS sha1", "2 AS count"
    )
    captures_df = write_warc(pages_df, f"{archive_dir}/warc", file_bytes=3000)
    write_index(captures_df, f"{archive_dir}/index", block_lines=4)
    return archive_dir, captures_df


def test_payloads_are_deduplicated_and_round_trip_exactly(archive):
    archive_dir, captures_df = archive
    records = collect_rows(read_records(captures_df, f"{archive_dir}/warc"))
    records_by_id = {record["record_id"]: record for record in records}
    assert len(records_by_id) == len(PAGES)
    responses = [
        records_by_id[x["refers_to_record"] or x["record_id"]] for x in records
    ]
    actual = Counter(
        (record["page_id"], response["payload"])
        for record, response in zip(records, responses)
    )
    assert actual == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    revisits = [
        (x["page_id"], y["page_id"]) for x, y in zip(records, responses) if x is not y
    ]
    assert Counter(revisits) == Counter([(5, 3), (3, 3), (None, 3), (7, 6)])


def test_files_are_standard_gzip_and_roll_over(archive):
    files = list((archive[0] / "warc").iterdir())
    assert len(files) > 4 and all(file.name.endswith(".warc.gz") for file in files)
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)


def test_corrupt_payload_fails_digest_check(archive):
    archive_dir, captures_df = archive
    capture = captures_df.filter("page_id = 100").first()
    gzip_member = (archive_dir / "warc" / capture.filename).read_bytes()[
        capture.offset :
    ][: capture.length]
    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip.decompress(gzip_member).replace(b"page 0", b"page 1"))


@pytest.mark.parametrize(
    "scope, urls, expected",
    [
        (
            "url",
            ["example.com/a", "HTTP://example.com:80/a", "http://zzz.zz", None],
            [3, 3, 5],
        ),
        (
            "url",
            ["hot.example.org", PAGES[6][1], "not a url"],
            [8, 9, *range(100, 140)],
        ),
        ("prefix", ["example.com/a"], [3, 3, 5, 6]),
        ("host", ["example.com"], [3, 3, 5, 6]),
        ("domain", ["example.com"], [3, 3, 5, 6, None]),
    ],
)
def test_lookup_returns_exactly_the_captures_in_scope(
    spark, archive, scope, urls, expected
):
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    matches = lookup_captures(urls_df, f"{archive[0]}/index", scope).collect()
    assert Counter(row.page_id for row in matches) == Counter(expected)


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://u:p@WWW.Blog.Example.com:443/A?y=2&x=1#z": "com,example,blog,)/a?x=1&y=2",
        "http://example.com:8080": "com,example,:8080)/",
        "": ",)/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys
