"""Tests for WARC archives and their capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from findling.errors import NotPublishedError, WriteConflictError
from findling.llm.capture_index import url_key
from findling.llm.jobs import SCHEMAS, archive_pages
from findling.llm.warc import (
    DamagedRecordError,
    WebArchive,
    format_record,
    parse_record,
)
from tests import support
from tests.support import sort_nulls_first, rows, read_table_rows

EDGE_CASE_PAGES = [
    (1, "https://www.example.com/a", "<p>same</p>"),
    (9, "http://example.com/A#top", "<p>same</p>"),
    (-4, "http://blog.example.com/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        5,
        "not a url\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00é😀",
    ),
    (6, "http://例え.example/パス?q=1", "<p>long</p>" * 200_000),
    *[(7, "http://example.org/twice", "repeated row")] * 2,
    (None, "http://example.org/nameless", "no id"),
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_records(pages):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id is not None
    ]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    return sort_nulls_first(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com/a?z=1&b=2#top", "com,example)/a?b=2&z=1"),
        ("http://user@news.example.com:80", "com,example,news)/"),
        ("http://example.com:8080/a b", "com,example):8080/a%20b"),
        ("example.org", "org,example)/"),
        (None, ")/"),
    ],
)
def test_url_key_canonicalizes_to_surt(url, key):
    assert url_key(url) == key


@settings(deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("a.:/?#@%1 \n"))
def test_url_key_is_always_printable_ascii_without_whitespace(url):
    assert re.fullmatch("[!-~]+", url_key(url))


def test_edge_case_pages_round_trip(spark, tmp_path, either_size):
    pages = spark.createDataFrame(EDGE_CASE_PAGES, SCHEMAS["pages"])
    pages = pages.withColumns(
        {name: lit("mine") for name in ("payload", "content", "key", "offset", "_salt")}
    )
    archive = WebArchive(spark, str(tmp_path / "web archive"))
    archive.write(pages, block_lines=2)
    records = archive.read(archive.index.find_urls(pages)).collect()
    metadata = (
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    )
    assert sort_nulls_first(metadata) == expected_records(EDGE_CASE_PAGES)
    payloads = {record.page_id: record.payload for record in records}
    assert sort_nulls_first(
        (r.page_id, r.url, payloads[r.refers_to or r.page_id].decode()) for r in records
    ) == sort_nulls_first(
        (page_id, url, html or "")
        for page_id, url, html in EDGE_CASE_PAGES
        if page_id is not None
    )


def test_writes_standard_gzipped_warc_without_deduplicating_small_payloads(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(1, "http://example.com/", "hi"), (2, None, "hi")], SCHEMAS["pages"]
    ).coalesce(1)
    WebArchive(spark, str(tmp_path)).write(
        pages, datetime(2025, 4, 7, 12, tzinfo=UTC), min_revisit_bytes=3
    )
    (warc_file,) = tmp_path.glob("warc/*.warc.gz")
    content = gzip.decompress(warc_file.read_bytes())
    for _ in range(2):
        header, content = content.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"\r\nWARC-Date: 2025-04-07T12:00:00Z\r\n" in header
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert content[length - 2 : length + 4] == b"hi\r\n\r\n"
        content = content[length + 4 :]
    assert content == b""


def test_lookup_finds_hot_url_across_partitions_and_skips_other_blocks(spark, tmp_path):
    hosts = [
        "hot.example.net",
        "example.com",
        "hot.example.net",
        "m.example.com",
        "example-shop.com",
    ]
    pages = [
        (n, f"http://{hosts[n % 5]}/{'' if n % 5 in (0, 2) else n}", f"page {n}")
        for n in range(400)
    ]
    archive = WebArchive(spark, str(tmp_path))
    with support.settings(spark, NO_COALESCE_CONF):
        archive.write(spark.createDataFrame(pages, SCHEMAS["pages"]), block_lines=7)

    def find_page_ids(search, column, *values):
        return [
            row[0]
            for row in rows(
                search(spark.createDataFrame(zip(values), [column])).select("page_id")
            )
        ]

    domain_page_ids = find_page_ids(
        archive.index.find_domains, "domain", "example.com", "m.example.com"
    )
    assert domain_page_ids == [n for n in range(400) if n % 5 in (1, 3)]

    # Deliberately corrupt every block whose key range excludes the hot URL.
    key = url_key("hot.example.net")
    parts_with_key = set()
    for index_file in tmp_path.glob("index/*.idx"):
        with index_file.with_suffix(".cdxj.gz").open("r+b") as cdxj_file:
            for first_key, last_key, offset, length in map(
                str.split, index_file.read_text().splitlines()
            ):
                if first_key <= key <= last_key:
                    parts_with_key.add(index_file)
                else:
                    cdxj_file.seek(int(offset))
                    cdxj_file.write(b"?" * int(length))
    assert len(parts_with_key) > 1
    hot_page_ids = find_page_ids(
        archive.index.find_urls,
        "url",
        "https://HOT.example.net",
        "http://hot.example.net/",
        "absent.zz",
    )
    assert hot_page_ids == [n for n in range(400) if n % 5 in (0, 2)]


def test_parse_record_rejects_corrupted_payload():
    record = format_record(
        {"page_id": 1, "url": None, "payload": b"right", "response_id": None},
        "crawl",
        "date",
    )
    with pytest.raises(DamagedRecordError):
        parse_record(record.replace(b"right", b"wrong"))


def test_empty_archive_has_no_records_and_cannot_be_overwritten(spark, tmp_path):
    pages = spark.createDataFrame(EDGE_CASE_PAGES[:2], SCHEMAS["pages"])
    archive = WebArchive(spark, str(tmp_path))
    with pytest.raises(NotPublishedError):
        archive.index.find_urls(pages)
    archive.write(pages.limit(0))
    assert rows(archive.read(archive.index.find_urls(pages))) == []
    with pytest.raises(WriteConflictError):
        archive.write(pages)


def test_job_reports_every_page(spark, data_dir):
    pages = [tuple(page.values()) for page in read_table_rows(data_dir, "pages")]
    assert rows(archive_pages(spark, data_dir)) == expected_records(pages)
