"""Tests for downloading, validating and reading CSV files. All files, including malformed ones, are synthetic."""

import hashlib
import io
import random
import urllib.error
import urllib.request
import urllib.response
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from findling.errors import DownloadError
from findling.sources import csv_pieces
from findling.sources.csv_files import CsvFiles, list_files
from findling.sources.csv_pieces import count_lines
from findling.sources.landing import fetch_sources, open_url
from findling.sources.staging import stage_records
from tests.odd_tables import CSV_FILES
from tests.support import rows

ARTICLES_CSV = '''id,title,subtitle,extra
101,Ethics in AI,A short primer,10
102,No subtitle here,,20
103,,Only a subtitle,30
104,NA,null,40
105,"Commas, and ""quotes""",It's fine,50
106,"Two
lines",Second part,60

107,Ethics in AI,A short primer,70
108,Café 😀 a title that runs well past the fifty character cut,tail,80
109,?!, - ,90
'''.encode()


def make_files_df(spark, directory, bodies):
    for i, body in enumerate(bodies):
        (directory / f"{i:03d}.csv").write_bytes(body)
    file_rows = [(str(path), path.stat().st_size) for path in directory.glob("*.csv")]
    return spark.createDataFrame(file_rows, "path string, n_bytes long")


def read_landed_files(landing_dir: Path) -> list[bytes]:
    return sorted(
        path.read_bytes() for path in landing_dir.rglob("*") if path.is_file()
    )


@given(st.lists(st.text("a\r\n", max_size=4).map(str.encode)))
def test_counts_lines_across_chunk_boundaries(chunks):
    assert count_lines(chunks) == len(b"".join(chunks).splitlines())


def test_staged_texts_match_pandas_read_csv(spark, tmp_path):
    bodies = [ARTICLES_CSV, *CSV_FILES[:3], CSV_FILES[4]]
    make_files_df(spark, tmp_path, bodies)
    csv_files = CsvFiles(list_files(spark, str(tmp_path)))
    pandas_df = pd.concat(pd.read_csv(io.BytesIO(body), dtype=str) for body in bodies)
    expected = [
        f"{title} {subtitle}"
        for title, subtitle in zip(pandas_df.title, pandas_df.subtitle)
    ]
    staged_df = stage_records(csv_files, order_by="path")
    assert rows(staged_df.selectExpr("int(id)", "metadata.title")) == list(
        enumerate(expected)
    )
    assert rows(csv_files.report().select("path", "n_lines", "n_records"))[0][1:] == (
        12,
        9,
    )


@pytest.mark.parametrize("piece_bytes", [1, 13])
def test_splitting_files_preserves_report_and_records(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    fragments = [
        b'"',
        b'"',
        b'""',
        b",",
        b",",
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        b" ",
        "é".encode(),
    ]
    fuzzed_bodies = [
        b"title,subtitle" + b"," * 40 + b"\n" + b"".join(rng.choices(fragments, k=60))
        for _ in range(80)
    ]
    files_df = make_files_df(
        spark, tmp_path, [ARTICLES_CSV, *CSV_FILES, *fuzzed_bodies]
    )
    unsplit_files = CsvFiles(files_df)
    split_files = CsvFiles(files_df, piece_bytes=piece_bytes)
    assert rows(split_files.report().drop("header")) == rows(
        unsplit_files.report().drop("header")
    )
    assert rows(split_files.records(number_by=["path"])) == rows(
        unsplit_files.records(number_by=["path"])
    )


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    files_df = make_files_df(
        spark, tmp_path, [b"title,subtitle\n" + b'"a\nb",c\n' * 20_000]
    )
    records_df = CsvFiles(files_df, piece_bytes=2000).records()
    partition_counts = rows(
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert sum(count for _, count in partition_counts) == 20_000
    assert max(count for _, count in partition_counts) < 10_000


def test_large_file_with_unclosed_quote_is_validated_in_small_splits(
    spark, tmp_path, monkeypatch
):
    def summarise_with_size_limit(path, start, stop):
        if stop - start > 3000:
            raise MemoryError("the piece is too large")
        return csv_pieces.summarise(path, start, stop)

    # Workers import the unpatched module, so the wrapper calls the original function there instead of recursing.
    monkeypatch.setattr(csv_pieces, "summarise", summarise_with_size_limit)
    files_df = make_files_df(
        spark, tmp_path, [b'title,subtitle\n"stray,quote\n' + b"a,b\n" * 10_000]
    )
    assert rows(
        CsvFiles(files_df, piece_bytes=2000).report().select("reason", "n_lines")
    ) == [("open_quote", 10_002)]


def test_download_preserves_bytes_and_overwrites_previous_copy(spark, tmp_path):
    source_path = tmp_path / "_export.csv"
    landing_dir = tmp_path / "landing"
    manifest_df = spark.createDataFrame([(source_path.as_uri(),)] * 2, "url string")
    for body in (b"old", ARTICLES_CSV):
        source_path.write_bytes(body)
        report_df = fetch_sources(manifest_df, str(landing_dir), allow_files=True)
    assert read_landed_files(landing_dir) == [ARTICLES_CSV]
    assert rows(report_df.select("n_bytes", "md5", "n_lines")) == [
        (len(ARTICLES_CSV), hashlib.md5(ARTICLES_CSV).hexdigest(), 12)
    ]


@pytest.mark.parametrize("status", [206, 404])
def test_non_200_status_fails_download(spark, tmp_path, status):
    manifest_df = spark.createDataFrame([("https://files.test/a",)], "url string")
    with pytest.raises(DownloadError, match=f"files.test/a: HTTP status {status}"):
        fetch_sources(manifest_df, str(tmp_path), lambda url: (status, [b"partial"]))
    assert read_landed_files(tmp_path) == []


def test_interrupted_download_keeps_previous_copy_and_leaves_no_partial_file(
    spark, tmp_path
):
    def yield_chunk_then_fail():
        yield b"half a "
        raise ConnectionError("reset")

    manifest_df = spark.createDataFrame([("https://files.test/a",)], "url string")
    fetch_sources(manifest_df, str(tmp_path), lambda url: (200, [b"whole"]))
    report_df = fetch_sources(
        manifest_df,
        str(tmp_path),
        lambda url: (200, yield_chunk_then_fail()),
        strict=False,
    )
    assert rows(report_df.select("path", "error")) == [
        (None, "ConnectionError('reset')")
    ]
    assert read_landed_files(tmp_path) == [b"whole"]


def test_storage_error_fails_task_instead_of_skipping_source(spark, tmp_path):
    (tmp_path / "landing").write_text("a file where the folder should be")
    manifest_df = spark.createDataFrame([("https://files.test/a",)], "url string")
    with pytest.raises(Exception, match="Not a directory"):
        fetch_sources(
            manifest_df,
            str(tmp_path / "landing"),
            lambda url: (200, [b"whole"]),
            strict=False,
        )


def test_file_urls_are_rejected_by_default(spark, tmp_path):
    (tmp_path / "private").write_text("not for the index")
    manifest_df = spark.createDataFrame(
        [((tmp_path / "private").as_uri(),)], "url string"
    )
    with pytest.raises(DownloadError, match="file URLs are not allowed"):
        fetch_sources(manifest_df, str(tmp_path / "landing"))


@pytest.mark.parametrize(
    ("status", "body"), [(200, b"body"), (206, b"body"), (404, b""), (503, b"")]
)
def test_open_url_returns_response_status_and_body(monkeypatch, status, body):
    def fake_urlopen(url, timeout):
        if status >= 400:
            raise urllib.error.HTTPError(url, status, "refused", {}, None)
        return urllib.response.addinfourl(io.BytesIO(body), {}, url, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    actual_status, chunks = open_url("https://files.test/a")
    assert (actual_status, b"".join(chunks)) == (status, body)
