"""WARC 1.1 web archives with payload deduplication and URL lookup through a capture index."""

import base64
import functools
import hashlib
import itertools
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha2, unhex

from findling.errors import FindlingError, WriteConflictError
from findling.llm.arrays import to_arrow_schema
from findling.llm.capture_index import (
    BLOCK_LINES,
    CAPTURE_SCHEMA,
    CaptureIndex,
    percent_encode_url,
    url_key,
)
from findling.operators.joins import lookup_join
from findling.runtime import materialize
from findling.sources import storage, task_files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
_RECORD = to_arrow_schema(_RECORD_COLUMNS)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
# Archives are split into byte ranges of this size. Records starting in the same range are read by one task.
_READ_RANGE_BYTES = 1 << 20
_RECORDS_PER_BATCH = 256


class DamagedRecordError(FindlingError):
    """Raised when a record's payload does not match the digest in its header."""


class WebArchive:
    """WARC files under ``folder/warc``, with one gzip member per record, and their index under ``folder/index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = storage.qualify_path(spark, folder)
        self.index = CaptureIndex(spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write one WARC record per (``page_id``, ``url``, ``html``) row, then write the index.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id``
        becomes the response record and the others become revisit records that refer to it. Each task writes one
        WARC file, and retries are idempotent. Raises ``WriteConflictError`` if the folder already has an index.

        A null ``html`` becomes an empty payload, a null ``url`` is indexed as an empty string, and rows with a null
        ``page_id`` are dropped. Duplicate rows are all written. Other columns are ignored.
        """
        if self.index.exists():
            raise WriteConflictError(f"{self.folder} holds an archive already")
        payload = coalesce(col("html").cast("binary"), lit(b""))
        hashed_pages = pages.filter(col("page_id").isNotNull()).select(
            col("page_id").cast("long").alias("page_id"),
            col("url").cast("string").alias("url"),
            payload.alias("payload"),
            # Deduplicate on SHA-256 because the WARC digest is SHA-1, which is vulnerable to collision attacks.
            unhex(sha2(payload, 256)).alias("content"),
        )
        duplicate_payloads = (
            hashed_pages.filter(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max("page_id").alias("response_id"),
                F.min("page_id").alias("first_id"),
            )
            .filter("first_id < response_id")
            .drop("first_id")
        )
        joined_pages = lookup_join(
            hashed_pages, duplicate_payloads, "content", spread_by="page_id", how="left"
        )
        write_archive = functools.partial(
            _write_archive, self.folder, (captured_at or datetime.now()).astimezone(UTC)
        )
        captures = joined_pages.sortWithinPartitions(
            "page_id", "url", "content"
        ).mapInArrow(write_archive, CAPTURE_SCHEMA)
        self.index.write(materialize(captures), block_lines)

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the records for the given index entries, using one range read per record.

        Returns ``page_id``, ``url``, ``record_type``, the size and base-32 SHA-1 of the full payload, and either
        ``payload`` for a response or ``refers_to`` for a revisit. Payloads are verified against their digests.
        """
        partitioned_captures = captures.repartition(
            "filename", expr(f"offset div {_READ_RANGE_BYTES}")
        )
        sorted_captures = partitioned_captures.select(
            "filename", "offset", "length", "url"
        ).sortWithinPartitions("filename", "offset")
        return sorted_captures.mapInArrow(
            functools.partial(_read_records, self.folder), _RECORD_COLUMNS
        )


def format_record(page: dict, crawl_id: str, date: str) -> bytes:
    """Serialize a page as a WARC response record, or as a revisit record containing only the HTTP header."""
    payload = page["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_record_id(crawl_id, page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode_url(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if page["response_id"] in (None, page["page_id"]):
        block += payload
    else:
        response_record_id = _format_record_id(crawl_id, page["response_id"])
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": response_record_id,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a record serialized by :func:`format_record`, verifying the payload digest if it is a response."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    http_header, _, payload = rest[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise DamagedRecordError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else _parse_page_id(fields["WARC-Refers-To"]),
        "payload_bytes": int(_parse_header_fields(http_header)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _format_record_id(crawl_id: str, page_id: int) -> str:
    return f"<urn:findling:{crawl_id}:{page_id}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id[:-1].rpartition(":")[2])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _write_archive(
    folder: str, captured_at: datetime, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
    crawl_id = _digest(folder.encode()).lower()
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    page_ids, urls, lengths = [], [], []

    def iter_gzip_members() -> Iterator[bytes]:
        for page in _rows(itertools.chain([first_batch], batches)):
            member = zlib.compress(
                format_record(page, crawl_id, date), _COMPRESSION_LEVEL, _GZIP_WBITS
            )
            page_ids.append(page["page_id"])
            urls.append(page["url"])
            lengths.append(len(member))
            yield member

    task_files.write_file(f"{folder}/warc/{filename}", iter_gzip_members())
    yield pa.record_batch(
        {
            "key": list(map(url_key, urls)),
            "timestamp": pa.repeat(timestamp, len(urls)),
            "page_id": page_ids,
            "url": pa.array(urls, pa.string()),
            "filename": pa.repeat(filename, len(urls)),
            "offset": list(itertools.accumulate(lengths[:-1], initial=0)),
            "length": lengths,
        }
    )


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def fetch_record(file: pa.NativeFile, capture: dict) -> dict:
        member = file.read_at(capture["length"], capture["offset"])
        return {
            "url": capture["url"],
            **parse_record(zlib.decompress(member, _GZIP_WBITS)),
        }

    for filename, captures in itertools.groupby(_rows(batches), itemgetter("filename")):
        with task_files.open_file(f"{folder}/warc/{filename}") as file:
            for capture_batch in itertools.batched(captures, _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [fetch_record(file, capture) for capture in capture_batch], _RECORD
                )
