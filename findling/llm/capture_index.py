"""A sorted index of web captures that can be searched with a few range reads, regardless of its size.

Each part of the index has two files. ``<part>.cdxj.gz`` contains one line per capture, sorted by URL key, in
independently compressed blocks. ``<part>.idx`` is its sparse index: one line per block with the first key, last key,
offset and length. ``manifest.json`` lists the parts with their first and last keys.
"""

import bisect
import functools
import gzip
import itertools
import json
import re
import string
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from findling.errors import NotPublishedError
from findling.llm.arrays import to_arrow_schema
from findling.runtime import ship_package
from findling.sources import storage, task_files

BLOCK_LINES = 1000
CAPTURE_SCHEMA = "key string, timestamp string, page_id long, url string, filename string, offset long, length long"

_REQUEST_SCHEMA = "part string, low string, high string"
_URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?P<port>:\d+)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def percent_encode_url(url: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """The key that sorts a domain's URLs together: ``https://www.Example.com/a?z=1&b=2`` is ``com,example)/a?b=2&z=1``.

    Case, scheme, user, default port, fragment and the order of parameters do not count. A null URL is an empty one.
    """
    parts = _URL_PATTERN.fullmatch(percent_encode_url((url or "").strip()).lower())
    host = ",".join(reversed(parts["host"].removeprefix("www.").rstrip(".").split(".")))
    port = (
        ""
        if parts["port"] in (None, _DEFAULT_PORTS.get(parts["scheme"]))
        else parts["port"]
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}){port}{parts['path'] or '/'}{query}"


class CaptureIndex:
    """A capture index stored in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self._manifest = f"{self.folder}/manifest.json"

    def exists(self) -> bool:
        """Return whether a fully written index exists."""
        return storage.exists(self.spark, self._manifest)

    def write(self, captures: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Write :data:`CAPTURE_SCHEMA` rows as sorted blocks. One URL's captures may span any number of parts."""
        sort_cols = ["key", "filename", "offset"]
        write_part = functools.partial(_write_part, self.folder, block_lines)
        sorted_captures = captures.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        parts = sorted_captures.mapInArrow(
            write_part, "first string, last string, name string"
        ).collect()
        storage.write_json(
            self.spark, self._manifest, sorted(parts, key=itemgetter("name"))
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Look up captures by the keys of the URLs in the ``url`` column, returning each capture once."""
        return self._find(urls.select("url"), lambda url: (url_key(url),) * 2)

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the distinct captures for the hosts in the ``domain`` column, including their subdomains."""
        return self._find(domains.select("domain"), _domain_key_range).distinct()

    def _find(
        self, lookups: DataFrame, get_key_range: Callable[[str | None], tuple[str, str]]
    ) -> DataFrame:
        if not self.exists():
            raise NotPublishedError(f"{self.folder} holds no finished capture index")
        parts = storage.read_json(self.spark, self._manifest)

        def route_to_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    {"part": name, "low": low, "high": high}
                    for low, high in map(get_key_range, batch[0].unique().to_pylist())
                    for _, _, name in _find_overlapping_entries(parts, low, high)
                ]
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_REQUEST_SCHEMA))

        requests = lookups.mapInArrow(route_to_parts, _REQUEST_SCHEMA).distinct()
        sorted_requests = requests.repartition("part").sortWithinPartitions(
            "part", "low"
        )
        return sorted_requests.mapInArrow(
            functools.partial(_search_parts, self.folder), CAPTURE_SCHEMA
        )


def _domain_key_range(domain: str | None) -> tuple[str, str]:
    """Return a domain's key range. Its keys continue with ')' and subdomain keys with ','; both sort before '-'."""
    host = url_key(domain).partition(")")[0]
    return f"{host})", f"{host}-"


def _find_overlapping_entries(
    entries: Sequence[Sequence[str]], low: str, high: str
) -> Sequence[Sequence[str]]:
    """Binary search sorted ``(first_key, last_key, ...)`` entries for those overlapping ``[low, high]``."""
    start = bisect.bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect.bisect_right(entries, high, key=itemgetter(0))]


def _write_part(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = itertools.batched(
        (capture for batch in batches for capture in batch.to_pylist()), block_lines
    )
    if (first_block := next(blocks, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}"
    sparse_index = []

    def compress_blocks() -> Iterator[bytes]:
        offset = 0
        for block in itertools.chain([first_block], blocks):
            keys = [capture.pop("key") for capture in block]
            lines = (
                f"{key} {capture.pop('timestamp')} {json.dumps(capture)}\n"
                for key, capture in zip(keys, block)
            )
            gzip_member = gzip.compress(
                "".join(lines).encode(), compresslevel=6, mtime=0
            )
            sparse_index.append((keys[0], keys[-1], str(offset), str(len(gzip_member))))
            offset += len(gzip_member)
            yield gzip_member

    task_files.write_file(f"{folder}/{name}.cdxj.gz", compress_blocks())
    task_files.write_file(
        f"{folder}/{name}.idx",
        (("\t".join(entry) + "\n").encode() for entry in sparse_index),
    )
    yield pa.record_batch(
        {"first": [sparse_index[0][0]], "last": [sparse_index[-1][1]], "name": [name]}
    )


def _search_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up sorted key ranges, reading only overlapping blocks. Adjacent requests reuse the cached block."""

    @functools.lru_cache(maxsize=1)
    def read_sparse_index(part: str) -> list[list[str]]:
        content = b"".join(task_files.read_chunks(f"{folder}/{part}.idx"))
        return [line.split("\t") for line in content.decode().splitlines()]

    @functools.lru_cache(maxsize=1)
    def read_block(part: str, offset: int, length: int) -> list[list[str]]:
        with task_files.open_file(f"{folder}/{part}.cdxj.gz") as file:
            return [
                line.split(" ", 2)
                for line in gzip.decompress(file.read_at(length, offset))
                .decode()
                .splitlines()
            ]

    def scan_range(part: str, low: str, high: str) -> Iterator[dict]:
        for _, _, offset, length in _find_overlapping_entries(
            read_sparse_index(part), low, high
        ):
            lines = read_block(part, int(offset), int(length))
            start = bisect.bisect_left(lines, low, key=itemgetter(0))
            for key, timestamp, fields in lines[
                start : bisect.bisect_right(lines, high, key=itemgetter(0))
            ]:
                yield {"key": key, "timestamp": timestamp, **json.loads(fields)}

    matches = (
        capture
        for batch in batches
        for request in batch.to_pylist()
        for capture in scan_range(**request)
    )
    for chunk in itertools.batched(matches, BLOCK_LINES):
        yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(CAPTURE_SCHEMA))
