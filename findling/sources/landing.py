"""Land source files on shared storage, from the network or from a table of download attempts."""

import contextlib
import functools
import hashlib
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from findling.errors import DownloadError
from findling.operators.joins import materialize_and_check_broadcast, disable_broadcast
from findling.runtime import materialize, parallelism
from findling.sources import storage, task_files
from findling.sources.csv_pieces import count_lines

HTTP_OK = 200
TIMEOUT_SECONDS = 60

# Takes a URL and returns the HTTP status and the response body in chunks.
Fetch = Callable[[str], tuple[int, Iterable[bytes]]]

_FILE_STATS_SCHEMA = pa.schema(
    {"n_bytes": pa.int64(), "md5": pa.string(), "n_lines": pa.int64()}
)
_RESPONSE_SCHEMA = pa.schema({"http_status": pa.int32(), "error": pa.string()})
_SUCCESS_PREDICATE = f"(http_status <=> {HTTP_OK} AND body IS NOT NULL)"


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the attempts with status 200 and a non-null body."""
    return fetches.where(_SUCCESS_PREDICATE)


def land_fetches(fetches: DataFrame, folder: str) -> DataFrame:
    """Land each URL's latest successful attempt and return one summary row per URL.

    ``outcome`` is fresh if the latest attempt succeeded, stale if only an earlier one did, and
    failed otherwise. ``path``, ``n_bytes``, ``md5`` and ``n_lines`` describe the landed file.
    Attempts are selected before their bodies are joined in, and superseded attempts are never written.
    """
    sources = fetches.groupBy("url").agg(
        expr("count(*) AS n_attempts"),
        expr("max_by(http_status, fetch_id) AS last_status"),
        expr(f"""CASE WHEN max_by({_SUCCESS_PREDICATE}, fetch_id) THEN 'fresh'
                     WHEN bool_or({_SUCCESS_PREDICATE}) THEN 'stale'
                     ELSE 'failed' END AS outcome"""),
        expr(f"max(IF({_SUCCESS_PREDICATE}, fetch_id, NULL)) AS fetch_id"),
    )
    sources, can_broadcast = materialize_and_check_broadcast(sources)
    bodies = filter_successful_fetches(fetches).select("fetch_id", "body")
    latest_successes = bodies.join(
        broadcast(sources) if can_broadcast else disable_broadcast(sources), "fetch_id"
    )
    all_sources = sources.where("fetch_id IS NULL").unionByName(
        latest_successes, allowMissingColumns=True
    )
    return land_bodies(all_sources.drop("fetch_id"), folder, "url")


def land_bodies(df: DataFrame, folder: str, key_col: str) -> DataFrame:
    """Write each non-null ``body`` to a file keyed by the unique ``key_col``, replacing it with file metadata."""
    with_paths = df.withColumn(
        "path", when(isnotnull("body"), _file_path(df.sparkSession, folder, key_col))
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["path"].to_pylist(), batch["body"])
            file_stats = [
                _write_file_with_stats(path, [body.as_buffer()]) if path else {}
                for path, body in files
            ]
            yield _append_columns(
                batch.drop_columns("body"), file_stats, _FILE_STATS_SCHEMA
            )

    return materialize(
        with_paths.mapInArrow(
            write_batches,
            _extend_schema(with_paths.drop("body").schema, _FILE_STATS_SCHEMA),
        )
    )


def fetch_sources(
    manifest: DataFrame,
    folder: str,
    fetch: Fetch | None = None,
    strict: bool = True,
    allow_files: bool = False,
) -> DataFrame:
    """Download every distinct ``url`` on the executors, streaming each body to its file.

    A non-200 status leaves any existing file unchanged. With ``strict`` it raises
    :class:`DownloadError`; otherwise the row has an ``error`` and a null ``path``. Storage errors
    are not treated as download errors: they fail the task so that Spark retries it.

    ``file:`` URLs could read arbitrary files on the executors, so they are rejected without ``allow_files``.
    """
    spark = manifest.sparkSession
    fetch = fetch or functools.partial(open_url, allow_files=allow_files)
    fields = pa.unify_schemas([_RESPONSE_SCHEMA, _FILE_STATS_SCHEMA])
    # Rows are tiny but slow to process, so set the partition count explicitly rather than by data size.
    urls = (
        manifest.select("url")
        .dropna()
        .distinct()
        .repartition(2 * parallelism(spark), xxhash64("url"))
    )
    with_paths = urls.withColumn("path", _file_path(spark, folder, "url"))

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _append_columns(
                batch,
                [_download(fetch, **source) for source in batch.to_pylist()],
                fields,
            )

    attempts = with_paths.mapInArrow(
        download_batches, _extend_schema(with_paths.schema, fields)
    )
    sources = materialize(
        attempts.withColumn("path", expr("IF(error IS NULL, path, NULL)"))
    )
    if strict and (failure := sources.where("error IS NOT NULL").first()):
        raise DownloadError(f"cannot download {failure.url}: {failure.error}")
    return sources


def open_url(url: str, allow_files: bool = False) -> tuple[int, Iterable[bytes]]:
    """Open an ``http`` or ``https`` URL, or a ``file`` URL with ``allow_files``. This is the default :data:`Fetch`."""
    scheme = urllib.parse.urlsplit(url).scheme
    if scheme not in ("http", "https") and not (allow_files and scheme == "file"):
        raise ValueError(f"{scheme or 'relative'} URLs are not allowed")
    try:
        response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        return http_error.code, ()

    def iter_chunks() -> Iterator[bytes]:
        with response:
            while chunk := response.read(task_files.CHUNK_BYTES):
                yield chunk
            if getattr(response, "length", None):
                raise ConnectionError(
                    f"the connection closed with {response.length} bytes to go"
                )

    return response.status or HTTP_OK, iter_chunks()


def _file_path(spark: SparkSession, folder: str, key_col: str) -> Column:
    """Build a path from the full key's hash, since URLs can share basenames and contain invalid path characters."""
    digest = sha2(col(key_col).cast("string"), 256)
    return format_string(
        "%s/%.2s/%s.csv", lit(storage.qualify_path(spark, folder)), digest, digest
    )


@contextlib.contextmanager
def _wrap_download_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise DownloadError(repr(error)) from error


def _download(fetch: Fetch, url: str, path: str) -> dict:
    def stream_body(chunks: Iterable[bytes]) -> Iterator[bytes]:
        with _wrap_download_errors():
            yield from chunks

    try:
        with _wrap_download_errors():
            status, chunks = fetch(url)
        if status != HTTP_OK:
            return {"http_status": status, "error": f"HTTP status {status}"}
        return {
            "http_status": status,
            **_write_file_with_stats(path, stream_body(chunks)),
        }
    except DownloadError as error:
        return {"error": str(error)}


def _write_file_with_stats(path: str, chunks: Iterable[bytes]) -> dict:
    """Write a file, then read it back so that its size, MD5 and line count reflect what was actually stored."""
    task_files.write_file(path, chunks)
    digest = hashlib.md5(usedforsecurity=False)
    chunk_sizes = []

    def read_and_hash_chunks() -> Iterator[bytes]:
        for chunk in task_files.read_chunks(path):
            digest.update(chunk)
            chunk_sizes.append(len(chunk))
            yield chunk

    n_lines = count_lines(read_and_hash_chunks())
    return {"n_bytes": sum(chunk_sizes), "md5": digest.hexdigest(), "n_lines": n_lines}


def _append_columns(
    batch: pa.RecordBatch, values: list[dict], fields: pa.Schema
) -> pa.RecordBatch:
    extra_batch = pa.RecordBatch.from_pylist(values, fields)
    return pa.RecordBatch.from_arrays(
        batch.columns + extra_batch.columns, batch.schema.names + fields.names
    )


def _extend_schema(schema: StructType, fields: pa.Schema) -> StructType:
    return StructType([*schema, *from_arrow_schema(fields)])
