"""Shared storage access for executor tasks, where the JVM gateway is unavailable."""

import functools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 1 << 20

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):)?(?://(?P<authority>[^/]*))?(?P<path>.*)",
    re.DOTALL,
)
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield a file's contents in chunks of at most ``CHUNK_BYTES``."""
    with open_file(uri) as file:
        while chunk := file.read(CHUNK_BYTES):
            yield chunk


def write_file(uri: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file, then rename it, so task failures and retries are safe."""
    file_system, path = _resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    file_system, root = _get_file_system(scheme or "file", authority or "")
    return file_system, root + path


@functools.cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/")
