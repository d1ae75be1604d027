"""Executor-side processing of one split (byte range) of a CSV file. Cells are parsed by the standard library."""

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa

from findling.sources import task_files

QUOTE_STATES_TYPE = pa.struct(
    {
        "start_if_closed": pa.int64(),
        "start_if_open": pa.int64(),
        "ends_open_if_closed": pa.bool_(),
        "ends_open_if_open": pa.bool_(),
    }
)
SPLIT_SUMMARY_TYPE = pa.struct(
    {
        "bad_encoding": pa.bool_(),
        "open_quote": pa.bool_(),
        "n_lines": pa.int64(),
        "n_rows": pa.int64(),
        "widest": pa.int32(),
        "first_row": pa.list_(pa.string()),
    }
)

# A quote opens a quoted cell only at the start of the cell; anywhere else it is a literal character.
_QUOTED_PATTERN = rb'(?<=[^,\r\n])"|"(?:[^"]++|"")*+"'
_BALANCED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTED_PATTERN)
_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]++|%s)*+(?:\r\n?|\n)' % _QUOTED_PATTERN)
_LINE_END_PATTERN = re.compile(rb"\n|\r(?=[^\n])")
_LOOKAHEAD_BYTES = 1 << 16


def count_lines(chunks: Iterable[bytes]) -> int:
    """Count the physical lines in a byte stream. A line ends with LF, CRLF, CR or the end of the input."""
    n_breaks, last_byte = 0, b"\n"
    for chunk in filter(None, chunks):
        n_crlf = chunk.count(b"\r\n") + (last_byte + chunk[:1] == b"\r\n")
        n_breaks += chunk.count(b"\n") + chunk.count(b"\r") - n_crlf
        last_byte = chunk[-1:]
    return n_breaks + (last_byte not in b"\r\n")


def quote_states(path: str, start: int, stop: int) -> dict:
    """Return the first record offset and the final quote state for the lines that begin in a byte range.

    Both are computed for each possible initial state, outside and inside a quoted cell, because
    the actual state depends on the preceding ranges.
    """
    with task_files.open_file(path) as file:
        start, stop = _next_line_start(file, start), _next_line_start(file, stop)
        content = _strip_bom(file.read_at(stop - start, start), start)
    prefixed = b'"' + content
    open_record = _RECORD_PATTERN.match(prefixed)
    return {
        "start_if_closed": start if stop > start else None,
        "start_if_open": (
            start + open_record.end() - 1
            if open_record and open_record.end() < len(prefixed)
            else None
        ),
        "ends_open_if_closed": not _BALANCED_QUOTES_PATTERN.fullmatch(content),
        "ends_open_if_open": not _BALANCED_QUOTES_PATTERN.fullmatch(prefixed),
    }


def summarise(path: str, start: int, stop: int) -> dict:
    """Return validation flags and row statistics for a split aligned to record boundaries."""
    raw_bytes = _read_byte_range(path, start, stop)
    content = _strip_bom(raw_bytes, start)
    summary = {
        "n_lines": count_lines([raw_bytes]),
        "open_quote": not _BALANCED_QUOTES_PATTERN.fullmatch(content),
    }
    try:
        rows = _split(content.decode())
    except UnicodeDecodeError:
        return {**summary, "bad_encoding": True}
    first_row = next(rows, None)
    widths = [len(first_row), *map(len, rows)] if first_row else []
    return {
        **summary,
        "n_rows": len(widths),
        "widest": max(widths, default=0),
        "first_row": first_row,
    }


def read_rows(path: str, start: int, stop: int) -> list[list[str]]:
    """Return the cells of each record in a validated split."""
    return list(_split(_strip_bom(_read_byte_range(path, start, stop), start).decode()))


def _split(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    lines = io.StringIO(text, newline="").readlines()
    reader = csv.reader(lines)
    # The raw line is needed to distinguish a blank line from a quoted blank cell.
    return (
        row
        for row in reader
        if len(row) > 1 or lines[reader.line_num - 1].strip(" \t\r\n")
    )


def _read_byte_range(path: str, start: int, stop: int) -> bytes:
    with task_files.open_file(path) as file:
        return file.read_at(stop - start, start)


def _strip_bom(content: bytes, start: int) -> bytes:
    return content.removeprefix(codecs.BOM_UTF8) if start == 0 else content


def _next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), _LOOKAHEAD_BYTES):
        if line_end := _LINE_END_PATTERN.search(
            file.read_at(_LOOKAHEAD_BYTES + 1, position)
        ):
            return position + line_end.end()
    return file.size()
