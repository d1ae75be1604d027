"""Serialize and parse the metadata stored as Python dict literals in staged CSV rows."""

import ast
import re
import warnings

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, length, lit, struct, substring, when

# Common case: a single key with a quoted string that needs no unescaping.
_SIMPLE_METADATA_PATTERN = (
    r"""\A\{'title': (?:'[^'\\\r\n\x00]*+'|"[^"\\\r\n\x00]*+")\}\z"""
)
_PLAIN_OPENING = "{'title': '"
_PLAIN_CLOSING = "'}"
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")


def encode_metadata(title: Column | str) -> Column:
    """Serialize a title as ``{'title': ...}``, escaping unprintable characters."""

    @arrow_udf("string")
    def to_literal(titles: pa.Array) -> pa.Array:
        return pa.array(
            [repr({"title": text}) for text in titles.to_pylist()], pa.string()
        )

    return to_literal(title)


def decode_metadata(column: str) -> Column:
    """Parse metadata into a struct of ``title`` and failure ``reason`` (missing_cell, not_literal or no_title).

    Cells are parsed, never executed. Simple cells take a fast path in the JVM, and only the rest
    fall back to Python's literal parser.
    """

    @arrow_udf("title string, reason string")
    def from_literal(cells: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore"):
            decoded = [_decode(cell) for cell in cells.to_pylist()]
        return pa.array(
            decoded, pa.struct({"title": pa.string(), "reason": pa.string()})
        )

    cell = col(column)
    is_simple = cell.rlike(_SIMPLE_METADATA_PATTERN)
    simple_title = substring(
        cell,
        len(_PLAIN_OPENING) + 1,
        length(cell) - len(_PLAIN_OPENING + _PLAIN_CLOSING),
    )
    simple_result = struct(
        simple_title.alias("title"), lit(None).cast("string").alias("reason")
    )
    return when(is_simple, simple_result).otherwise(
        from_literal(when(~is_simple, cell))
    )


def _decode(cell: str | None) -> tuple[str | None, str | None]:
    if cell is None:
        return None, "missing_cell"
    try:
        tree = ast.parse(cell.lstrip(" \t"), mode="eval")
        value = ast.literal_eval(tree)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None, "not_literal"
    # Reject calls explicitly, since ast.literal_eval accepts set().
    if not isinstance(value, dict) or any(
        isinstance(node, ast.Call) for node in ast.walk(tree)
    ):
        return None, "not_literal"
    if not isinstance(value.get("title"), str):
        return None, "no_title"
    # Escape sequences can produce lone surrogates, which cannot be encoded as UTF-8.
    return _SURROGATE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", value["title"]), None
