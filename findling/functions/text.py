"""Text expressions for concatenating columns, tokenizing and previewing matches."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_like,
    sha2,
    substring,
    unhex,
    when,
)

from findling.defaults import MISSING_TEXT, PREVIEW_WIDTH

# A token is a maximal run of Unicode letters or numbers.
_TOKEN_PATTERN = re.compile(r"[^\W_]+")


def fill_missing(column: str, filler: str = MISSING_TEXT) -> Column:
    """Cast the column to string and replace nulls with ``filler``."""
    return coalesce(col(column).cast("string"), lit(filler))


def combine_text(
    *columns: str, separator: str = " ", filler: str = MISSING_TEXT
) -> Column:
    """Concatenate columns without trimming. Nulls are replaced with ``filler`` and keep their separator."""
    return concat_ws(separator, *(fill_missing(column, filler) for column in columns))


def article_text(filler: str = MISSING_TEXT) -> Column:
    """Build the text used to embed and display an article: its title and subtitle, separated by a space."""
    return combine_text("title", "subtitle", filler=filler)


def tokenize(text: str) -> list[str]:
    """Lowercase the text and split it into tokens, preserving order and duplicates."""
    return _TOKEN_PATTERN.findall(text.lower())


def tokens(text: Column | str) -> Column:
    """Apply :func:`tokenize` to a column.

    Uses a UDF because JVM regexes follow an older Unicode version than the encoders and would miss newer letters.
    """

    @arrow_udf("array<string>")
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        token_lists = [
            None if value is None else tokenize(value) for value in texts.to_pylist()
        ]
        return pa.array(token_lists, pa.list_(pa.string()))

    return tokenize_batch(text)


def has_tokens(text: str) -> Column:
    """Check whether the text contains a letter or number. Only text with no ASCII alphanumerics is sent to Python."""
    has_ascii_alnum = regexp_like(text, lit("[A-Za-z0-9]"))
    return has_ascii_alnum | (array_size(tokens(when(~has_ascii_alnum, col(text)))) > 0)


def search_key(text: Column | str) -> Column:
    """Normalize search text to lowercase, space-separated tokens without punctuation."""
    return array_join(tokens(text), " ")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a fixed-size join key."""
    return unhex(sha2(text, 256))


def preview(text: Column | str, width: int = PREVIEW_WIDTH) -> Column:
    """Return the first ``width`` code points, always followed by ``...``."""
    return concat(substring(text, 1, width), lit("..."))
