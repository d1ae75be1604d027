"""Vectorized word splitting and hashing for batches of texts, run on executors.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from findling.llm.arrays import (
    ArrowColumn,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_offsets,
)

# Tables for ``bytes.translate``. Both lowercase A-Z; the second also maps non-alphanumeric ASCII to spaces.
LOWER_CASE = bytes(range(256)).lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 512 << 10
_ROW_BYTES = 512

_LONGEST_VECTORISED_WORD = 64
# Mask ``n`` keeps the first ``n`` of eight bytes and pads the rest with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * n_bytes) for n_bytes in range(9)], np.uint64
)


def iter_text_chunks(
    texts: ArrowColumn, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[ArrowColumn]:
    """Yield consecutive chunks of roughly ``chunk_bytes`` bytes without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]


def as_bytes(texts: ArrowColumn) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def lower_case(texts: ArrowColumn) -> ArrowColumn:
    """Lowercase texts using Unicode case mappings."""
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        # Spark strings may contain invalid UTF-8.
        return pc.utf8_lower(
            pa.array([text.decode(errors="replace") for text in as_bytes(texts)])
        )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-whitespace bytes."""
    return (data != 32) & (data - 9 > 4)


def join_texts(texts: ArrowColumn) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with one space before each and eight after the last; return the buffer and text offsets."""
    parts = as_bytes(texts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return b" ".join([b"", *parts, b" " * 7]), lengths_to_offsets(lengths + 1) + 1


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each span into a uint64, padding shorter spans with 0xFF."""
    return sliding_uint64_view(data)[starts] | _PADDING_MASKS.take(lengths, mode="clip")


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Distinct spans of up to eight bytes never collide."""
    hashes = mix64(
        leading_bytes(data, starts, lengths) ^ xxhash.xxh3_64_intdigest(b"", seed)
    )
    pending, n_hashed = np.flatnonzero(lengths > 8), 8
    while len(pending) and n_hashed < _LONGEST_VECTORISED_WORD:
        n_remaining = lengths[pending] - n_hashed
        hashes[pending] = mix64(
            hashes[pending]
            + leading_bytes(data, starts[pending] + n_hashed, n_remaining)
        )
        pending = pending[n_remaining > 8]
        n_hashed = n_hashed + 8
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]], seed
        )
    return hashes


class TokenizedTexts:
    """A batch of texts split into words, after applying an optional byte ``translation_table``.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: ArrowColumn, translation_table: bytes | None = None):
        joined, self.text_offsets = join_texts(texts)
        self.data = np.frombuffer(
            joined.translate(translation_table) if translation_table else joined,
            np.uint8,
        )
        self.in_word = is_word_byte(self.data)
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts, seed)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of each window. Windows never cross text boundaries."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each window, in the same order as :meth:`window_starts`."""
        return mix64(
            rolling_hashes(self.hashes(seed), width)[self.window_starts(width)]
        )
