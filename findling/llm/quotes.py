"""Find verbatim quotes of short texts within a task, including in scripts without spaces between words."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from findling.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from findling.llm.words import LETTERS_AND_DIGITS, as_bytes, hash_spans, lower_case

MIN_QUOTE_CHARS = 32

# Texts are hashed in blocks of this size, so a quote at any offset covers at least one full block.
_BLOCK_BYTES = MIN_QUOTE_CHARS // 2
# A CJK character carries about as much information as three letters, and takes at least as many bytes.
_WIDE_CHARS = 3


def normalize_texts(texts: ArrowColumn) -> list[bytes]:
    """Lower-case the texts, collapse each run of ASCII whitespace and punctuation to one space, and trim the ends."""
    return [
        b" ".join(text.translate(LETTERS_AND_DIGITS).split())
        for text in as_bytes(lower_case(texts))
    ]


def is_distinctive(quote: bytes) -> bool:
    """Return whether a normalized quote is too long to appear in unrelated text by chance."""
    characters = quote.decode(errors="ignore")[:MIN_QUOTE_CHARS]
    return (
        sum(
            _WIDE_CHARS if unicodedata.east_asian_width(c) == "W" else 1
            for c in characters
        )
        >= MIN_QUOTE_CHARS
    )


def hash_quote_blocks(quotes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quote index, hash and start offset of each candidate first full block. Empty quotes have none."""
    return _blocks(quotes, [_BLOCK_BYTES if quote else 0 for quote in quotes], 1)


def hash_text_blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and start offset of each block in the normalized texts."""
    return _blocks(texts, [len(text) // _BLOCK_BYTES for text in texts], _BLOCK_BYTES)


class QuoteIndex:
    """Normalized quotes indexed by the hashes of their leading blocks. Each must be distinctive or empty."""

    def __init__(self, quotes: list[bytes]):
        self._quotes = quotes
        self._holders = defaultdict(list)
        for quote_idx, block_hash, start in zip(
            *(values.tolist() for values in hash_quote_blocks(quotes))
        ):
            self._holders[block_hash].append((quote_idx, start))

    def matches(self, texts: ArrowColumn) -> Iterator[tuple[int, int]]:
        """Yield each distinct (text index, quote index) pair where the text contains the quote."""
        if not self._holders:
            return
        normalized = normalize_texts(texts)
        matched_pairs = set()
        blocks = hash_text_blocks(normalized)
        is_indexed = np.isin(blocks[1], np.fromiter(self._holders, np.uint64))
        for text_idx, block_hash, start in zip(
            *(values[is_indexed].tolist() for values in blocks)
        ):
            for quote_idx, offset in self._holders[block_hash]:
                if start >= offset and _matches_at(
                    normalized[text_idx], self._quotes[quote_idx], start - offset
                ):
                    matched_pairs.add((text_idx, quote_idx))
        yield from sorted(matched_pairs)


def _blocks(
    texts: list[bytes], counts: list[int], stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = np.array(counts, np.int64)
    text_indices = lengths_to_segment_ids(counts)
    starts = stride * concat_ranges(np.zeros_like(counts), counts)
    data = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
    offsets = lengths_to_offsets([*map(len, texts)])
    return (
        text_indices,
        hash_spans(
            data, offsets[text_indices] + starts, np.full(len(starts), _BLOCK_BYTES)
        ),
        starts,
    )


def _matches_at(text: bytes, quote: bytes, start: int) -> bool:
    """Return whether the quote occurs at ``start`` without splitting a number or a word in a cased script."""

    def splits_word(boundary: int) -> bool:
        sides = text[max(0, boundary - 4) : boundary], text[boundary : boundary + 4]
        before, after = (side.decode(errors="ignore") for side in sides)
        return all(c.islower() or c.isdigit() for c in (before[-1:], after[:1]))

    return (
        text.startswith(quote, start)
        and not splits_word(start)
        and not splits_word(start + len(quote))
    )
