"""Exact substring deduplication across a corpus, using a count-min sketch as a prefilter."""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from findling.llm.arrays import from_binary, lengths_to_offsets, run_offsets, to_binary
from findling.llm.blocks import (
    DocumentBlocks,
    build_messages,
    encode_delta_varints,
    pack_flags,
    decode_delta_varints,
    unpack_flags,
)
from findling.llm.corpus import struct_array, unnest_columns
from findling.llm.words import TokenizedTexts, iter_text_chunks

WINDOW_WORDS = 20

_SKETCH_SCHEMA = "block int, slice long, counters binary"
_ESTIMATE_SCHEMA = "block int, slice long, n_flags long, flags binary"
_CANDIDATE_SCHEMA = "block int, slice long, positions binary, doc_ids binary, upper binary, lower binary"
_DUPLICATE_SCHEMA = "block int, positions binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


def remove_duplicate_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    sketch_depth: int = 2,
    counters_per_byte: float = 0.6,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove all words covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position within the document. Windows are matched
    against the original input. Words are compared without normalization, ignoring the whitespace between them.

    1. Each document block counts its windows in a count-min sketch, and the sketches are merged slice by
       slice. A sketch has ``sketch_depth`` rows of ``counters_per_byte`` counters per corpus byte, so its
       accuracy is independent of corpus size. No task holds more than one slice of the merged sketch.
    2. Windows with an estimated count of at least 2 are grouped by a fingerprint of over 96 bits, and all but
       the first in each group are duplicates. The sketch can only overestimate, so its dimensions affect cost
       but never the result. Each block deduplicates its own windows before the shuffle.

    By default, ``block_bytes`` scales with corpus size, from 8 MiB to 128 MiB.

    Returns the input rows with the deduplicated ``text``, the original ``n_words``, ``n_removed`` and
    ``removed_spans`` (in words). Texts with nothing to remove, including null and short ones, are unchanged.
    Rows that share a ``doc_id`` are ordered by text, so a duplicate row is treated like any other copy.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    n_counters = math.ceil(blocks.n_bytes * counters_per_byte)
    n_slices = math.ceil(2 * n_counters / blocks.block_bytes)
    finder = _DuplicateWindowFinder(
        window_words,
        sketch_depth,
        n_slices,
        math.ceil(n_counters / n_slices),
        blocks.count,
    )

    estimates = (
        blocks.apply(finder.sketch, _SKETCH_SCHEMA)
        .groupBy("slice")
        .applyInArrow(_merge_sketches, _ESTIMATE_SCHEMA)
    )
    candidates = blocks.meet(estimates, finder.candidates, _CANDIDATE_SCHEMA)
    duplicates = candidates.groupBy("slice").applyInArrow(
        _find_duplicate_positions, _DUPLICATE_SCHEMA
    )
    results = blocks.meet(duplicates, finder.cut, blocks.result_schema(_RESULT_SCHEMA))
    return unnest_columns(
        results, **{name: col(name) for name in results.columns if name != "row"}
    )


@dataclass(frozen=True)
class _Windows:
    """A block's sliding windows, each with its starting word index in the block and two independent hashes."""

    positions: np.ndarray
    first: np.ndarray
    second: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Windows":
        parts, word_offset = [], 0
        for words in map(TokenizedTexts, iter_text_chunks(block["text"])):
            hashes = (words.window_hashes(width, seed) for seed in (1, 2))
            parts.append(
                (word_offset + words.window_starts(width), *hashes, words.counts)
            )
            word_offset += len(words.starts)
        positions, first_hashes, second_hashes, counts = map(
            np.concatenate, zip(*parts)
        )
        return cls(positions, first_hashes, second_hashes, lengths_to_offsets(counts))


@dataclass(frozen=True)
class _DuplicateWindowFinder:
    """Executor-side deduplication steps and the sketch dimensions they share."""

    window_words: int
    depth: int
    slices_per_row: int
    slice_width: int
    n_groups: int

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build a block's sparse sketch, listing each nonzero counter once, or twice if its count exceeds one."""
        windows = _Windows.of(block, self.window_words)
        rows = []
        for row in range(self.depth):
            counters = np.sort(self._counters(windows, row))
            counters = counters[_first_two_occurrences_mask(counters)]
            slices = counters // self.slice_width
            offsets = run_offsets(slices)
            packed = encode_delta_varints(counters - slices * self.slice_width, offsets)
            rows.append(
                build_messages(
                    block,
                    row * self.slices_per_row + slices[offsets[:-1]],
                    counters=packed,
                )
            )
        return pa.concat_tables(rows)

    def candidates(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Route each candidate window's first occurrence to its hash group and mark the rest as duplicates."""
        windows = _Windows.of(block, self.window_words)
        candidate_idx = np.flatnonzero(
            self._estimated_repeated(windows, estimates.sort_by("slice"))
        )
        # Group ids are assigned in order of first appearance.
        running_max = np.maximum.accumulate(
            _factorize_hashes(
                windows.first[candidate_idx], windows.second[candidate_idx]
            )
        )
        is_first = np.diff(running_max, prepend=-1) > 0

        first_idx = candidate_idx[is_first]
        routing_keys = np.sort(
            (windows.second[first_idx] >> 32) % self.n_groups << 32
            | first_idx.view(np.uint64)
        )
        slices = routing_keys >> 32
        first_idx = (routing_keys & 0xFFFFFFFF).view(np.int64)
        offsets = run_offsets(slices)
        positions = windows.positions[first_idx]
        doc_ids = block["doc_id"].to_numpy()[
            np.searchsorted(windows.word_offsets, positions, side="right") - 1
        ]
        unresolved = build_messages(
            block,
            slices[offsets[:-1]],
            positions=encode_delta_varints(positions, offsets),
            doc_ids=encode_delta_varints(doc_ids, offsets),
            upper=to_binary(windows.first[first_idx], offsets),
            lower=to_binary(windows.second[first_idx].astype(np.uint32), offsets),
        )
        if is_first.all():
            return unresolved
        duplicate_positions = windows.positions[candidate_idx[~is_first]]
        packed = encode_delta_varints(
            duplicate_positions, np.array([0, len(duplicate_positions)])
        )
        local_duplicates = build_messages(
            block, block["block"][:1].to_numpy(), positions=packed
        )
        return pa.concat_tables(
            [unresolved, local_duplicates], promote_options="default"
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the block's documents."""
        positions = np.sort(decode_delta_varints(duplicates["positions"])[0])
        parts, word_offset = [], 0
        for chunk in iter_text_chunks(block["text"]):
            words = TokenizedTexts(chunk)
            start, end = np.searchsorted(
                positions, [word_offset, word_offset + len(words.starts)]
            )
            parts.append(
                _remove_windows(
                    chunk, words, positions[start:end] - word_offset, self.window_words
                )
            )
            word_offset += len(words.starts)
        return (
            pa.concat_tables(parts).combine_chunks().add_column(0, "row", block["row"])
        )

    def _counters(self, windows: _Windows, row: int) -> np.ndarray:
        return (
            (windows.first + row * windows.second)
            % (self.slices_per_row * self.slice_width)
        ).view(np.int64)

    def _estimated_repeated(self, windows: _Windows, estimates: pa.Table) -> np.ndarray:
        flags = unpack_flags(estimates["flags"], estimates["n_flags"].to_numpy())
        is_candidate = np.ones(len(windows.positions), bool)
        for row in range(self.depth):
            counters = self._counters(windows, row)
            order = np.argsort(counters)
            sketched_idx = order[_first_two_occurrences_mask(counters[order])]
            row_flags, flags = np.split(flags, [len(sketched_idx)])
            is_candidate[sketched_idx[~row_flags]] = False
        return is_candidate


def _first_two_occurrences_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first two occurrences of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return mask


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Sum one slice across all sketches and flag, for each block, its counters with a total of at least 2."""
    counters, offsets = decode_delta_varints(sketches["counters"])
    lengths = np.diff(offsets)
    flags = pack_flags((np.bincount(counters) > 1)[counters], lengths)
    return (
        sketches.select(["block", "slice"])
        .append_column("n_flags", [lengths])
        .append_column("flags", flags)
    )


def _factorize_hashes(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct (64-bit upper, 32-bit lower) hash pair, in order of first appearance."""
    return pd.factorize(pd.factorize(upper)[0] << 32 | lower.astype(np.uint32))[0]


def _find_duplicate_positions(candidates: pa.Table) -> pa.Table:
    """Return the positions of windows that also occur under a smaller ``doc_id``, plus block-local duplicates."""
    local_duplicates = candidates.filter(candidates["upper"].is_null()).select(
        ["block", "positions"]
    )
    candidates = candidates.filter(candidates["upper"].is_valid())
    positions, offsets = decode_delta_varints(candidates["positions"])
    doc_ids = decode_delta_varints(candidates["doc_ids"])[0]
    upper = from_binary(candidates["upper"], np.uint64)[0]
    lower = from_binary(candidates["lower"], np.uint32)[0]
    groups = _factorize_hashes(upper, lower)
    min_doc_ids = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)

    duplicate_idx = np.flatnonzero(doc_ids > min_doc_ids[groups])
    source_rows = np.searchsorted(offsets, duplicate_idx, side="right") - 1
    runs = run_offsets(source_rows)
    duplicates = {
        "block": candidates["block"].take(source_rows[runs[:-1]]),
        "positions": encode_delta_varints(positions[duplicate_idx], runs),
    }
    return pa.concat_tables(
        [pa.table(duplicates, local_duplicates.schema), local_duplicates]
    )


def _remove_windows(
    texts: pa.ChunkedArray, words: TokenizedTexts, starts: np.ndarray, width: int
) -> pa.Table:
    """Remove each span of words covered by the windows, along with its trailing whitespace."""
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    runs = run_offsets(np.cumsum(np.diff(starts, prepend=0) > width) + text_indices)
    span_starts = starts[runs[:-1]]
    span_ends = starts[runs[1:] - 1] + width
    text_indices = text_indices[runs[:-1]]
    text_ends = words.text_offsets[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[text_indices]
    )

    output_texts = texts.cast(pa.binary()).to_pylist()
    for first, end in itertools.pairwise(run_offsets(text_indices)):
        text_index = text_indices[first]
        segment_starts = [words.text_offsets[text_index], *span_byte_ends[first:end]]
        segment_ends = [*words.starts[span_starts[first:end]], text_ends[text_index]]
        output_texts[text_index] = b"".join(
            words.data[start:stop] for start, stop in zip(segment_starts, segment_ends)
        )

    spans = struct_array(
        start=span_starts - words.offsets[text_indices], length=span_ends - span_starts
    )
    return pa.table(
        {
            "text": pa.array(output_texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(
                text_indices, span_ends - span_starts, len(texts)
            ).astype(np.int64),
            "removed_spans": pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
            ),
        }
    )
