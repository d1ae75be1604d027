"""Benchmark decontamination: find documents that contain an exact or approximate copy of a benchmark item."""

import functools
import itertools
import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from findling.llm import cgk
from findling.llm.arrays import (
    ArrowColumn,
    to_arrow_schema,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from findling.llm.corpus import (
    ROW_BYTES,
    map_text_chunks,
    struct_array,
    text_bytes,
    select_texts,
    unnest_columns,
    nest_columns,
)
from findling.llm.quotes import (
    QuoteIndex,
    is_distinctive,
    normalize_texts,
    hash_quote_blocks,
    hash_text_blocks,
)
from findling.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    as_bytes,
    iter_text_chunks,
    lower_case,
)
from findling.operators.joins import (
    lookup_join,
    materialize_and_check_broadcast,
    salted_join,
)
from findling.runtime import max_broadcast_bytes, materialize

log = logging.getLogger(__name__)

MAX_EDIT_PERCENT = 20
TARGET_RECALL = 0.99
MIN_ITEM_WORDS = 8
ITEM_BYTES_PER_SCAN = 2 << 20

_MATCH_SCHEMA = "doc_id long, item_id long, item_words long, edit_distance long"
# Maximum window length. Longer items are split into equal segments, at least one of which
# must have an edit rate no higher than that of the whole item.
_WINDOW_WORDS = 64
_BYTES_PER_SEARCH = 16 << 20
_WINDOW_BATCH_SIZE = 128
_TABLE_BYTES_PER_ITEM_BYTE = 30
_LONGEST_ANCHOR_WORDS = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    target_recall: float = TARGET_RECALL,
    min_item_words: int = MIN_ITEM_WORDS,
    item_bytes_per_scan: int = ITEM_BYTES_PER_SCAN,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) in each document, ignoring case and ASCII punctuation.

    An item matches if inserting, deleting or replacing at most ``max_edit_percent`` of its words turns it into a
    span of the document. Item-sized sliding windows are embedded with CGK walks and looked up in bit-sampling LSH
    tables, with enough tables to reach ``target_recall`` at the maximum allowed distance. Exact copies are always
    found. Every candidate is then verified with the exact edit distance.

    The tables are about thirty times the size of the items and are built in tasks of about ``item_bytes_per_scan``.
    If they fit the broadcast budget, the corpus is scanned once without a shuffle. Otherwise, a join on hashes finds
    each document's candidate items without losing matches, and their tables are built per document.

    Returns ``doc_id``, ``item_id``, ``item_words`` and the minimum ``edit_distance``, once per input row and distinct
    item. Null and empty texts match nothing. An item without an id is reported as null. Other columns are ignored.

    Items with fewer than ``min_item_words`` words must match without edits and have at least 32 characters, with
    each Chinese, Japanese or Korean character counting as three. Shorter items occur in clean text by chance, so
    they are skipped and their count is logged.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).distinct()
    kind = map_text_chunks(
        lambda chunk: _classify_items(chunk, min_item_words),
        "is_long boolean, is_quote boolean",
        "text",
    )
    agg_exprs = (
        "count(*)",
        "coalesce(sum(n_bytes), 0)",
        "count_if(kind.is_long)",
        "count_if(kind.is_quote)",
    )
    item_stats = items.select(text_bytes().alias("n_bytes"), kind.alias("kind"))
    n_items, n_bytes, n_long, n_quotes = item_stats.selectExpr(*agg_exprs).first()
    if n_skipped := n_items - n_long - n_quotes:
        log.warning(
            "%d of %d distinct benchmark items are too short to search for",
            n_skipped,
            n_items,
        )
    n_groups = max(1, math.ceil((n_bytes + ROW_BYTES * n_items) / item_bytes_per_scan))
    items = items.withColumn("item", xxhash64("item_id", "text")).withColumn(
        "group", pmod("item", lit(n_groups))
    )
    index_factory = functools.partial(
        ItemIndex,
        max_edit_percent=max_edit_percent,
        target_recall=target_recall,
        min_item_words=min_item_words,
    )

    def build_index(group: pa.Table) -> pa.Table:
        index = index_factory(
            list(zip(group["item_id"].to_pylist(), as_bytes(group["text"])))
        )
        return pa.table({"index": [pickle.dumps(index)]})

    if _TABLE_BYTES_PER_ITEM_BYTE * n_bytes <= max_broadcast_bytes(spark):
        indexes, fits_broadcast = materialize_and_check_broadcast(
            items.groupBy("group").applyInArrow(build_index, "index binary")
        )
        if fits_broadcast:
            return _search_all_items(
                texts,
                [
                    pickle.loads(index)
                    for index in indexes.toArrow()["index"].to_pylist()
                ],
            )
    candidates = _join_candidate_items(
        texts, materialize(items), max_edit_percent, min_item_words, n_quotes > 0
    )
    return _search_candidate_items(candidates, index_factory)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_edit_percent: int = MAX_EDIT_PERCENT
) -> DataFrame:
    """Drop documents that match an item, keeping all columns. Rows sharing a ``doc_id`` are dropped together."""
    contaminated = (
        find_contamination(docs, benchmark, max_edit_percent)
        .select("doc_id")
        .distinct()
    )
    return unnest_columns(
        lookup_join(nest_columns(docs), contaminated, "doc_id", how="anti"),
        text=col("text"),
    )


class ItemIndex:
    """LSH index over (item id, text) pairs, with separate hash tables for each window length."""

    def __init__(
        self,
        items: list[tuple],
        max_edit_percent: int,
        target_recall: float,
        min_item_words: int,
    ):
        self._percent = max_edit_percent
        self._ids = [item_id for item_id, _ in items]
        texts = pa.array([text for _, text in items], pa.binary()).view(pa.string())
        self._symbols, self._starts, self._lengths = _symbols(texts)
        self._quotes = QuoteIndex(_extract_quotes(texts, min_item_words))
        segments_by_length = defaultdict(list)
        for start, length in zip(self._starts.tolist(), self._lengths.tolist()):
            if length >= max(1, min_item_words):
                n_segments = math.ceil(length / _WINDOW_WORDS)
                for begin, end in itertools.pairwise(
                    start + length * i // n_segments for i in range(n_segments + 1)
                ):
                    segments_by_length[end - begin].append(begin)

        # Map each word bigram hash to a bitmask of the window lengths at which some item contains that bigram.
        self._pair_bits = min(21, max(10, int(32 * self._lengths.sum()).bit_length()))
        self._pair_lengths = np.zeros(1 << self._pair_bits, np.uint64)
        bigram_slots = self._pair_slots(self._symbols)
        self._walks, self._tables = {}, {}
        for length, starts in segments_by_length.items():
            starts = np.array(starts)
            self._pair_lengths[
                bigram_slots[concat_ranges(starts, np.full(len(starts), length - 1))]
            ] |= (1 << length - 1)
            self._walks[length] = range(
                cgk.walks_for_recall(length, self._allowed(length), target_recall)
            )
            keys, segment_starts = map(
                np.concatenate, zip(*self._keys(self._symbols, starts, length))
            )
            order = np.argsort(keys)
            self._tables[length] = keys[order], segment_starts[order].astype(np.int32)

    def matches(self, texts: ArrowColumn) -> Iterator[tuple[int, dict]]:
        """Yield (text index, match) for each verified match."""
        symbols, text_starts, text_lengths = _symbols(texts)
        candidates = defaultdict(list)
        for window_starts, segment_starts in self._collisions(symbols):
            text_indices = np.searchsorted(text_starts, window_starts, side="right") - 1
            item_indices = (
                np.searchsorted(self._starts, segment_starts, side="right") - 1
            )
            offsets = window_starts - (segment_starts - self._starts[item_indices])
            for text_idx, item_idx, offset in zip(
                text_indices.tolist(), item_indices.tolist(), offsets.tolist()
            ):
                candidates[text_idx, item_idx].append(offset)

        for (text_idx, item_idx), offsets in sorted(candidates.items()):
            length = int(self._lengths[item_idx])
            words = self._symbols[
                self._starts[item_idx] : self._starts[item_idx] + length
            ].tolist()
            margin = min(length, _WINDOW_WORDS) + self._allowed(length)
            offsets = np.sort(offsets)
            spans = np.array(
                _merge_overlapping_ranges(offsets - margin, offsets + length + margin)
            ).T
            spans = spans.clip(
                text_starts[text_idx], text_starts[text_idx] + text_lengths[text_idx]
            )
            distance = min(
                cgk.substring_edit_distance(words, symbols[start:end].tolist())
                for start, end in spans
            )
            if distance <= self._allowed(length):
                yield text_idx, {
                    "item_id": self._ids[item_idx],
                    "item_words": length,
                    "edit_distance": distance,
                }

        for text_idx, item_idx in self._quotes.matches(texts):
            yield text_idx, {
                "item_id": self._ids[item_idx],
                "item_words": int(self._lengths[item_idx]),
                "edit_distance": 0,
            }

    def _allowed(self, length: int) -> int:
        return length * self._percent // 100

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        return (rolling_hashes(symbols, 2) >> 64 - self._pair_bits).view(np.int64)

    def _keys(
        self, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of LSH keys for the windows at ``starts``, along with each key's window offset."""
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            keys = cgk.compute_lsh_keys(
                symbols[batch_starts[:, None] + np.arange(length)], self._walks[length]
            )
            yield keys.ravel(), np.tile(batch_starts, len(keys))

    def _collisions(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets of text windows and item segments that share an LSH key."""
        for length, starts in self._possible_windows(symbols):
            table_keys, segment_starts = self._tables[length]
            for keys, window_starts in self._keys(symbols, starts, length):
                left = np.searchsorted(table_keys, keys)
                hits = np.flatnonzero(table_keys.take(left, mode="clip") == keys)
                counts = (
                    np.searchsorted(table_keys, keys[hits], side="right") - left[hits]
                )
                pairs = distinct(
                    np.repeat(window_starts[hits], counts) << 32
                    | segment_starts[concat_ranges(left[hits], counts)]
                )
                yield pairs >> 32, pairs & 0xFFFFFFFF

    def _possible_windows(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window length with the start offsets of the windows that pass the bigram count filter.

        An edit breaks at most two word bigrams, which gives a lower bound on the number of item bigrams
        in a matching window. Windows below that bound can be skipped without losing matches.
        """
        length_masks = self._pair_lengths[self._pair_slots(symbols)]
        hit_offsets = np.flatnonzero((length_masks != 0) & (symbols[1:] != cgk.PADDING))
        length_masks = length_masks[hit_offsets]
        for length in self._tables:
            min_bigrams = length - 1 - 2 * self._allowed(length)
            if min_bigrams < 1:
                yield length, np.flatnonzero(symbols != cgk.PADDING)
                continue
            bigram_offsets = hit_offsets[length_masks & 1 << length - 1 != 0]
            earliest = np.maximum(bigram_offsets[min_bigrams - 1 :] - (length - 2), 0)
            latest = bigram_offsets[: len(earliest)]
            range_starts, range_ends = _merge_overlapping_ranges(
                earliest[earliest <= latest], latest[earliest <= latest] + 1
            )
            starts = concat_ranges(range_starts, range_ends - range_starts)
            yield length, starts[symbols[starts] != cgk.PADDING]


def _symbols(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, with one window of padding after each text, and each text's offset and word count."""
    all_symbols = [np.empty(0, np.uint64)]
    all_lengths = [np.empty(0, np.int64)]
    for chunk in iter_text_chunks(texts):
        words = TokenizedTexts(lower_case(chunk), LETTERS_AND_DIGITS)
        offsets = lengths_to_offsets(words.counts + _WINDOW_WORDS)
        symbols = np.full(offsets[-1], cgk.PADDING, np.uint64)
        symbols[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        all_symbols.append(symbols)
        all_lengths.append(words.counts)
    lengths = np.concatenate(all_lengths)
    return (
        np.concatenate(all_symbols),
        lengths_to_offsets(lengths + _WINDOW_WORDS)[:-1],
        lengths,
    )


def _extract_quotes(items: ArrowColumn, min_item_words: int) -> list[bytes]:
    """Return the normalized text of distinctive items too short for the LSH tables, and empty bytes for the rest."""
    return [
        text if len(text.split()) < min_item_words and is_distinctive(text) else b""
        for text in normalize_texts(items)
    ]


def _classify_items(items: pa.Array, min_item_words: int) -> pa.StructArray:
    is_quote = np.array(
        [bool(quote) for quote in _extract_quotes(items, min_item_words)], bool
    )
    return struct_array(
        is_long=_symbols(items)[2] >= max(1, min_item_words), is_quote=is_quote
    )


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges. Both ``starts`` and ``ends`` must be sorted in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _search_all_items(texts: DataFrame, indexes: list[ItemIndex]) -> DataFrame:
    """Broadcast the indexes and search the texts for all their items without a shuffle."""
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(indexes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for chunk in iter_text_chunks(batch["text"], _BYTES_PER_SEARCH):
                for index in broadcast_indexes.value:
                    matches = [
                        {"doc_id": doc_ids[text_idx], **match}
                        for text_idx, match in index.matches(chunk)
                    ]
                    yield pa.RecordBatch.from_pylist(
                        matches, to_arrow_schema(_MATCH_SCHEMA)
                    )
                doc_ids = doc_ids[len(chunk) :]

    return texts.mapInArrow(search, _MATCH_SCHEMA)


def _search_candidate_items(
    candidates: DataFrame, index_factory: Callable[[list[tuple]], ItemIndex]
) -> DataFrame:
    """Search each row's text for that row's candidate ``items``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for row_idx, (doc_id, items) in enumerate(
                zip(batch["doc_id"].to_pylist(), batch["items"])
            ):
                index = index_factory(
                    [(item["item_id"], item["text"]) for item in items.as_py()]
                )
                matches += (
                    {"doc_id": doc_id, **match}
                    for _, match in index.matches(batch["text"].slice(row_idx, 1))
                )
            yield pa.RecordBatch.from_pylist(matches, to_arrow_schema(_MATCH_SCHEMA))

    return candidates.mapInArrow(search, _MATCH_SCHEMA)


def _join_candidate_items(
    texts: DataFrame,
    items: DataFrame,
    max_edit_percent: int,
    min_item_words: int,
    has_quotes: bool,
) -> DataFrame:
    """Join each text to the ``items`` it shares an anchor with, returning one row per text and item group.

    An item's anchors are non-overlapping word n-grams. There is one more anchor than the number of allowed edits,
    so every match contains at least one unchanged anchor. Short items use byte blocks as anchors instead.
    """

    def compute_anchor_sizes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.minimum(lengths * max_edit_percent // 100 + 1, lengths) * (
            lengths >= min_item_words
        )
        return counts, np.minimum(
            lengths // np.maximum(counts, 1), _LONGEST_ANCHOR_WORDS
        ) * (counts > 0)

    width_col = map_text_chunks(
        lambda chunk: pa.array(compute_anchor_sizes(_symbols(chunk)[2])[1]),
        "long",
        "text",
    )
    widths = [
        width for (width,) in items.select(width_col).distinct().collect() if width
    ]

    def hash_item_anchors(chunk: pa.Array) -> pa.Array:
        symbols, starts, lengths = _symbols(chunk)
        (counts, item_widths), indexed_hashes = compute_anchor_sizes(lengths), []
        for width in widths:
            n_anchors = counts * (item_widths == width)
            anchor_starts = np.repeat(starts, n_anchors) + width * concat_ranges(
                np.zeros_like(n_anchors), n_anchors
            )
            indexed_hashes.append(
                (
                    lengths_to_segment_ids(n_anchors),
                    rolling_hashes(symbols, width)[anchor_starts],
                )
            )
        indexed_hashes.append(
            hash_quote_blocks(_extract_quotes(chunk, min_item_words))[:2]
        )
        return _lists(indexed_hashes, len(chunk))

    def hash_text_anchors(chunk: pa.Array) -> pa.Array:
        (symbols, starts, lengths), indexed_hashes = _symbols(chunk), []
        for width in widths:
            counts = np.maximum(lengths - width + 1, 0)
            indexed_hashes.append(
                (
                    lengths_to_segment_ids(counts),
                    rolling_hashes(symbols, width)[concat_ranges(starts, counts)],
                )
            )
        if has_quotes:
            indexed_hashes.append(hash_text_blocks(normalize_texts(chunk))[:2])
        return _lists(indexed_hashes, len(chunk))

    def explode_anchors(
        df: DataFrame, key: str, hash_func: Callable[[pa.Array], pa.Array]
    ) -> DataFrame:
        with_anchors = df.select(
            key, map_text_chunks(hash_func, "array<long>", "text").alias("anchors")
        )
        return with_anchors.select(
            key, explode(array_distinct("anchors")).alias("anchor")
        )

    text_anchors = explode_anchors(texts, "doc_id", hash_text_anchors)
    item_anchors = explode_anchors(items, "item", hash_item_anchors)
    anchor_hits = lookup_join(text_anchors, item_anchors, "anchor", spread_by="doc_id")
    pairs = salted_join(
        materialize(anchor_hits.select("doc_id", "item").distinct()),
        items,
        "item",
        spread_by="doc_id",
    )
    items_agg = collect_list(
        struct("item_id", col("text").cast("binary").alias("text"))
    ).alias("items")
    return lookup_join(
        texts, pairs.groupBy("doc_id", "group").agg(items_agg).drop("group"), "doc_id"
    )


def _lists(
    indexed_hashes: list[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> pa.Array:
    """Group (text indices, hashes) array pairs into one list of hashes per text."""
    text_indices, hashes = map(
        np.concatenate,
        zip((np.empty(0, np.int64), np.empty(0, np.uint64)), *indexed_hashes),
    )
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=n_texts))
    return pa.ListArray.from_arrays(
        offsets, hashes[np.argsort(text_indices, kind="stable")].view(np.int64)
    )
