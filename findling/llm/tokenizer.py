"""Tokenization with the ``tokenizers`` library, caching each distinct word's token ids per worker."""

import functools
import itertools
import json
import os
import re

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from findling.errors import MissingModelError
from findling.llm.arrays import ArrowColumn, lengths_to_offsets, concat_ranges
from findling.llm.words import (
    as_bytes,
    iter_text_chunks,
    hash_spans,
    is_word_byte,
    join_texts,
    leading_bytes,
)
from findling.sources import task_files

END_ID = 2

# A tokenizer pipeline that lowercases and drops whitespace. With it, a word's token ids are independent of context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# An added token matching this pattern never spans multiple words or occurs inside a plain a-z word.
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[]\S+")
# The lowest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_BYTE = 0xCC


class DocumentTokenizer:
    """A tokenizer loaded on the driver and broadcast to executors. Appends ``end_id`` to every document."""

    def __init__(self, spark: SparkSession, path: str, end_id: int = END_ID):
        try:
            tokenizer_json = b"".join(task_files.read_chunks(path)).decode()
        except FileNotFoundError as error:
            raise MissingModelError(f"there is no tokenizer at {path}") from error
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast(_EncoderCache(tokenizer_json))

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts and return the concatenated token ids and the token count per text."""
        encoder = self._shared.value.encoder
        all_ids, lengths = [], []
        for chunk in iter_text_chunks(texts):
            ids, offsets = encoder.encode(chunk)
            all_ids.append(np.insert(ids, offsets[1:], self.end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(all_ids), np.concatenate(lengths)


class WholeTextEncoder:
    """Encodes each full text with the ``tokenizers`` library. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        return _flatten_with_offsets(self._ask_library(as_bytes(texts)))

    def _ask_library(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]


class WordwiseEncoder(WholeTextEncoder):
    """Produces the same ids as ``WholeTextEncoder`` from a per-word hash table cache, which is cleared when full."""

    def __init__(self, tokenizer_json: str, capacity: int = 1 << 20):
        super().__init__(tokenizer_json)
        self._added_tokens = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._capacity = capacity
        self._forget()

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        joined, text_offsets = join_texts(texts)
        joined, starts, lengths = self._split(joined)
        ids = [np.empty(0, "<u4")]
        counts = [np.empty(0, np.int64)]
        batch_size = self._capacity // 8
        for first in range(0, len(starts), batch_size):
            if (
                self._n_entries + batch_size > self._capacity
                or self._offsets[self._n_entries] > 6 * self._capacity
            ):
                self._forget()
            entries = self._entries(
                joined,
                starts[first : first + batch_size],
                lengths[first : first + batch_size],
            )
            id_offsets = self._offsets[entries]
            counts.append(self._offsets[entries + 1] - id_offsets)
            ids.append(self._ids[concat_ranges(id_offsets, counts[-1])])
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(counts))[
                np.searchsorted(starts, text_offsets)
            ],
        )

    def _forget(self) -> None:
        # Entry 0 is reserved as the sentinel for an empty slot.
        self._n_entries = 1
        self._slots = np.zeros(4 * self._capacity, np.int32)
        self._hashes = np.zeros(self._capacity, np.uint64)
        self._heads = np.zeros(self._capacity, np.uint64)
        self._offsets = np.zeros(self._capacity + 1, np.int64)
        self._ids = np.zeros(8 * self._capacity, "<u4")

    def _split(self, joined: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Split into words so that 'The', 'the' and 'the,' share a cache entry, unless that could change the ids."""
        data = np.frombuffer(joined, np.uint8).copy()
        data[:-1] |= (
            (data[:-1] - ord("A") < 26) & (data[1:] < _FIRST_COMBINING_BYTE)
        ).view(np.uint8) * 32
        lowered = data.tobytes()
        in_word = is_word_byte(data)
        is_boundary = in_word[1:] != in_word[:-1]
        if not any(token in joined or token in lowered for token in self._added_tokens):
            is_boundary |= (data[:-1] - ord("a") < 26) & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            joined = lowered
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return joined, starts + 1, ends - starts

    def _entries(
        self, joined: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Look up each word's cache entry by linear probing, inserting it on a miss."""
        data = np.frombuffer(joined, np.uint8)
        hashes = hash_spans(data, starts, lengths)
        prefixes = leading_bytes(data, starts, lengths)
        slots = (hashes % len(self._slots)).view(np.int64)
        entries = np.empty(len(starts), np.int64)
        pending = np.arange(len(starts))
        first_new_entry, new_words = self._n_entries, []
        while len(pending):
            slot_entries = self._slots[slots].astype(np.int64)
            empty_idx = np.flatnonzero(slot_entries == 0)
            insert_idx = empty_idx[np.unique(slots[empty_idx], return_index=True)[1]]
            new_entries = np.arange(self._n_entries, self._n_entries + len(insert_idx))
            (
                self._slots[slots[insert_idx]],
                self._hashes[new_entries],
                self._heads[new_entries],
            ) = (new_entries, hashes[insert_idx], prefixes[insert_idx])
            self._n_entries += len(insert_idx)
            new_words.append(pending[insert_idx])

            slot_entries[empty_idx] = self._slots[slots[empty_idx]]
            entries[pending] = slot_entries
            collisions = np.flatnonzero(
                (self._hashes[slot_entries] != hashes)
                | (self._heads[slot_entries] != prefixes)
            )
            pending = pending[collisions]
            hashes = hashes[collisions]
            prefixes = prefixes[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)

        new_word_idx = np.concatenate(new_words)
        spans = zip(starts[new_word_idx].tolist(), lengths[new_word_idx].tolist())
        self._remember(
            first_new_entry, [joined[start : start + length] for start, length in spans]
        )
        return entries

    def _remember(self, first_entry: int, words: list[bytes]) -> None:
        # Skip normalization and pre-tokenization for a-z words: they are no-ops and cost twice as much as the model.
        is_plain = [word.isalpha() and word.islower() for word in words]
        tokenize = self.tokenizer.model.tokenize
        fallback_ids = iter(
            self._ask_library(
                [word for word, plain in zip(words, is_plain) if not plain]
            )
        )
        ids_per_word = [
            (
                [token.id for token in tokenize(word.decode())]
                if plain
                else next(fallback_ids)
            )
            for word, plain in zip(words, is_plain)
        ]
        ids, offsets = _flatten_with_offsets(ids_per_word)
        offsets += self._offsets[first_entry]
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]] = ids
        self._offsets[first_entry : first_entry + len(offsets)] = offsets


def create_encoder(tokenizer_json: str) -> WholeTextEncoder:
    """Create the fastest encoder that exactly reproduces the library's token ids for this tokenizer."""
    config = json.loads(tokenizer_json)
    supports_wordwise = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRETOKENIZERS
        and not config["model"].get("dropout")
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            and not token["normalized"]
            for token in config["added_tokens"]
        )
    )
    return (
        WordwiseEncoder(tokenizer_json)
        if supports_wordwise
        else WholeTextEncoder(tokenizer_json)
    )


def _flatten_with_offsets(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
    return (
        np.fromiter(itertools.chain.from_iterable(lists), "<u4", offsets[-1]),
        offsets,
    )


class _EncoderCache:
    """Lazily creates an encoder that is reused across tasks for as long as the worker retains the broadcast."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @functools.cached_property
    def encoder(self) -> WholeTextEncoder:
        # Disable multithreading because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return create_encoder(self._definition)
