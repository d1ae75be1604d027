"""Word shingle sets and their MinHash signatures, computed within a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from findling.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    reduce_segments,
)
from findling.llm.corpus import struct_array
from findling.llm.words import LOWER_CASE, TokenizedTexts

SIGNATURE_SCHEMA = "n_shingles long, set_key binary, halves array<long>"
SHINGLE_LIST_SCHEMA = "shingles array<long>, parities array<long>"
PARITY_WORDS = 8


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH bands: two collections of ``n_halves`` half-keys, each the hash of ``half_size`` minhashes.

    Every pair of one half-key from each collection is the key of one hash table. So ``n_halves ** 2`` tables
    cost ``2 * n_halves * half_size`` minhashes, whereas independent bands would cost ``n_halves`` times as many.
    """

    half_size: int
    n_halves: int

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss: float, half_size: int = 3
    ) -> "TensoredBands":
        """Return bands with the fewest half-keys that keep the false negative rate at ``similarity`` within ``max_miss``."""
        mismatch_prob = 1 - similarity**half_size
        return cls(
            half_size,
            (
                math.ceil(math.log(max_miss / 2) / math.log(mismatch_prob))
                if mismatch_prob
                else 1
            ),
        )

    def halves(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each shingle set's half-keys. The lowest bit of a half-key identifies its collection."""
        truncated = shingles.astype(np.uint32)
        seeds = mix64(
            np.arange(1, 2 * self.n_halves * self.half_size + 1, dtype=np.uint64)
        ).reshape(-1, self.half_size)
        half_keys = np.empty((len(offsets) - 1, len(seeds)), np.uint64)
        for key_idx, key_seeds in enumerate(seeds):
            key = key_seeds[:1]
            for multiplier in key_seeds.astype(np.uint32) | 1:
                key = mix64(
                    key
                    + reduce_segments(
                        np.minimum, truncated * multiplier, offsets, np.uint32
                    )
                )
            half_keys[:, key_idx] = key << 1 | key_idx % 2
        return half_keys.view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = TokenizedTexts(texts, LOWER_CASE)
    windows = np.split(
        words.window_hashes(width), lengths_to_offsets(words.window_counts(width))[1:-1]
    )
    sets = list(map(distinct, windows))
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        text = words.data[
            words.text_offsets[text_idx] : words.text_offsets[text_idx + 1]
        ].tobytes()
        sets[text_idx] = np.array(
            [xxhash.xxh3_64_intdigest(b" ".join(text.split()))], np.uint64
        )
    return sets


def signatures(width: int, bands: TensoredBands, texts: pa.Array) -> pa.StructArray:
    """Return a :data:`SIGNATURE_SCHEMA` struct per text: its shingle count, 128-bit shingle set hash and half-keys."""
    sets = build_shingle_sets(texts, width)
    sizes = np.array(list(map(len, sets)))
    return struct_array(
        n_shingles=sizes,
        set_key=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        halves=_to_list_array(
            bands.halves(np.concatenate(sets), lengths_to_offsets(sizes))
        ),
    )


def listings(width: int, texts: pa.Array) -> pa.StructArray:
    """Return a :data:`SHINGLE_LIST_SCHEMA` struct per text: its full shingle set and a 512-bit parity bitmap.

    Each bit is the parity of the shingle count in one hash bucket. The Hamming distance between two bitmaps is a
    lower bound on the size of the sets' symmetric difference.
    """
    sets = build_shingle_sets(texts, width)
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets).view(np.int64)
    n_bits = 64 * PARITY_WORDS
    counts = np.bincount(
        lengths_to_segment_ids(sizes) * n_bits + shingles % n_bits,
        minlength=len(sets) * n_bits,
    )
    parities = np.packbits(counts % 2).view(np.int64).reshape(len(sets), -1)
    return struct_array(
        shingles=pa.ListArray.from_arrays(lengths_to_offsets(sizes), shingles),
        parities=_to_list_array(parities),
    )


def are_similar(
    width: int, min_percent: int, firsts: pa.Array, seconds: pa.Array
) -> pa.Array:
    """Return whether the Jaccard similarity of each pair's full shingle sets is at least ``min_percent`` percent."""
    encoded = pa.concat_arrays([firsts, seconds]).dictionary_encode()
    sets = build_shingle_sets(encoded.dictionary, width)
    is_similar = []
    for left_idx, right_idx in encoded.indices.to_numpy().reshape(2, -1).T:
        n_common = len(
            np.intersect1d(sets[left_idx], sets[right_idx], assume_unique=True)
        )
        is_similar.append(
            100 * n_common
            >= min_percent * (len(sets[left_idx]) + len(sets[right_idx]) - n_common)
        )
    return pa.array(is_similar, pa.bool_())


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
