"""Count 64-bit keys extracted from texts and look them up in a distributed table of any size."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from findling.llm.arrays import (
    ArrowColumn,
    distinct,
    from_binary,
    lengths_to_offsets,
    reduce_segments,
    run_offsets,
    to_binary,
)
from findling.llm.blocks import (
    DocumentBlocks,
    build_messages,
    encode_delta_varints,
    decode_delta_varints,
)
from findling.llm.corpus import select_texts
from findling.llm.words import iter_text_chunks

# Maps texts to a flat array of signed integer keys and the number of keys per text.
KeyFunction = Callable[[ArrowColumn], tuple[np.ndarray, np.ndarray]]

_MIN_BLOCK_BYTES = 16 << 20
_KEYS_IN_MEMORY = 1 << 20
_BLOCKS_PER_SLICE = 2
# A prime modulus, so keys that differ only in their high bytes are still distributed across slices.
_SPREAD = 1_000_000_007


def count_keys(docs: DataFrame, key_fn: KeyFunction) -> DataFrame:
    """Return each ``key`` in the texts with its ``count``, using map-side aggregation in bounded memory."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                buffered_counts.append(np.unique(key_fn(chunk)[0], return_counts=True))
                if sum(len(keys) for keys, _ in buffered_counts) > 2 * _KEYS_IN_MEMORY:
                    buffered_counts = [_merge_counts(buffered_counts)]
                    if len(buffered_counts[0][0]) > _KEYS_IN_MEMORY:
                        yield pa.record_batch(
                            list(buffered_counts.pop()), ["key", "count"]
                        )
        if buffered_counts:
            yield pa.record_batch(
                list(_merge_counts(buffered_counts)), ["key", "count"]
            )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "key long, count long")
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


class KeyLookup:
    """Looks up the keys of all texts, deduplicated per block, in a table of about ``n_table_rows`` rows."""

    def __init__(
        self,
        docs: DataFrame,
        key_fn: KeyFunction,
        n_table_rows: int,
        block_bytes: int | None = None,
    ):
        self._keys_of = key_fn
        self._blocks = DocumentBlocks(docs, block_bytes, _MIN_BLOCK_BYTES)
        n_slices = math.ceil(
            max(self._blocks.count / _BLOCKS_PER_SLICE, n_table_rows / _KEYS_IN_MEMORY)
        )
        self._slice = pmod("key", lit(_SPREAD)) % n_slices

        def build_requests(block: pa.Table) -> pa.Table:
            keys = distinct(
                np.concatenate(
                    [
                        distinct(key_fn(chunk)[0])
                        for chunk in iter_text_chunks(block["text"])
                    ]
                )
            )
            slices = keys % _SPREAD % n_slices
            order = np.sort(slices << 32 | np.arange(len(keys))) & 0xFFFFFFFF
            offsets = run_offsets(slices[order])
            return build_messages(
                block,
                slices[order[offsets[:-1]]],
                keys=encode_delta_varints(keys[order], offsets),
            )

        self._questions = self._blocks.apply(
            build_requests, "block int, slice long, keys binary"
        )

    def keys(self) -> DataFrame:
        """Return the distinct ``key`` values across all texts."""

        def deduplicate_keys(requests: pa.Table) -> pa.Table:
            return pa.table(
                {"key": distinct(decode_delta_varints(requests["keys"])[0])}
            )

        return self._questions.groupBy("slice").applyInArrow(
            deduplicate_keys, "key long"
        )

    def add_up(self, weights: DataFrame, default: float) -> DataFrame:
        """Sum key weights per document, returning the original ``row``, ``n_keys``, ``n_found`` and ``total``.

        ``weights`` has one ``weight`` per ``key``. Missing keys use ``default``.
        """
        key_fn = self._keys_of

        def lookup_weights(requests: pa.Table, weight_table: pa.Table) -> pa.Table:
            keys, offsets = decode_delta_varints(requests["keys"])
            indices = pd.Index(weight_table["key"].to_numpy()).get_indexer(keys)
            key_weights = np.append(weight_table["weight"].to_numpy(), np.nan)[indices]
            return requests.select(["block", "keys"]).append_column(
                "weights", to_binary(key_weights, offsets)
            )

        def sum_weights(block: pa.Table, responses: pa.Table) -> pa.Table:
            key_index = pd.Index(decode_delta_varints(responses["keys"])[0])
            parts = []
            values = from_binary(responses["weights"], np.float64)[0].copy()
            for keys, counts in map(key_fn, iter_text_chunks(block["text"])):
                key_weights = values[key_index.get_indexer(keys)]
                offsets = lengths_to_offsets(counts)
                missing = np.flatnonzero(np.isnan(key_weights))
                key_weights[missing] = default
                n_missing = np.diff(np.searchsorted(missing, offsets))
                parts.append(
                    (
                        counts,
                        counts - n_missing,
                        reduce_segments(np.add, key_weights, offsets, np.float64),
                    )
                )
            return pa.table(
                [block["row"], *map(np.concatenate, zip(*parts))],
                ["row", "n_keys", "n_found", "total"],
            )

        sliced_weights = weights.select(self._slice.alias("slice"), "key", "weight")
        cogrouped = self._questions.groupBy("slice").cogroup(
            sliced_weights.groupBy("slice")
        )
        responses = cogrouped.applyInArrow(
            lookup_weights, "block int, keys binary, weights binary"
        )
        return self._blocks.meet(
            responses,
            sum_weights,
            self._blocks.result_schema("n_keys long, n_found long, total double"),
        )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    codes, keys = pd.factorize(keys, size_hint=len(keys) // 4)
    return keys, np.bincount(codes, counts).astype(np.int64)
