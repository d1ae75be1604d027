"""Corpus-wide lookups for every word of a text, without shuffling a row per word.

Documents are hash-partitioned into blocks of bounded size. A block sends one message to each slice of the key space,
with all its keys for that slice packed into binary values. The responses are then cogrouped with the block. All
passes of a query reuse the same shuffle of the texts.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from findling.llm.arrays import (
    ArrowColumn,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from findling.llm.corpus import ROW_BYTES, group_evenly, text_bytes, nest_columns

MIN_BLOCK_BYTES = 8 << 20
MAX_BLOCK_BYTES = 128 << 20

# Target bytes of text per message. A block sends about as many messages as there are blocks in the corpus.
_TEXT_BYTES_PER_MESSAGE = 256


def choose_block_bytes(corpus_bytes: int, min_bytes: int = MIN_BLOCK_BYTES) -> int:
    """Choose a block size that keeps dozens of keys per message. A task needs about 15 times that much memory.

    Block and slice counts both grow with the corpus, so a fixed block size would degrade to shuffling a row per key.
    Above roughly 275 GB, block size therefore scales with the square root of corpus size. It does not affect results.
    """
    return min(
        MAX_BLOCK_BYTES,
        max(min_bytes, math.isqrt(_TEXT_BYTES_PER_MESSAGE * corpus_bytes)),
    )


class DocumentBlocks:
    """Documents partitioned into blocks of about ``block_bytes``, which defaults to :func:`choose_block_bytes`.

    Each pass receives a block's rows sorted by ``doc_id`` and ``text``.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int | None = None,
        min_default_bytes: int = MIN_BLOCK_BYTES,
    ):
        rows = nest_columns(docs)
        self.n_bytes = rows.agg(F.sum(text_bytes() + ROW_BYTES)).first()[0] or 1
        self.block_bytes = block_bytes or choose_block_bytes(
            self.n_bytes, min_default_bytes
        )
        self.count = math.ceil(self.n_bytes / self.block_bytes)
        self._rows = rows.select(
            pmod(xxhash64("doc_id"), self.count).cast("int").alias("block"), "*"
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self._by_block(self._rows).applyInArrow(
            lambda block: func(_sort_block(block)), schema
        )

    def meet(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with its ``responses`` and apply ``func`` to the pair."""
        cogrouped = self._by_block(self._rows).cogroup(self._by_block(responses))
        return cogrouped.applyInArrow(
            lambda block, block_responses: func(_sort_block(block), block_responses),
            schema,
        )

    def result_schema(self, ddl: str) -> StructType:
        """Return the output schema for a final pass: the caller's ``row`` followed by the columns in ``ddl``."""
        return StructType([self._rows.schema["row"], *StructType.fromDDL(ddl)])

    def _by_block(self, df: DataFrame) -> GroupedData:
        return group_evenly(df, "block", self.count)


def build_messages(
    block: pa.Table, slices: np.ndarray, **payload: pa.Array
) -> pa.Table:
    """Build one message row from ``block`` to each of the given slices."""
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(slices)),
            "slice": slices.astype(np.int64),
            **payload,
        }
    )


def encode_delta_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode non-empty ascending segments of 64-bit integers as varints, with seven data bits per byte."""
    values = values.view(np.uint64)
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[offsets[:-1]] = values[offsets[:-1]]
    widths = np.ones(len(deltas), np.uint8)
    for n_bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        widths += deltas >= 1 << n_bits
    byte_offsets = lengths_to_offsets(widths)
    buffer = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas > 127
        buffer[write_positions] = (
            deltas.astype(np.uint8) | has_more.view(np.uint8) * 128
        )
        pending = np.flatnonzero(has_more)
        deltas = deltas[pending] >> 7
        write_positions = write_positions[pending] + 1
    return to_binary(buffer, byte_offsets[offsets])


def decode_delta_varints(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by :func:`encode_delta_varints` into signed integer values and offsets."""
    buffer, byte_offsets = from_binary(column, np.uint8)
    end_positions = np.flatnonzero(buffer < 128)
    deltas = buffer[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    pending, n_read = np.flatnonzero(widths > 1), 1
    while len(pending):
        deltas[pending] = (
            deltas[pending] << 7 | buffer[end_positions[pending] - n_read] & 127
        )
        n_read += 1
        pending = pending[widths[pending] > n_read]
    offsets = np.searchsorted(end_positions, byte_offsets)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def pack_flags(flags: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Bit-pack segments of booleans, eight per byte."""
    byte_offsets = lengths_to_offsets((lengths + 7) // 8)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[concat_ranges(8 * byte_offsets[:-1], lengths)] = flags
    return to_binary(np.packbits(bits), byte_offsets)


def unpack_flags(column: ArrowColumn, lengths: np.ndarray) -> np.ndarray:
    """Unpack the booleans from a column written by :func:`pack_flags`."""
    buffer, byte_offsets = from_binary(column, np.uint8)
    return np.unpackbits(buffer).view(bool)[
        concat_ranges(8 * byte_offsets[:-1], lengths)
    ]


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
