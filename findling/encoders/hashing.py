"""Signed feature hashing (Weinberger et al., 2009): an encoder that needs no model."""

import functools
import hashlib
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from findling.defaults import BATCH_SIZE, DIMENSION
from findling.encoders.base import EncodeFunction, PortableEncoder
from findling.functions.matrices import DecodeFunction, normalize_rows
from findling.functions.text import tokenize


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts, with the index of each token's source text."""

    n_texts: int
    tokens: list[str]
    text_nos: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "TokenBatch":
        """Tokenize the texts into a single batch."""
        token_lists = [tokenize(text) for text in texts]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(tokens) for tokens in token_lists]
        )
        return cls(len(texts), list(chain.from_iterable(token_lists)), text_indices)


class HashEncoder(PortableEncoder):
    """Adds +1 or -1 per token to the bucket selected by its MD5 hash, then L2-normalizes the result.

    Matching is lexical rather than semantic: texts score highly when they share tokens.
    """

    def __init__(self, dimension: int = DIMENSION):
        self.dimension = dimension
        self.name = f"token-hash-{dimension}"

    def load(self) -> EncodeFunction:
        return lambda texts: normalize_rows(
            sum_hashed_tokens(TokenBatch.of(texts), self.dimension)
        )

    def embed_for_search(
        self, rows: DataFrame, text: str
    ) -> tuple[DataFrame, DecodeFunction]:
        """Defer encoding to the scoring task, since hashing a text is cheaper than transferring its vector."""

        def hash_texts(texts: pa.ChunkedArray) -> np.ndarray:
            return self._encode_column(self.load(), texts.combine_chunks(), BATCH_SIZE)

        return rows.withColumn("embedding", col(text)), hash_texts


def sum_hashed_tokens(
    batch: TokenBatch, dimension: int, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Sum the signed token weights by hash bucket for each text."""
    hashes = np.fromiter(map(_signed_hash, batch.tokens), np.int64, len(batch.tokens))
    flat_indices = batch.text_nos * dimension + (hashes >> 1) % dimension
    sums = np.bincount(
        flat_indices,
        weights * np.where(hashes & 1, -1.0, 1.0),
        batch.n_texts * dimension,
    )
    return sums.reshape(batch.n_texts, dimension)


@functools.lru_cache(maxsize=1 << 18)
def _signed_hash(token: str) -> int:
    """Return the first 33 bits of the token's MD5 hash: 32 for the bucket and the last for the sign."""
    return (
        int.from_bytes(hashlib.md5(token.encode(), usedforsecurity=False).digest()[:5])
        >> 7
    )
