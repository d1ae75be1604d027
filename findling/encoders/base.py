"""Base classes and shared helpers for encoders."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from findling.defaults import BATCH_SIZE
from findling.functions.matrices import DecodeFunction, to_matrix, to_vectors

EncodeFunction = Callable[[list[str]], np.ndarray]


class Encoder(ABC):
    """Maps texts to embeddings. Two encoders share a ``name`` only if their embeddings are comparable."""

    name: str
    dimension: int

    @abstractmethod
    def embed(
        self, rows: DataFrame, text: Column | str, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        """Add an ``embedding`` column with the float32 vector of the full text, or null if the text is null."""

    def embed_for_search(
        self, rows: DataFrame, text: str
    ) -> tuple[DataFrame, DecodeFunction]:
        """Like :meth:`embed`, but for embeddings that are only scored and never persisted.

        The ``embedding`` column may use any representation that the returned function decodes to a matrix.
        """
        return self.embed(rows, text), to_matrix


class PortableEncoder(Encoder):
    """A picklable encoder that each task loads. Subclass it to use a custom model."""

    @abstractmethod
    def load(self) -> EncodeFunction:
        """Return a function that encodes a batch as a matrix with one row per text. Called once per task."""

    def embed(
        self, rows: DataFrame, text: Column | str, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        validate_batch_size(batch_size)

        @arrow_udf("array<float>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.load()
            for texts in batches:
                yield to_vectors(
                    self._encode_column(encode, texts, batch_size), texts.is_null()
                )

        return rows.withColumn("embedding", encode_texts(text))

    def _encode_column(
        self, encode: EncodeFunction, texts: pa.Array, batch_size: int
    ) -> np.ndarray:
        """Return one float32 row per text, deduplicating so that each distinct text is encoded only once."""
        dict_array = texts.fill_null("").dictionary_encode()
        batches = iter_text_batches(dict_array.dictionary, batch_size)
        vectors = np.concatenate([encode(batch) for batch in batches], dtype=np.float32)
        if vectors.shape != (len(dict_array.dictionary), self.dimension):
            raise ValueError(
                f"{self.name} declares {self.dimension} dimensions but gave {vectors.shape}"
            )
        return vectors[dict_array.indices.to_numpy()]


def validate_batch_size(batch_size: int) -> None:
    """Raise ``ValueError`` if the batch size is not positive."""
    if batch_size < 1:
        raise ValueError(f"batch size must be positive, not {batch_size}")


def iter_text_batches(texts: pa.Array, batch_size: int) -> Iterator[list[str]]:
    """Yield lists of at most ``batch_size`` strings from an Arrow column, replacing nulls with empty strings."""
    strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(strings), batch_size):
        yield strings[start : start + batch_size]
