"""Product quantization (Jegou et al., 2011): encoding each vector in a few bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findling.defaults import DIMENSION
from findling.functions.matrices import from_binary, round_scores, to_binary
from findling.functions.vectors import map_vectors
from findling.learning.kmeans import (
    find_nearest_centroids,
    run_iteration,
    squared_errors,
    train,
)
from findling.sources.versioned import VersionedTable

ENTRIES_PER_CODEBOOK = 256


@dataclass(frozen=True)
class ProductQuantizer:
    """Encodes each subvector as a one-byte index into that subvector's codebook.

    A subvector's code is the index of its nearest ``anchors`` entry. ``codebooks`` hold the decoded
    values: the mean of all subvectors assigned to each code.
    """

    anchors: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        n_subvectors: int,
        dimension: int = DIMENSION,
        min_gain: float = 0.02,
    ) -> "ProductQuantizer":
        """Train on all records until an iteration's relative error reduction falls below ``min_gain``."""
        if dimension % n_subvectors:
            raise ValueError(
                f"{dimension} elements cannot be cut into {n_subvectors} equal slices"
            )
        centroids = train(
            records, dimension, ENTRIES_PER_CODEBOOK, min_gain, n_subvectors
        ).means
        return cls(centroids, run_iteration(records, centroids).means)

    def encode(self, records: DataFrame) -> DataFrame:
        """Replace each ``embedding`` with its binary ``code`` and the ``squared_error`` of its reconstruction."""

        def encode_batch(vectors: np.ndarray) -> pa.Array:
            codes = find_nearest_centroids(vectors, self.anchors)
            errors = round_scores(squared_errors(vectors, codes, self.codebooks))
            return pa.StructArray.from_arrays(
                [to_binary(codes), errors], ["code", "squared_error"]
            )

        encoded = records.withColumn(
            "_coded", map_vectors(encode_batch, "code binary, squared_error double")
        )
        return encoded.select(*records.drop("embedding").columns, "_coded.*")

    def decode(self, codes: pa.ChunkedArray) -> np.ndarray:
        """Reconstruct vectors from their codes. Pass this method to ``top_k`` to search a quantized index."""
        return self.codebooks[
            np.arange(len(self.codebooks)), from_binary(codes)
        ].reshape(len(codes), -1)

    def save(self, table: VersionedTable, records: DataFrame) -> int:
        """Overwrite ``table`` with the encoded records and attach the codebooks."""
        entries = np.concatenate([self.anchors, self.codebooks]).reshape(
            -1, self.anchors.shape[-1]
        )
        return table.overwrite(
            self.encode(records), {"codebooks": table.attach_matrix(entries)}
        )

    @classmethod
    def load(cls, table: VersionedTable) -> "ProductQuantizer":
        """Load the quantizer used to encode the latest version of ``table``."""
        entries = table.attached_matrix(table.snapshot().properties["codebooks"])
        return cls(*entries.reshape(2, -1, ENTRIES_PER_CODEBOOK, entries.shape[-1]))
