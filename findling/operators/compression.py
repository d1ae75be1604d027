"""A scalar-quantized index at about a quarter of the size: one byte per element instead of four."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findling.defaults import TOP_K
from findling.functions.matrices import from_binary, to_binary, to_vectors
from findling.functions.vectors import map_vectors
from findling.operators.search import top_k
from findling.sources.index import IndexSpec
from findling.sources.versioned import VersionedTable

ELEMENTS_PER_SCALE = 96
_MAX_QUANTIZED_VALUE = 127


class CompressedIndex:
    """Stores vectors as int8 with one float32 scale per 96 elements: 400 bytes at dimension 384.

    The same random rotation is first applied to vectors and queries. It preserves dot products but
    evens out element magnitudes, so the quantization error is about 0.6% of the vector's norm even if the
    original had one dominant element. The same bound applies to scores, relative to the product of the two norms.
    """

    def __init__(self, table: VersionedTable):
        self.table = table

    def rebuild(self, records: DataFrame, spec: IndexSpec) -> int:
        """Overwrite the index with valid records, quantizing each ``embedding`` into a binary ``code``."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((spec.dimension, spec.dimension))
        )
        code = map_vectors(
            lambda vectors: to_binary(_quantize(vectors @ rotation)), "binary"
        )
        properties = {**asdict(spec), "rotation": self.table.attach_matrix(rotation)}
        return self.table.overwrite(
            records.withColumn("code", code).drop("embedding"), properties
        )

    def search(self, queries: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return each query's top ``k`` records by ``estimated_score``, using only the quantized vectors."""
        snapshot = self.table.snapshot()
        rotation = self.table.attached_matrix(snapshot.properties["rotation"])
        dimension = len(rotation)
        rotated = map_vectors(
            lambda vectors: to_vectors(vectors @ rotation), "array<double>"
        )
        matches = top_k(
            self.table.read(snapshot.version).withColumnRenamed("code", "embedding"),
            queries.withColumn("embedding", rotated),
            k,
            decode=lambda codes: _dequantize(codes, dimension),
        )
        return matches.withColumnRenamed("score", "estimated_score")


def _quantize(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.maximum.reduceat(
        np.abs(vectors), np.arange(0, vectors.shape[1], ELEMENTS_PER_SCALE), axis=1
    )
    scales = (max_abs / _MAX_QUANTIZED_VALUE).astype("<f4")
    step_sizes = _expand_scales(np.where(scales > 0, scales, 1), vectors.shape[1])
    quantized = np.clip(
        np.rint(vectors / step_sizes), -_MAX_QUANTIZED_VALUE, _MAX_QUANTIZED_VALUE
    ).astype(np.int8)
    return np.hstack([quantized.view(np.uint8), scales.view(np.uint8)])


def _dequantize(codes: pa.ChunkedArray, dimension: int) -> np.ndarray:
    packed = from_binary(codes)
    scales = np.ascontiguousarray(packed[:, dimension:]).view("<f4")
    return packed[:, :dimension].view(np.int8) * _expand_scales(scales, dimension)


def _expand_scales(scales: np.ndarray, dimension: int) -> np.ndarray:
    return np.repeat(scales, ELEMENTS_PER_SCALE, axis=1)[:, :dimension]
