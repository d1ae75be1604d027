"""Convert vectors between Arrow columns and NumPy matrices within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from findling.defaults import SCORE_DECIMALS

# Decodes a vector column, in any representation, to a matrix with one row per vector.
DecodeFunction = Callable[[pa.ChunkedArray], np.ndarray]

# Vector operations need several times their input size in memory, so cap how many vectors a task processes at once.
VECTOR_BATCH_SIZE = 2048


def in_slices[Rows: (pa.Array, pa.Table)](rows: Rows) -> Iterator[Rows]:
    """Yield zero-copy slices of at most :data:`VECTOR_BATCH_SIZE` rows. Empty input yields one empty slice."""
    return (
        rows.slice(start, VECTOR_BATCH_SIZE)
        for start in range(0, max(len(rows), 1), VECTOR_BATCH_SIZE)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a column of equal-length vectors as a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(1, int)
    if vectors.null_count or lengths.min() != lengths.max():
        raise ValueError("vectors are missing or differ in length; validate them first")
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), lengths[0])
    )


def to_vectors(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.ListArray:
    """Convert matrix rows to a vector column, with nulls where ``null_mask`` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.reshape(-1)), mask=null_mask
    )


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to a binary column."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, np.uint8))
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, buffer]
    ).cast(pa.binary())


def from_binary(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty binary column of equal-length values to a byte matrix."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(values), -1)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot product of ``left`` and ``right`` in float64."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def row_lengths(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row in float64."""
    return np.sqrt(rowwise_dot(matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64. All-zero rows are left unchanged."""
    norms = row_lengths(matrix)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to ``SCORE_DECIMALS`` places, half away from zero as in SQL, and normalize -0.0 to 0.0."""
    scale = 10.0**SCORE_DECIMALS
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0
