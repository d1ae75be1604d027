"""Expressions over vector columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat_ws, expr, lit, when, xxhash64

from findling.defaults import DIMENSION
from findling.functions.matrices import (
    in_slices,
    round_scores,
    rowwise_dot,
    row_lengths,
    to_matrix,
)

# Always true. The lambda excludes its operator from whole-stage codegen, so that operator's vector
# loops are compiled as separate small methods. Inside one large generated method they would run
# several times slower for the first few seconds of every stage.
_CODEGEN_BARRIER = "forall(array(true), always -> always)"


def has_finite_elements(vector: str = "embedding") -> Column:
    """Check that the vector is non-empty and has no null, NaN or infinite elements."""
    # Spark orders NaN above all numbers, and array_contains returns null if there is no match and the array has a null.
    is_finite = f"array_max({vector}) < float('Inf') AND NOT array_contains({vector}, float('-Inf'))"
    return expr(f"({is_finite} AND {_CODEGEN_BARRIER}) IS TRUE")


def is_valid_vector(vector: str = "embedding", dimension: int = DIMENSION) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite. Never returns null."""
    return expr(f"array_size({vector}) <=> {dimension}") & has_finite_elements(vector)


def fingerprint(*columns: str) -> Column:
    """Compute a 128-bit hash of vectors and other columns, for grouping rows without shuffling the vectors."""
    hashes = xxhash64(*columns), xxhash64(lit(1), *columns)
    return when(expr(_CODEGEN_BARRIER), concat_ws(":", *hashes))


def checksum(vector: Column | str = "embedding") -> Column:
    """Compute a checksum for comparing stored vectors: the sum of each element times its one-based index."""
    return _compute_vector_metric(
        "checksum",
        lambda rows: np.einsum("ij,j->i", rows, np.arange(1.0, rows.shape[1] + 1)),
        vector,
    )


def vector_length(vector: Column | str = "embedding") -> Column:
    """Compute the Euclidean (L2) norm."""
    return _compute_vector_metric("vector_length", row_lengths, vector)


def pair_score(left: Column | str, right: Column | str) -> Column:
    """Compute the row-wise dot product of two vector columns, rounded the same way as search scores."""
    return _compute_vector_metric(
        "pair_score", lambda a, b: round_scores(rowwise_dot(a, b)), left, right
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the row-wise Euclidean distance between two vector columns."""
    return _compute_vector_metric(
        "distance", lambda a, b: row_lengths(a.astype(np.float64) - b), left, right
    )


def nonzero_elements(vector: str = "embedding") -> Column:
    """Convert a valid vector to sparse form: an array of structs with zero-based ``element_no`` and ``element``."""

    def to_sparse(vectors: np.ndarray) -> pa.Array:
        rows, element_indices = np.divmod(
            np.flatnonzero(vectors != 0), vectors.shape[1]
        )
        entries = pa.StructArray.from_arrays(
            [element_indices.astype(np.int32), vectors[rows, element_indices]],
            ["element_no", "element"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(vectors) + 1)), entries
        )

    return map_vectors(
        to_sparse, "array<struct<element_no: int, element: float>>", vector
    )


def map_vectors(
    func: Callable[[np.ndarray], pa.Array], result_type: str, vector: str = "embedding"
) -> Column:
    """Apply ``func`` to a column of valid vectors, batched into matrices of bounded size."""

    @arrow_udf(result_type)
    def apply_in_batches(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(to_matrix(batch)) for batch in in_slices(vectors)]
        )

    return apply_in_batches(vector)


def _compute_vector_metric(
    name: str, metric_func: Callable[..., np.ndarray], *vectors: Column | str
) -> Column:
    """Compute a double-valued metric over vector columns, returning null where any input is null.

    Batches are processed in NumPy because Spark has no compiled vector arithmetic, and ``aggregate``
    over ``zip_with`` builds a boxed array for every row.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        not_null = np.logical_and.reduce(
            [np.asarray(column.is_valid()) for column in columns]
        )
        if not not_null.all():
            columns = [column.filter(not_null) for column in columns]
        values = np.zeros(len(not_null))
        values[not_null] = metric_func(*map(to_matrix, columns))
        return pa.array(values, mask=~not_null)

    apply.__name__ = name
    return arrow_udf(apply, "double")(*vectors)
