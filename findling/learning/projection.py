"""Dimensionality reduction with principal component analysis (PCA)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findling.defaults import DIMENSION
from findling.functions.matrices import round_scores, rowwise_dot, to_vectors
from findling.functions.vectors import map_vectors
from findling.learning.totals import compute_moments
from findling.sources.index import IndexSpec, VectorIndex


@dataclass(frozen=True)
class Projection:
    """PCA model with a ``mean`` to subtract and orthonormal ``directions``, ordered by descending variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, records: DataFrame, n_components: int, dimension: int = DIMENSION
    ) -> "Projection":
        """Fit the projection on all valid records in a single scan."""
        _, mean, covariance = compute_moments(records, dimension)
        return cls(
            mean, np.linalg.eigh(covariance).eigenvectors.T[::-1][:n_components].copy()
        )

    def reduce_records(self, records: DataFrame) -> DataFrame:
        """Centre and project each ``embedding``, adding projected (``kept``) and residual (``lost``) squared norms."""

        def project(vectors: np.ndarray) -> pa.Array:
            centred = vectors - self.mean
            reduced = centred @ self.directions.T
            squared_norms = rowwise_dot(reduced, reduced)
            reconstruction_errors = np.maximum(
                rowwise_dot(centred, centred) - squared_norms, 0
            )
            columns = [
                to_vectors(reduced.astype(np.float32)),
                round_scores(squared_norms),
                round_scores(reconstruction_errors),
            ]
            return pa.StructArray.from_arrays(columns, ["embedding", "kept", "lost"])

        projected = records.withColumn(
            "_new",
            map_vectors(project, "embedding array<float>, kept double, lost double"),
        )
        return projected.select(*records.drop("embedding").columns, "_new.*")

    def reduce_queries(self, queries: DataFrame) -> DataFrame:
        """Project queries without centring them, since the records' mean shifts all of a query's scores equally."""
        reduced = map_vectors(
            lambda vectors: to_vectors(vectors @ self.directions.T), "array<double>"
        )
        return queries.withColumn("embedding", reduced)

    def save(self, index: VectorIndex, records: DataFrame) -> int:
        """Rebuild ``index`` from the projected records and attach the projection."""
        model = {
            "projection": index.table.attach_matrix(
                np.vstack([self.mean, self.directions])
            )
        }
        return index.rebuild(
            self.reduce_records(records), IndexSpec(len(self.directions), model=model)
        )

    @classmethod
    def load(cls, index: VectorIndex) -> "Projection":
        """Load the projection used to build ``index``. Queries against the index must use the same projection."""
        matrix = index.table.attached_matrix(index.spec().model["projection"])
        return cls(matrix[0], matrix[1:])
