"""Clustering of records by topic."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from findling.defaults import DIMENSION
from findling.errors import NotSettledError
from findling.functions.matrices import round_scores, rowwise_dot, to_vectors
from findling.functions.vectors import map_vectors
from findling.learning.kmeans import (
    MAX_ITERATIONS,
    find_nearest_centroids,
    run_iteration,
    squared_errors,
    train,
)

_SUBCLUSTERS_PER_CLUSTER = 3
_MIN_TRAINING_GAIN = 0.1


@dataclass(frozen=True)
class Clustering:
    """K-means model that assigns vectors to the nearest ``anchors`` entry; ``centres`` are the resulting means.

    The anchors are the centroids from the second-to-last iteration, so the two are nearly identical.
    """

    anchors: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        n_clusters: int,
        dimension: int = DIMENSION,
        max_unsettled: float = 0.015,
        max_passes: int = MAX_ITERATIONS,
    ) -> "Clustering":
        """Run k-means on all records until the fraction that changes cluster is at most ``max_unsettled``.

        Centroids are initialized by merging many subclusters down to ``n_clusters``. With plain seeding,
        k-means often gets stuck in a local optimum that splits one topic and merges two others.
        """
        subclusters = train(
            records,
            dimension,
            _SUBCLUSTERS_PER_CLUSTER * n_clusters,
            _MIN_TRAINING_GAIN,
        )
        previous_centroids = _merge_closest_clusters(
            subclusters.means[0], subclusters.sizes[0], n_clusters
        )[None]
        centroids = run_iteration(records, previous_centroids).means
        for _ in range(max_passes):
            result = run_iteration(records, centroids, previous=previous_centroids)
            if result.n_moved <= max_unsettled * result.sizes.sum():
                return cls(previous_centroids, centroids)
            previous_centroids = centroids
            centroids = result.means
        raise NotSettledError(f"the clusters had not settled after {max_passes} passes")

    def assign(self, records: DataFrame) -> DataFrame:
        """Add each record's ``cluster_no`` and its squared ``distance`` to that cluster's centroid."""

        def assign_batch(vectors: np.ndarray) -> pa.Array:
            codes = find_nearest_centroids(vectors, self.anchors)
            distances = round_scores(squared_errors(vectors, codes, self.centres))
            return pa.StructArray.from_arrays(
                [codes[:, 0].astype(np.int32), distances], ["cluster_no", "distance"]
            )

        assigned = records.withColumn(
            "_place", map_vectors(assign_batch, "cluster_no int, distance double")
        )
        return assigned.select(*records.columns, "_place.*")

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row of ``cluster_no`` and ``centre`` per cluster."""
        cluster_ids = np.arange(self.centres.shape[1], dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"cluster_no": cluster_ids, "centre": to_vectors(self.centres[0])})
        )


def _merge_closest_clusters(
    centroids: np.ndarray, sizes: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Repeatedly merge the two clusters whose union adds the least squared error (Ward, 1963)."""
    is_active = ~np.isnan(centroids[:, 0])
    centroids, sizes = np.nan_to_num(centroids), np.maximum(sizes, 1)
    costs = np.full((len(centroids), len(centroids)), np.inf)

    def update_costs(index: int) -> None:
        deltas = centroids - centroids[index]
        added_errors = rowwise_dot(deltas, deltas) / (1 / sizes + 1 / sizes[index])
        costs[index] = costs[:, index] = np.where(
            is_active & is_active[index], added_errors, np.inf
        )
        costs[index, index] = np.inf

    for cluster_id in range(len(centroids)):
        update_costs(cluster_id)
    while is_active.sum() > n_clusters:
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        centroids[target] = np.average(
            centroids[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        is_active[source] = False
        update_costs(target)
        update_costs(source)
    return centroids[is_active]
