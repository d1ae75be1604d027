"""Partitioning of the vector space into cells, so that a search only needs to probe a few of them."""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from findling.functions.matrices import rowwise_dot, to_vectors, normalize_rows
from findling.functions.vectors import map_vectors
from findling.learning.kmeans import VectorTransform, find_nearest_centroids, train
from findling.runtime import task_count

log = logging.getLogger(__name__)

_MIN_TRAINING_GAIN = 0.1
_SCORES_PER_BATCH = 1 << 21
_EXTRA_CENTROIDS = 3
_POOLING_PARTNERS = 32


@dataclass(frozen=True)
class CellRouter:
    """Two-level coarse quantizer: each cell's direction is one of the ``centres`` plus one of the ``offsets``.

    This follows Babenko and Lempitsky (2016). For n records there are n^0.4 centroids and n^0.2 offsets,
    so a cell holds about n^0.4 records, and the model is only 33 MB even for 68 billion records.
    """

    centres: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, records: DataFrame, n_records: int, dimension: int) -> "CellRouter":
        """Fit the centroids on all records, then fit the offsets on their residuals."""
        centroids = _fit_points(records, dimension, n_records**0.4)

        def compute_residuals(vectors: np.ndarray) -> np.ndarray:
            return (
                vectors
                - centroids[find_nearest_centroids(vectors, centroids[None])[:, 0]]
            )

        router = cls(
            centroids,
            _fit_points(records, dimension, n_records**0.2, compute_residuals),
        )
        log.info("%d records in %d cells", n_records, router.n_cells)
        return router

    @property
    def n_cells(self) -> int:
        """The total number of cells."""
        return len(self.centres) * len(self.offsets)

    def nearest_cells(self, n_cells: int) -> Column:
        """Return the ids of the cells nearest to each row's ``embedding``, nearest first."""
        k = min(n_cells, self.n_cells)
        return map_vectors(
            lambda vectors: to_vectors(self._nearest(vectors, k)), "array<int>"
        )

    def file_by_cell(self, records: DataFrame, n_records: int) -> DataFrame:
        """Add each record's ``cell``, then range-partition and sort by it so that readers can skip files.

        Partition boundaries follow the actual record distribution, and skewed cells are split by id.
        """
        assigned = records.withColumn("cell", self.nearest_cells(1)[0])
        partitioned = assigned.repartitionByRange(
            task_count(records.sparkSession, n_records), "cell", "id"
        )
        return partitioned.sortWithinPartitions("cell")

    def pool_cells(
        self, cells: np.ndarray, counts: np.ndarray, capacity: int
    ) -> np.ndarray:
        """Group nearby cells and return every cell's pool id, given the record counts of the non-empty ``cells``.

        Centroids are merged, closest first, while their combined record count fits ``capacity``. A centroid
        over capacity is split at cell boundaries, so only a single oversized cell can produce a larger pool.
        """
        sizes = np.zeros((len(self.centres), len(self.offsets)), np.int64)
        sizes.flat[cells] = counts
        groups = np.arange(len(sizes))
        totals = sizes.sum(axis=1)
        for pair in self._close_centres():
            target, source = groups[pair]
            if target != source and totals[target] + totals[source] <= capacity:
                groups[groups == source] = target
                totals[target] += totals[source]

        starts_new_pool = np.zeros(sizes.shape, bool)
        pool_sizes = sizes[:, 0]
        for offset_index in range(1, len(self.offsets)):
            starts_new_pool[:, offset_index] = (
                pool_sizes + sizes[:, offset_index] > capacity
            )
            pool_sizes = (
                np.where(starts_new_pool[:, offset_index], 0, pool_sizes)
                + sizes[:, offset_index]
            )
        return (
            groups[:, None] * len(self.offsets) + starts_new_pool.cumsum(axis=1)
        ).ravel()

    def _close_centres(self) -> np.ndarray:
        """Return index pairs of each centroid and its nearest neighbours, sorted by ascending angle."""
        directions = normalize_rows(self.centres)
        k = min(_POOLING_PARTNERS, len(self.centres))
        neighbours, similarities = [], []
        for batch in np.array_split(
            directions, 1 + len(directions) ** 2 // _SCORES_PER_BATCH
        ):
            dots = batch @ directions.T
            neighbours.append(_top_k_indices(dots, k))
            similarities.append(np.take_along_axis(dots, neighbours[-1], 1))
        order = np.argsort(-np.concatenate(similarities), axis=None, kind="stable")
        return np.column_stack([order // k, np.concatenate(neighbours).flat[order]])

    def _nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's top ``k`` cells by cosine similarity, among the cells of its nearest centroids."""
        centroids = self.centres
        offsets = self.offsets
        n_offsets = len(self.offsets)
        centroid_norms = _lengths(rowwise_dot(centroids, centroids))
        cell_norms = _lengths(self._squared_cell_lengths())
        n_candidates = min(len(centroids), k + _EXTRA_CENTROIDS)
        n_scores = len(vectors) * (len(centroids) + n_candidates * n_offsets)

        cell_ids = []
        for batch in np.array_split(vectors, 1 + n_scores // _SCORES_PER_BATCH):
            centroid_dots = batch @ centroids.T
            candidates = _top_k_indices(centroid_dots / centroid_norms, n_candidates)
            # The dot product with a cell is the sum of the dot products with its centroid and its offset.
            dots = (
                np.take_along_axis(centroid_dots, candidates, 1)[:, :, None]
                + (batch @ offsets.T)[:, None, :]
            )
            similarities = (dots / cell_norms[candidates]).reshape(
                len(batch), n_candidates * n_offsets
            )
            candidate_indices, offset_indices = np.divmod(
                _top_k_indices(similarities, k), n_offsets
            )
            cell_ids.append(
                np.take_along_axis(candidates, candidate_indices, 1) * n_offsets
                + offset_indices
            )
        return np.concatenate(cell_ids).astype(np.int32)

    def _squared_cell_lengths(self) -> np.ndarray:
        """Return the squared norm of every sum of a centroid and an offset."""
        squared_norms = 2 * self.centres @ self.offsets.T
        squared_norms += rowwise_dot(self.centres, self.centres)[:, None]
        squared_norms += rowwise_dot(self.offsets, self.offsets)
        return squared_norms


def _fit_points(
    records: DataFrame,
    dimension: int,
    n_centroids: float,
    view: VectorTransform = np.asarray,
) -> np.ndarray:
    centroids = train(
        records,
        dimension,
        max(1, math.ceil(n_centroids)),
        _MIN_TRAINING_GAIN,
        view=view,
    ).means[0]
    return centroids[~np.isnan(centroids[:, 0])].astype(np.float32)


def _lengths(squared_norms: np.ndarray) -> np.ndarray:
    """Convert squared norms to norms, replacing 0 with 1 to avoid division by zero."""
    return np.sqrt(np.where(squared_norms > 0, squared_norms, 1))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, highest first."""
    top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    return np.take_along_axis(
        top_indices,
        np.lexsort((top_indices, -np.take_along_axis(scores, top_indices, 1))),
        1,
    )
