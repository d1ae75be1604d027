"""Lloyd's k-means over a table of vectors, for whole vectors or for many subvectors at once.

Centroids have the shape (subvectors, centroids per subvector, subvector width). One scan covers all
subvectors, which product quantization needs and MLlib's k-means does not support. Each iteration is a
Spark job that returns only the sum and the size of each cluster.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, lit, log, log2, try_divide, xxhash64

from findling.errors import NotSettledError
from findling.functions.matrices import rowwise_dot, to_matrix
from findling.functions.vectors import map_vectors
from findling.learning.totals import sum_over_vectors
from findling.runtime import max_broadcast_bytes, coalesce_scan

# A shape-preserving transform applied to stored vectors before clustering.
VectorTransform = Callable[[np.ndarray], np.ndarray]

MAX_ITERATIONS = 100
_SEEDING_ROUNDS = 2
_MIN_SEEDS_PER_ROUND = 256
_VECTOR_BATCH_SIZE = 512
_ROUNDING_ERROR = 1e-9
_FLOAT_BYTES = 4


class IterationResult(NamedTuple):
    """The result of assigning every record to its nearest centroids."""

    means: np.ndarray
    sizes: np.ndarray
    squared_error: float
    n_moved: int


def train(
    records: DataFrame,
    dimension: int,
    n_centroids: int,
    min_gain: float,
    n_subvectors: int = 1,
    max_passes: int = MAX_ITERATIONS,
    view: VectorTransform = np.asarray,
) -> IterationResult:
    """Iterate on all valid records until the relative error reduction is below ``min_gain``; return the last result.

    Centroids without a distinct seed are NaN, and no vector is ever assigned to them.
    The ``view`` transform runs within each iteration, so its output is neither stored nor sent back to Spark.
    """
    rng = np.random.default_rng(0)
    seeds = _sample_seeds(records, dimension, n_centroids, view)
    centroids = np.stack(
        [
            _init_kmeans_plus_plus(subvectors, n_centroids, rng)
            for subvectors in np.split(seeds, n_subvectors, axis=1)
        ]
    )
    previous_error = math.inf
    for _ in range(max_passes):
        result = run_iteration(records, centroids, view=view)
        centroids = result.means
        error = result.squared_error
        if min(error, previous_error - error) <= min_gain * error + _ROUNDING_ERROR:
            return result
        previous_error = error
    raise NotSettledError(
        f"k-means was still gaining more than {min_gain:.0%} a pass after {max_passes} passes"
    )


def run_iteration(
    records: DataFrame,
    centroids: np.ndarray,
    previous: np.ndarray | None = None,
    view: VectorTransform = np.asarray,
) -> IterationResult:
    """Run one k-means iteration in a single scan. Given ``previous`` centroids, also count reassigned records."""
    n_subvectors, n_centroids, width = centroids.shape

    def compute_batch_stats(raw_vectors: np.ndarray) -> np.ndarray:
        vectors = view(raw_vectors)
        codes = find_nearest_centroids(vectors, centroids)
        n_moved = (
            0
            if previous is None
            else (codes != find_nearest_centroids(vectors, previous)).any(axis=1).sum()
        )
        return np.append(
            _compute_cluster_totals(vectors, codes, n_centroids),
            [rowwise_dot(vectors, vectors).sum(), n_moved],
        )

    stats = sum_over_vectors(
        records, compute_batch_stats, n_subvectors * n_centroids * (width + 1) + 2
    )
    sum_of_squares, n_moved = stats[-2:]
    sums, sizes = np.split(
        stats[:-2].reshape(n_subvectors, n_centroids, width + 1), [width], axis=2
    )
    # Empty clusters keep their current centroid.
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return IterationResult(
        means, sizes[..., 0], sum_of_squares - np.nansum(means * sums), int(n_moved)
    )


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each subvector of each vector."""
    n_subvectors = len(centroids)
    codes = np.empty((len(vectors), n_subvectors), np.int64)
    # The nearest centroid c maximizes x.c - c.c / 2. Appending a 1 to x makes this a single matrix product.
    biases = np.nan_to_num(
        -(centroids**2).sum(axis=2, keepdims=True) / 2,
        nan=np.finfo(centroids.dtype).min,
    )
    weights = np.concatenate(
        [np.nan_to_num(centroids), biases], axis=2, dtype=np.float64
    )
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        rows = slice(start, start + _VECTOR_BATCH_SIZE)
        augmented = _append_ones(vectors[rows], n_subvectors)
        for subvector_index in range(n_subvectors):
            codes[rows, subvector_index] = (
                augmented[:, subvector_index] @ weights[subvector_index].T
            ).argmax(axis=1)
    return codes


def squared_errors(
    vectors: np.ndarray, codes: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return each vector's squared distance to the concatenation of its assigned centroids."""
    residuals = vectors - centroids[np.arange(len(centroids)), codes].reshape(
        vectors.shape
    )
    return rowwise_dot(residuals, residuals)


def _append_ones(vectors: np.ndarray, n_subvectors: int) -> np.ndarray:
    """Split vectors into float64 subvectors and append a 1 to each."""
    subvectors = vectors.reshape(len(vectors), n_subvectors, -1)
    return np.concatenate(
        [subvectors, np.ones((len(vectors), n_subvectors, 1))], axis=2
    )


def _compute_cluster_totals(
    vectors: np.ndarray, codes: np.ndarray, n_centroids: int
) -> np.ndarray:
    """Return the sum of each centroid's assigned subvectors, followed by their count."""
    augmented = _append_ones(vectors, codes.shape[1])
    _, n_subvectors, width = augmented.shape
    centroid_indices = codes + np.arange(n_subvectors) * n_centroids
    flat_indices = centroid_indices[..., None] * width + np.arange(width)
    totals = np.bincount(
        flat_indices.ravel(), augmented.ravel(), n_subvectors * n_centroids * width
    )
    return totals.reshape(n_subvectors, n_centroids, width)


def _sample_seeds(
    records: DataFrame, dimension: int, n_centroids: int, view: VectorTransform
) -> np.ndarray:
    """Sample several candidates per centroid from all records, in rounds as in k-means|| (Bahmani et al., 2012).

    Records are weighted by squared distance to the existing candidates, so a small, distant cluster is found
    even among many duplicates. Randomness comes from a hash of the id, so retries are deterministic.
    An empty table returns a single zero vector.
    """
    records = coalesce_scan(records)
    n_samples = max(_MIN_SEEDS_PER_ROUND, 2 * n_centroids)
    shuffle_bytes = (
        records.rdd.getNumPartitions() * n_samples * dimension * _FLOAT_BYTES
    )
    seeds = np.empty((0, dimension), np.float32)
    for round_index in range(_SEEDING_ROUNDS):

        def compute_distances(
            raw_vectors: np.ndarray, current_seeds: np.ndarray = seeds[None]
        ) -> pa.Array:
            vectors = view(raw_vectors)
            return pa.array(
                squared_errors(
                    vectors,
                    find_nearest_centroids(vectors, current_seeds),
                    current_seeds,
                )
            )

        weight = map_vectors(compute_distances, "double") if len(seeds) else lit(1.0)
        exponential_draw = -log(xxhash64("id", lit(round_index)) / 2.0**64 + 0.5)
        candidates = records.select(
            "embedding", try_divide(weight, exponential_draw).alias("priority")
        )
        # Without a priority threshold, every task shuffles its local top vectors to the single global-limit task.
        if shuffle_bytes > max_broadcast_bytes(records.sparkSession):
            candidates = _filter_by_priority(candidates, n_samples)
        sampled = (
            candidates.orderBy(desc("priority"))
            .limit(n_samples)
            .toArrow()
            .filter(pc.field("priority") > 0)
        )
        if not len(sampled):
            break
        seeds = np.vstack([seeds, view(to_matrix(sampled["embedding"]))])
    return seeds if len(seeds) else np.zeros((1, dimension), np.float32)


def _filter_by_priority(candidates: DataFrame, n_samples: int) -> DataFrame:
    """Filter by the highest power-of-two ``priority`` threshold that keeps at least ``n_samples`` candidates.

    Halving the threshold at most doubles a record's chance of passing, so at most about twice that many remain.
    """
    exponent = floor(log2("priority"))
    min_exponent = 0
    n_above = 0
    counts = dict(candidates.groupBy(exponent).count().collect())
    for min_exponent in sorted(counts.keys() - {None}, reverse=True):
        n_above += counts[min_exponent]
        if n_above >= n_samples:
            break
    return candidates.filter(exponent >= min_exponent)


def _init_kmeans_plus_plus(
    seeds: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ initialization in growing batches, weighting seeds by squared distance to the nearest centroid."""
    centroids = new_centroids = seeds[:1].astype(np.float64)
    distances = np.full(len(seeds), np.inf)
    while len(centroids) < n_centroids:
        distances = np.minimum(
            distances,
            squared_errors(
                seeds,
                find_nearest_centroids(seeds, new_centroids[None]),
                new_centroids[None],
            ),
        )
        n_new = min(
            1 + len(centroids) // 2,
            n_centroids - len(centroids),
            np.count_nonzero(distances),
        )
        if not n_new:
            break
        sampled_indices = rng.choice(
            len(seeds), n_new, replace=False, p=distances / distances.sum()
        )
        new_centroids = np.unique(seeds[sampled_indices], axis=0).astype(np.float64)
        centroids = np.vstack([centroids, new_centroids])
    return np.pad(
        centroids, ((0, n_centroids - len(centroids)), (0, 0)), constant_values=np.nan
    )
