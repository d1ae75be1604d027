"""Fixed-size aggregate statistics over a table of vectors."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findling.functions.matrices import in_slices, to_matrix
from findling.runtime import max_broadcast_bytes, coalesce_scan

_VALUES_PER_CHUNK = 1 << 12


class Moments(NamedTuple):
    """The count, mean and covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def sum_over_vectors(
    records: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``statistic``, which maps a matrix of embeddings to ``size`` values, over all records.

    Each task emits one partial sum. If together they exceed the broadcast limit, they are merged chunk by chunk
    across reducers, so the driver collects only ``size`` values regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for vectors in in_slices(batch["embedding"]):
                total += statistic(to_matrix(vectors))
        chunks = (
            (start, total[start : start + _VALUES_PER_CHUNK])
            for start in range(0, size, _VALUES_PER_CHUNK)
        )
        yield _to_record_batch((start, chunk) for start, chunk in chunks if chunk.any())

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, buffer in zip(*batch.to_pydict().values()):
                totals[start] = totals.get(start, 0) + np.frombuffer(buffer)
        yield _to_record_batch(totals.items())

    schema = "start bigint, numbers binary"
    partial_sums = coalesce_scan(records.select("embedding")).mapInArrow(
        sum_partition, schema
    )
    total = np.zeros(size)
    if partial_sums.rdd.getNumPartitions() * total.nbytes > max_broadcast_bytes(
        records.sparkSession
    ):
        partial_sums = partial_sums.repartition("start").mapInArrow(
            merge_partial_sums, schema
        )
    for start, buffer in partial_sums.collect():
        total[start : start + _VALUES_PER_CHUNK] += np.frombuffer(buffer)
    return total


def compute_moments(records: DataFrame, dimension: int) -> Moments:
    """Compute the count, mean and covariance of all embeddings in a single scan."""

    def compute_gram_matrix(vectors: np.ndarray) -> np.ndarray:
        augmented = np.hstack([vectors, np.ones((len(vectors), 1))])
        return (augmented.T @ augmented).ravel()

    totals = sum_over_vectors(
        records, compute_gram_matrix, (dimension + 1) ** 2
    ).reshape(dimension + 1, -1)
    count = int(totals[-1, -1])
    averages = totals / max(count, 1)
    return Moments(
        count,
        averages[-1, :-1],
        averages[:-1, :-1] - np.outer(averages[-1, :-1], averages[-1, :-1]),
    )


def _to_record_batch(chunks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    rows = [{"start": start, "numbers": values.tobytes()} for start, values in chunks]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"start": pa.int64(), "numbers": pa.binary()})
    )
