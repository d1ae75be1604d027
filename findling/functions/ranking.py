"""Top-k ranking of a block of records against a block of queries within a task.

This is the partial aggregation step of a search: it reduces a score matrix to the top candidates before
the shuffle. Matches are ordered by double-precision dot product rounded to six decimals, then by id.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findling.defaults import SCORE_DECIMALS
from findling.functions.matrices import (
    VECTOR_BATCH_SIZE,
    round_scores,
    rowwise_dot,
    row_lengths,
)

_SCORES_PER_BATCH = 1 << 21
_FLOAT32_PRECISION = 2.0**-24
_MAX_FLOAT32_NORM = 1e15
# Above this fraction of candidates, scoring a whole row in float64 is cheaper than scoring pairs individually.
_MAX_PREFILTER_FRACTION = 1 / 32
_MIN_PREFILTER_RECORDS = 128
# Posting lists are faster than a matrix product when pairs share fewer non-zero elements than this on average.
_MAX_SHARED_ELEMENTS = 0.5

ALL_ROWS = slice(None)
# Row indices of the queries and records to compare within a block.
QueryRecordSelection = tuple[np.ndarray | slice, np.ndarray | slice]


class ScoredPairs(NamedTuple):
    """Parallel arrays of query row indices, record row indices and scores."""

    query_rows: np.ndarray
    record_rows: np.ndarray
    scores: np.ndarray


class TopKAccumulator:
    """Accumulates the top-k matches for each query across blocks of records."""

    def __init__(
        self,
        queries: np.ndarray,
        limits: np.ndarray | int,
        distinct_by: str | None = None,
    ):
        self._queries = queries
        self._limits = np.broadcast_to(limits, len(queries)).astype(np.int64)
        self._distinct_by = distinct_by
        # Per-query score thresholds: once a query has k matches, anything below its k-th score can be pruned.
        self.floors = np.full(len(queries), -np.inf)
        self._best: list[pa.Table] = []

    def add(
        self,
        records: pa.Table,
        vectors: np.ndarray,
        selections: Iterable[QueryRecordSelection] | None = None,
    ) -> None:
        """Rank a block that is sorted by ``id``. If ``selections`` is None, compare all query-record pairs."""
        group_ids = (
            _encode_group_ids(records[self._distinct_by]) if self._distinct_by else None
        )
        pair_batches = []
        for query_sel, record_sel in (
            [(ALL_ROWS, ALL_ROWS)] if selections is None else selections
        ):
            query_rows = np.arange(len(self._queries))[query_sel]
            record_rows = np.arange(len(vectors))[record_sel]
            limits = self._limits[query_sel]
            min_scores = self.floors[query_sel]
            selected_groups = None if group_ids is None else group_ids[record_sel]
            for pairs in generate_candidate_pairs(
                self._queries[query_sel],
                vectors[record_sel],
                limits,
                min_scores,
                selected_groups,
            ):
                pair_batches.append(
                    ScoredPairs(
                        query_rows[pairs.query_rows],
                        record_rows[pairs.record_rows],
                        pairs.scores,
                    )
                )
                self._raise_floors(pair_batches[-1])
        if pair_batches:
            pairs = ScoredPairs(*map(np.concatenate, zip(*pair_batches)))
            candidates = records.take(pairs.record_rows).append_column(
                "query_row", [pairs.query_rows]
            )
            self._keep_best(
                pa.concat_tables(
                    [*self._best, candidates.append_column("score", [pairs.scores])]
                )
            )

    def results(self) -> Iterator[pa.Table]:
        """Return the top-k records, each with its ``query_row`` and ``score``."""
        return iter(self._best)

    def _raise_floors(self, pairs: ScoredPairs) -> None:
        """Raise the score threshold of each query with at least k matches in ``pairs``, to prune later candidates."""
        starts = np.flatnonzero(np.diff(pairs.query_rows, prepend=-1))
        rows = pairs.query_rows[starts]
        min_scores = np.minimum.reduceat(pairs.scores, starts)
        is_full = np.diff(starts, append=len(pairs.scores)) >= self._limits[rows]
        self.floors[rows[is_full]] = min_scores[is_full]

    def _keep_best(self, matches: pa.Table) -> None:
        sort_keys = [
            ("query_row", "ascending"),
            ("score", "descending"),
            ("id", "ascending"),
        ]
        matches = matches.combine_chunks()
        order = pc.sort_indices(matches, sort_keys).to_numpy()
        query_rows = matches["query_row"].to_numpy()
        if self._distinct_by:
            dedup_keys = query_rows * len(matches) + _encode_group_ids(
                matches[self._distinct_by]
            )
            _, first_indices = np.unique(dedup_keys[order], return_index=True)
            order = order[np.sort(first_indices)]
        query_rows = query_rows[order]
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(query_rows, query_rows)
        is_kth = ranks == self._limits[query_rows]
        self.floors[query_rows[is_kth]] = matches["score"].to_numpy()[order[is_kth]]
        self._best = [matches.take(order[ranks <= self._limits[query_rows]])]


def generate_candidate_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    limits: np.ndarray,
    min_scores: np.ndarray,
    group_ids: np.ndarray | None = None,
) -> Iterator[ScoredPairs]:
    """Yield pairs that meet their query's minimum score, including all such pairs in its top ``limit``.

    Ties are broken by row order in ``vectors``. With ``group_ids``, only the best row per group is considered.

    Sparse vectors are scored using posting lists. The remaining queries are prefiltered with a float32 product,
    which is several times cheaper, and only the resulting candidates are rescored in float64.
    A query with too many candidates (e.g. from many ties) falls back to float64 scoring of the whole block.
    """
    if not len(vectors) or not len(queries):
        return
    query_norms = row_lengths(queries)
    max_record_norm = row_lengths(vectors).max()
    is_done = np.zeros(len(queries), bool)
    if group_ids is None and _are_sparse(queries, vectors):
        yield from _score_sparse_pairs(queries, vectors, limits, min_scores, is_done)

    fits_float32 = max(query_norms.max(), max_record_norm) < _MAX_FLOAT32_NORM
    if (
        group_ids is None
        and fits_float32
        and len(vectors) >= _MIN_PREFILTER_RECORDS
        and not is_done.all()
    ):
        vectors_t = vectors.astype(np.float32, copy=False).T
        max_errors = (
            (queries.shape[1] + 4) * _FLOAT32_PRECISION * query_norms * max_record_norm
            + 10.0**-SCORE_DECIMALS
        )
        for rows in _batch_queries(np.flatnonzero(~is_done), len(vectors)):
            approx_scores = queries[rows].astype(np.float32, copy=False) @ vectors_t
            batch_indices, record_rows = _nonzero_indices(
                _top_k_candidate_mask(
                    approx_scores, max_errors[rows], limits[rows], min_scores[rows]
                )
            )
            is_done[rows] = np.bincount(
                batch_indices, minlength=len(rows)
            ) <= _MAX_PREFILTER_FRACTION * len(vectors)
            should_rescore = is_done[rows][batch_indices]
            query_rows = rows[batch_indices[should_rescore]]
            record_rows = record_rows[should_rescore]
            scores = _score_pairs(queries, query_rows, vectors, record_rows)
            meets_threshold = scores >= min_scores[query_rows]
            yield ScoredPairs(
                query_rows[meets_threshold],
                record_rows[meets_threshold],
                scores[meets_threshold],
            )

    if not is_done.all():
        vectors_t = vectors.astype(np.float64).T
        for rows in _batch_queries(np.flatnonzero(~is_done), len(vectors)):
            scores = round_scores(queries[rows].astype(np.float64) @ vectors_t)
            if group_ids is not None:
                scores = _keep_best_per_group(scores, group_ids)
            batch_indices, record_rows = _nonzero_indices(
                _top_k_mask(scores, limits[rows], min_scores[rows])
            )
            yield ScoredPairs(
                rows[batch_indices], record_rows, scores[batch_indices, record_rows]
            )


def _score_pairs(
    queries: np.ndarray,
    query_rows: np.ndarray,
    vectors: np.ndarray,
    record_rows: np.ndarray,
) -> np.ndarray:
    """Compute exact scores for the given pairs. Each pair copies both vectors, so batching limits memory use."""
    scores = np.empty(len(query_rows))
    for start in range(0, len(scores), VECTOR_BATCH_SIZE):
        batch = slice(start, start + VECTOR_BATCH_SIZE)
        scores[batch] = rowwise_dot(
            queries[query_rows[batch]], vectors[record_rows[batch]]
        )
    return round_scores(scores)


def _are_sparse(queries: np.ndarray, vectors: np.ndarray) -> bool:
    n_products = np.count_nonzero(queries, axis=0) @ np.count_nonzero(vectors, axis=0)
    return n_products < _MAX_SHARED_ELEMENTS * len(queries) * len(vectors)


def _score_sparse_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    limits: np.ndarray,
    min_scores: np.ndarray,
    is_done: np.ndarray,
) -> Iterator[ScoredPairs]:
    """Score pairs that share a non-zero element, and set ``is_done`` for queries whose threshold excludes zero."""
    element_indices, posting_rows = _nonzero_indices(
        np.ascontiguousarray(vectors.T != 0)
    )
    values = vectors[posting_rows, element_indices].astype(np.float64)
    posting_offsets = np.searchsorted(element_indices, np.arange(vectors.shape[1] + 1))
    for rows in _batch_queries(np.arange(len(queries)), len(vectors)):
        query_indices, query_elements = _nonzero_indices(queries[rows] != 0)
        lengths = np.diff(posting_offsets)[query_elements]
        postings = np.arange(lengths.sum()) + np.repeat(
            posting_offsets[query_elements] - (lengths.cumsum() - lengths), lengths
        )
        flat_indices = (
            np.repeat(query_indices * len(vectors), lengths) + posting_rows[postings]
        )
        products = (
            np.repeat(queries[rows[query_indices], query_elements], lengths)
            * values[postings]
        )
        scores = np.bincount(flat_indices, products, len(rows) * len(vectors)).reshape(
            len(rows), -1
        )
        thresholds = (
            np.maximum(min_scores[rows], _kth_highest_lower_bound(scores, limits[rows]))
            - 10.0**-SCORE_DECIMALS
        )
        is_done[rows] = thresholds > 0
        batch_indices, record_rows = _nonzero_indices(
            scores >= np.where(thresholds > 0, thresholds, np.inf)[:, None]
        )
        candidate_scores = round_scores(scores[batch_indices, record_rows])
        order = np.lexsort((-candidate_scores, batch_indices))
        ranks = np.arange(len(order)) - np.searchsorted(batch_indices, batch_indices)
        top_indices = order[
            (ranks < limits[rows[batch_indices]])
            & (candidate_scores[order] >= min_scores[rows[batch_indices]])
        ]
        yield ScoredPairs(
            rows[batch_indices[top_indices]],
            record_rows[top_indices],
            candidate_scores[top_indices],
        )


def _batch_queries(query_rows: np.ndarray, n_records: int) -> list[np.ndarray]:
    """Split query rows into batches to limit the size of each score matrix."""
    batch_size = max(1, _SCORES_PER_BATCH // n_records)
    return np.split(query_rows, range(batch_size, len(query_rows), batch_size))


def _top_k_candidate_mask(
    approx_scores: np.ndarray,
    max_errors: np.ndarray,
    limits: np.ndarray,
    min_scores: np.ndarray,
) -> np.ndarray:
    """Return a superset of :func:`_top_k_mask`, given scores that are off by up to each row's ``max_errors``."""
    thresholds = np.maximum(
        min_scores, _kth_highest_lower_bound(approx_scores, limits) - max_errors
    )
    return approx_scores >= (thresholds - max_errors).astype(np.float32)[:, None]


def _kth_highest_lower_bound(scores: np.ndarray, ks: np.ndarray) -> np.ndarray:
    """Return a cheap lower bound on each row's k-th highest score, using the maxima of a few hundred buckets."""
    n_buckets = max(256, 8 * min(ks.max(), scores.shape[1]))
    bucket_size = scores.shape[1] // n_buckets
    if bucket_size > 1:
        scores = (
            scores[:, : bucket_size * n_buckets]
            .reshape(len(scores), bucket_size, n_buckets)
            .max(axis=1)
        )
    return _kth_highest(scores, ks)


def _top_k_mask(
    scores: np.ndarray, limits: np.ndarray, min_scores: np.ndarray
) -> np.ndarray:
    """Return a mask of each row's top ``limit`` scores at or above its minimum, breaking ties by column order."""
    thresholds = np.maximum(_kth_highest(scores, limits), min_scores)[:, None]
    above = scores > thresholds
    tied = (scores == thresholds) & np.isfinite(thresholds)
    remaining_slots = limits - np.count_nonzero(above, axis=1)
    return above | (
        tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots[:, None])
    )


def _kth_highest(scores: np.ndarray, ks: np.ndarray) -> np.ndarray:
    """Return each row's k-th highest score, or its lowest if it has fewer than k scores."""
    max_k = min(ks.max(), scores.shape[1])
    top_scores = np.sort(np.partition(scores, -max_k, axis=1)[:, -max_k:], axis=1)
    return top_scores[np.arange(len(scores)), max_k - np.minimum(ks, max_k)]


def _keep_best_per_group(scores: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """In each row, keep the first maximum of each column group and set all other scores to ``-inf``."""
    order = np.argsort(group_ids, kind="stable")
    _, starts, group_indices = np.unique(
        group_ids[order], return_index=True, return_inverse=True
    )
    grouped = scores[:, order]
    group_max = np.maximum.reduceat(grouped, starts, axis=1)
    group_argmax = np.minimum.reduceat(
        np.where(grouped == group_max[:, group_indices], order, len(order)),
        starts,
        axis=1,
    )
    masked_scores = np.full_like(scores, -np.inf)
    np.put_along_axis(masked_scores, group_argmax, group_max, axis=1)
    return masked_scores


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries. Much faster than ``np.nonzero`` on matrices."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _encode_group_ids(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
