"""Exact corpus-wide BM25 retrieval over a sharded index. Every query is broadcast to all shards."""

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id

from findling.errors import FindlingError
from findling.llm.arrays import from_binary, concat_ranges
from findling.llm.bm25 import DOCUMENT_BATCH_SIZE, ShardPostings, QueryIndex, Bm25Scorer
from findling.runtime import materialize, parallelism

# A hit is packed into one int64: the score in the high 32 bits, and (seed - document index) below as a tie-breaker.
_DOC_INDEX_MASK = (1 << 32) - 1
_NO_HIT = -1
_HITS_SCHEMA = "first long, hits binary"
_NEIGHBOUR_LIST_SCHEMA = "first long, numbers binary, is_whole binary"
_SHARD_SCHEMA = "shard long, documents binary, postings binary"
_QUERIES_PER_MESSAGE = 128
# Heavy duplication repeatedly skews top hits toward one task, so after skew tasks send full lists for this many searches.
_SEARCHES_AFTER_CROWDING = 16
# Compacting the index is worthwhile once it drops this fraction of the document bytes, and at least this many bytes.
_SHED_SHARE, _SHED_BYTES = 2 / 3, 32 << 20


class CorpusIndex:
    """A sharded BM25 index over rows of ``key``, ``n_tokens``, ``n_bytes`` and ``bag`` (from ``build_term_bags``).

    Documents are numbered from zero, and rows with the same key are merged into one document with their sizes summed.
    Only ``keys``, ``n_tokens`` and ``n_bytes`` are collected to the driver; the postings stay distributed.
    """

    def __init__(
        self, rows: DataFrame, n_shards: int, idf: np.ndarray, mean_length: float
    ):
        def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            keys, first_indices, inverse = np.unique(
                shard["key"].to_numpy(), return_index=True, return_inverse=True
            )
            sizes = (
                np.bincount(inverse, shard[name].to_numpy()).astype(np.int64)
                for name in ("n_tokens", "n_bytes")
            )
            documents = np.column_stack([keys, *sizes]).tobytes()
            postings = pickle.dumps(
                ShardPostings(*from_binary(shard["bag"].take(first_indices), np.uint64))
            )
            return pa.table(
                {
                    "shard": [key[0].as_py()],
                    "documents": [documents],
                    "postings": [postings],
                }
            )

        self._context = rows.sparkSession.sparkContext
        self._n_tasks = parallelism(rows.sparkSession)
        self._idf, self._statistics = idf, self._context.broadcast((idf, mean_length))
        shards = materialize(
            _group_by_shard(rows, n_shards, self._n_tasks).applyInArrow(
                build_shard, _SHARD_SCHEMA
            )
        )
        shards = shards.coalesce(self._n_tasks)
        self._shards = shards.select("shard", "postings")

        metadata = (
            shards.select("shard", "documents", spark_partition_id().alias("task"))
            .toArrow()
            .sort_by("shard")
        )
        documents, offsets = from_binary(metadata["documents"], np.int64)
        self.keys, self.n_tokens, self.n_bytes = documents.reshape(-1, 3).T
        self._firsts = dict(zip(metadata["shard"].to_pylist(), (offsets // 3).tolist()))
        self._largest_share = (
            np.bincount(metadata["task"], np.diff(offsets)).max() / offsets[-1]
        )
        self._n_crowded, self._n_stored_bytes = 0, self.n_bytes.sum()
        if len(self.keys) > _DOC_INDEX_MASK:
            raise FindlingError(f"an index holds at most {_DOC_INDEX_MASK} documents")

    def best(
        self, seeds: np.ndarray, is_candidate: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the top ``depth`` candidate documents for each of the distinct ``seeds``, by descending score.

        Ties favour the documents that follow the seed, so that duplicates do not all get the same neighbour list.
        """
        # Documents are hash-partitioned, so a task rarely holds much more than its proportional share of the top hits.
        expected_hits = depth if self._n_crowded else depth * self._largest_share
        self._n_crowded = max(self._n_crowded - 1, 0)
        neighbours, is_complete = self._search(
            seeds,
            is_candidate,
            depth,
            min(depth, math.ceil(expected_hits + 6 * math.sqrt(expected_hits))),
        )
        if not is_complete.all():
            neighbours[~is_complete] = self._search(
                seeds[~is_complete], is_candidate, depth, depth
            )[0]
            self._n_crowded = _SEARCHES_AFTER_CROWDING
        return neighbours

    def narrow_to(self, is_needed: np.ndarray) -> None:
        """Prune the index to the ``is_needed`` documents, if that saves searches enough reading.

        The caller must never use any other document as a seed or candidate again.
        """
        n_bytes = self.n_bytes[is_needed].sum()
        if self._n_stored_bytes - n_bytes < max(
            _SHED_SHARE * self._n_stored_bytes, _SHED_BYTES
        ):
            return
        bitmap = np.packbits(is_needed)
        shard_starts = self._firsts

        def prune_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keep_mask = np.unpackbits(bitmap)
            shard_by_start = {start: shard for shard, start in shard_starts.items()}
            for start, postings in _deserialize_shards(batches, shard_starts):
                postings.keep_only(keep_mask[start : start + len(postings)])
                yield pa.record_batch(
                    {
                        "shard": [shard_by_start[start]],
                        "postings": [pickle.dumps(postings)],
                    }
                )

        self._shards, self._n_stored_bytes = (
            materialize(self._shards.mapInArrow(prune_shards, self._shards.schema)),
            n_bytes,
        )

    def _search(
        self, seeds: np.ndarray, is_candidate: np.ndarray, depth: int, task_depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each task's top ``task_depth`` hits into neighbour lists, and flag those no omitted hit could change."""
        query_index = self._queries(seeds)
        order = query_index.regroup(self._idf)
        seeds, request = seeds[order], self._context.broadcast(
            (query_index, np.packbits(is_candidate), self._firsts)
        )
        statistics = self._statistics
        n_neighbours = min(depth, np.count_nonzero(is_candidate))

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries, bitmap, shard_starts = request.value
            candidate_mask = np.unpackbits(bitmap)
            scorer = Bm25Scorer(queries, *statistics.value)
            top_hits = _TopKHits(seeds, task_depth)
            for start, postings in _deserialize_shards(batches, shard_starts):
                for local_indices, scores in scorer.scores(
                    postings,
                    np.flatnonzero(candidate_mask[start : start + len(postings)]),
                ):
                    top_hits.add(start + local_indices, scores)
            hits = top_hits.trim()
            for chunk_start in range(0, len(seeds), _QUERIES_PER_MESSAGE):
                chunk_hits = hits[chunk_start : chunk_start + _QUERIES_PER_MESSAGE]
                yield pa.record_batch(
                    {"first": [chunk_start], "hits": [chunk_hits.tobytes()]}
                )

        def merge_hits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            chunk_start = key[0].as_py()
            chunk_seeds = seeds[chunk_start : chunk_start + _QUERIES_PER_MESSAGE, None]
            top_hits = np.full((len(chunk_seeds), n_neighbours), _NO_HIT)
            max_cutoffs = np.full(len(chunk_seeds), _NO_HIT)
            for batch in batches:
                for message in batch["hits"].to_pylist():
                    hits = np.frombuffer(message, np.int64).reshape(
                        len(chunk_seeds), -1
                    )
                    top_hits = _top_k_values([top_hits, hits], n_neighbours)
                    max_cutoffs = np.maximum(max_cutoffs, hits.min(axis=1))
            doc_indices = (
                (chunk_seeds - np.sort(top_hits)[:, ::-1]) & _DOC_INDEX_MASK
            ).astype(np.uint32)
            is_complete = top_hits.min(axis=1) >= max_cutoffs
            yield pa.record_batch(
                {
                    "first": [chunk_start],
                    "numbers": [doc_indices.tobytes()],
                    "is_whole": [is_complete.tobytes()],
                }
            )

        merged = (
            self._shards.mapInArrow(search_shards, _HITS_SCHEMA)
            .groupBy("first")
            .applyInArrow(merge_hits, _NEIGHBOUR_LIST_SCHEMA)
        )
        results = merged.coalesce(self._n_tasks).toArrow().sort_by("first")
        request.destroy()
        doc_indices = from_binary(results["numbers"], np.uint32)[0]
        inverse_order = np.argsort(order)
        return (
            doc_indices.reshape(len(seeds), n_neighbours)[inverse_order],
            from_binary(results["is_whole"], bool)[0][inverse_order],
        )

    def _queries(self, seeds: np.ndarray) -> QueryIndex:
        shard_starts = self._firsts

        def fetch_seed_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            order = np.argsort(seeds)
            for start, postings in _deserialize_shards(batches, shard_starts):
                seed_indices = order[
                    slice(
                        *np.searchsorted(
                            seeds, [start, start + len(postings)], sorter=order
                        )
                    )
                ]
                yield pa.record_batch(
                    {
                        "terms": [
                            postings.as_queries(
                                seeds[seed_indices] - start, seed_indices
                            ).tobytes()
                        ]
                    }
                )

        seed_terms = self._shards.mapInArrow(
            fetch_seed_terms, "terms binary"
        ).toArrow()["terms"]
        return QueryIndex(
            np.concatenate(
                [np.frombuffer(terms.as_buffer(), np.uint64) for terms in seed_terms]
            ),
            len(seeds),
        )


class _TopKHits:
    """The running top ``depth`` hits per seed. A score below the current cutoff costs only one comparison."""

    def __init__(self, seeds: np.ndarray, depth: int):
        self._seeds = seeds
        self._n_spare = depth + DOCUMENT_BATCH_SIZE
        self._hits = np.full((len(seeds), self._n_spare + depth), _NO_HIT)
        self._n_new = np.zeros(len(seeds), np.int64)
        self._floors = np.zeros(len(seeds), np.int32)

    def add(self, numbers: np.ndarray, scores: np.ndarray) -> None:
        """Add the scores for one batch of documents, given as a document-by-seed matrix."""
        if self._n_new.max() + len(numbers) > self._n_spare:
            self.trim()
        score_bits = scores.view(np.int32)
        flat_indices = np.flatnonzero(score_bits >= self._floors)
        row_indices = flat_indices // len(self._seeds)
        seed_indices = flat_indices - row_indices * len(self._seeds)
        hits = (
            score_bits[row_indices, seed_indices].astype(np.int64) << 32
            | (self._seeds[seed_indices] - numbers[row_indices]) & _DOC_INDEX_MASK
        )
        counts = np.bincount(seed_indices, minlength=len(self._seeds))
        free_slots = concat_ranges(
            np.arange(len(counts)) * self._hits.shape[1] + self._n_new, counts
        )
        self._hits.reshape(-1)[free_slots] = hits[
            np.argsort(
                seed_indices.astype(np.min_scalar_type(len(counts))), kind="stable"
            )
        ]
        self._n_new += counts

    def trim(self) -> np.ndarray:
        """Keep only the top hits and return them unsorted. Short rows are padded with ``_NO_HIT``."""
        self._hits.partition(self._n_spare)
        self._hits[:, : self._n_spare], self._n_new[:] = _NO_HIT, 0
        self._floors[:] = self._hits[:, self._n_spare] >> 32
        return self._hits[:, self._n_spare :]


def _group_by_shard(rows: DataFrame, n_shards: int, n_tasks: int) -> GroupedData:
    """Group by shard, partitioned so that coalescing to ``n_tasks`` tasks distributes the shards evenly.

    Every search waits for its slowest task, so any skew would slow down all of them.
    """
    n_tasks = max(2, min(n_tasks, n_shards))
    partitions_per_task = math.ceil(
        min(n_shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        / n_tasks
    )
    partition_id = expr(
        f"int(shard % {n_tasks} * {partitions_per_task} + shard div {n_tasks} % {partitions_per_task})"
    )
    sharded = rows.withColumn(
        "shard", pmod("key", lit(n_shards)).cast("int")
    ).withColumn("part", partition_id)
    return sharded.repartitionById(n_tasks * partitions_per_task, "part").groupBy(
        "shard", "part"
    )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch], shard_starts: dict[int, int]
) -> Iterator[tuple[int, ShardPostings]]:
    """Yield (first document index, postings) for each stored shard."""
    for batch in batches:
        for shard, postings in zip(batch["shard"].to_pylist(), batch["postings"]):
            yield shard_starts[shard], pickle.loads(postings.as_buffer())


def _top_k_values(parts: list[np.ndarray], k: int) -> np.ndarray:
    """Return the ``k`` largest values in each row of the horizontally stacked matrices, unsorted."""
    values = np.hstack(parts)
    if values.shape[1] > k:
        values.partition(-k)
    return values[:, -k:].copy()
