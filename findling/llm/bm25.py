"""A task-local, in-memory BM25 inverted index for one shard of documents."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from findling.llm.arrays import (
    ArrowColumn,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
    to_binary,
)
from findling.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, iter_text_chunks

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Document frequencies are stored per term hash bucket, so their size does not grow with the corpus.
BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS

# Number of documents scored against all queries at a time.
DOCUMENT_BATCH_SIZE = 512

# A posting is one integer: the term hash in the high bits and the document's index within its shard in the low bits.
_DOC_INDEX_BITS = 24
_DOC_INDEX_MASK = (1 << _DOC_INDEX_BITS) - 1
# Postings are stored as a dense row for terms in at least this fraction of a shard's documents.
_DENSE_FRACTION = 1 / 16
# When scoring many queries at once, a matrix product is faster for terms in this fraction of query-document pairs.
_DENSE_PAIR_FRACTION = 1 / 256
# The dense term-by-query matrices have at most twice this many cells. Terms that do not fit use posting lists.
_DENSE_CELLS = 16 << 20
# Posting lists are copied in rows of this many queries, which is several times faster than one by one.
_ROW_WIDTH = 8
# Score updates per batch, sized to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 15
# Grouping only chooses between dense and sparse scoring for a weight, so approximate clusters do not affect scores.
_MAX_GROUPS, _QUERIES_PER_CENTRE = 8, 32
_GROUPING_TERMS, _VOTING_TERMS = 1024, 64
_SAME_GROUP_COSINE = 0.6
_LEAST_GROUP_SHARE = 1 / 24


def build_postings(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (term, document) pairs, sorted by term, and their term frequencies."""
    pairs = hashes >> _DOC_INDEX_BITS << _DOC_INDEX_BITS
    pairs |= lengths_to_segment_ids(lengths).view(np.uint64)
    pairs.sort()
    runs = run_offsets(pairs)
    return pairs[runs[:-1]], np.diff(runs)


def get_term_buckets(postings: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each posting's term."""
    return (postings >> (64 - BUCKET_BITS)).view(np.int64)


def compute_idf(doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
    """Compute BM25 IDF weights from document frequencies."""
    doc_freqs = np.minimum(doc_freqs, n_documents)
    return np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
        np.float32
    )


def build_term_bags(texts: pa.Array) -> pa.Array:
    """Encode each text's distinct terms as postings, with the term frequency in place of the document index."""
    words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
    postings, term_freqs = build_postings(words.hashes(), words.counts)
    doc_indices = postings & _DOC_INDEX_MASK
    bags = (
        postings - doc_indices + np.minimum(term_freqs, _DOC_INDEX_MASK).view(np.uint64)
    )
    counts = np.bincount(doc_indices.view(np.int64), minlength=len(texts))
    return to_binary(
        bags[np.argsort(_downcast(doc_indices), kind="stable")],
        lengths_to_offsets(counts),
    )


class Bm25Index:
    """Scores a shard's documents against any one of them, using the corpus-wide ``idf`` and ``mean_length``.

    Terms are runs of letters and digits, with A-Z lower-cased. A query consists of its document's distinct terms.
    """

    def __init__(self, texts: ArrowColumn, idf: np.ndarray, mean_length: float):
        chunks = [
            (words.hashes(), words.counts)
            for words in (
                TokenizedTexts(c, LETTERS_AND_DIGITS) for c in iter_text_chunks(texts)
            )
        ]
        hashes, lengths = map(np.concatenate, zip(*chunks))
        postings, term_freqs = build_postings(hashes, lengths)
        self._size = len(lengths)
        self._starts = run_offsets(postings >> _DOC_INDEX_BITS)
        self._counts = np.diff(self._starts)
        self._places = (postings & _DOC_INDEX_MASK).view(np.int64)
        self._weights = _weights(
            idf[get_term_buckets(postings)],
            term_freqs,
            lengths[self._places],
            mean_length,
        )

        terms = lengths_to_segment_ids(self._counts)
        self._is_dense = self._counts >= max(2, _DENSE_FRACTION * self._size)
        self._rows = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros(
            (np.count_nonzero(self._is_dense), self._size), np.float32
        )
        dense_postings = np.flatnonzero(self._is_dense[terms])
        self._dense[self._rows[terms[dense_postings]], self._places[dense_postings]] = (
            self._weights[dense_postings]
        )

        self._terms = np.sort(self._places << 32 | terms) & 0xFFFFFFFF
        self._term_offsets = lengths_to_offsets(
            np.bincount(self._places, minlength=self._size)
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the document at index ``seed`` as the query."""
        terms = self._terms[self._term_offsets[seed] : self._term_offsets[seed + 1]]
        is_dense = self._is_dense[terms]
        sparse_terms = terms[~is_dense]
        postings = concat_ranges(self._starts[sparse_terms], self._counts[sparse_terms])
        sparse_scores = np.bincount(
            self._places[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense[self._rows[terms[is_dense]]].sum(axis=0)


class QueryIndex:
    """Inverted index of ``size`` queries: ``askers`` lists ``counts[t]`` query IDs for the term ``vocabulary[t]``.

    Group ``g`` spans queries ``bounds[g]:bounds[g + 1]``; initially there is one group. Mutates ``postings`` in place.
    """

    def __init__(self, postings: np.ndarray, size: int):
        postings.sort()
        self.size = size
        self.askers = _downcast(postings.astype(np.uint32) & _DOC_INDEX_MASK)
        postings >>= _DOC_INDEX_BITS
        runs = run_offsets(postings)
        self.vocabulary = postings[runs[:-1]] << _DOC_INDEX_BITS
        self.counts = _downcast(np.diff(runs))
        self.bounds = [0, size]

    def holders(self, terms: np.ndarray) -> np.ndarray:
        """Return the boolean term-by-query incidence matrix for the given vocabulary indices."""
        rows = np.zeros((len(terms), self.size), bool)
        for row, start, count in zip(
            rows,
            lengths_to_offsets(self.counts)[terms].tolist(),
            self.counts[terms].tolist(),
        ):
            row.put(self.askers[start : start + count], True)
        return rows

    def regroup(self, idf: np.ndarray) -> np.ndarray:
        """Cluster queries by common terms (e.g. by language), renumber them by group, and return their old IDs."""
        common_terms = _top_k_indices(
            self.counts * np.exp(-idf[get_term_buckets(self.vocabulary)]),
            0,
            _GROUPING_TERMS,
        )
        groups = _cluster_vectors(
            _normalize(self.holders(common_terms).T.astype(np.float32, order="C"))
        )
        order = np.argsort(groups, kind="stable")
        self.askers, self.bounds = (
            _downcast(np.argsort(order))[self.askers],
            run_offsets(groups[order]).tolist(),
        )
        return order


class ShardPostings:
    """Compact forward index of a shard: document ``d`` contains ``vocabulary[terms[offsets[d]:offsets[d + 1]]]``."""

    def __init__(self, bags: np.ndarray, offsets: np.ndarray):
        self.vocabulary, terms = np.unique(
            bags >> _DOC_INDEX_BITS << _DOC_INDEX_BITS, return_inverse=True
        )
        self.terms = _downcast(terms)
        self.repeats = _downcast(bags & _DOC_INDEX_MASK)
        self.offsets = offsets
        self.lengths = reduce_segments(
            np.add, bags & _DOC_INDEX_MASK, offsets, np.uint64
        ).astype(np.float32)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getstate__(self) -> tuple:
        parts = (
            (self.vocabulary >> _DOC_INDEX_BITS, np.uint32),
            (self.terms, np.uint16),
            (self.repeats, np.uint8),
        )
        return [_compress_integers(*part) for part in parts], self.offsets, self.lengths

    def __setstate__(self, state: tuple) -> None:
        parts, self.offsets, self.lengths = state
        self.vocabulary, self.terms, self.repeats = (
            _decompress_integers(*part) for part in parts
        )
        self.vocabulary <<= _DOC_INDEX_BITS

    def keep_only(self, keep_mask: np.ndarray) -> None:
        """Drop the postings of documents not selected by ``keep_mask``. Document indices are unchanged."""
        indices = self.held_by(np.flatnonzero(keep_mask))[0]
        is_used = np.zeros(len(self.vocabulary), bool)
        is_used[self.terms[indices]] = True
        self.vocabulary, self.terms = self.vocabulary[is_used], _downcast(
            lengths_to_offsets(is_used)[self.terms[indices]]
        )
        self.repeats, self.offsets = self.repeats[indices], lengths_to_offsets(
            np.diff(self.offsets) * keep_mask
        )

    def held_by(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting indices of the given documents and the number of postings per document."""
        counts = self.offsets[doc_indices + 1] - self.offsets[doc_indices]
        return concat_ranges(self.offsets[doc_indices], counts), counts

    def as_queries(self, doc_indices: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Convert the terms of the given documents to query postings, using ``numbers`` as the query IDs."""
        posting_indices, counts = self.held_by(doc_indices)
        return self.vocabulary[self.terms[posting_indices]] | np.repeat(
            numbers, counts
        ).astype(np.uint64)


class Bm25Scorer:
    """Scores the documents of any shard against all ``queries``. The query layout is built once and reused.

    Terms shared by many query-document pairs are scored with a dense matrix product, and the rest with sparse
    posting lists of queries. Which terms are dense depends on the query group that a document is most similar to.
    """

    def __init__(self, queries: QueryIndex, idf: np.ndarray, mean_length: float):
        self._size = queries.size
        self._mean_length = float(mean_length)
        # Append an out-of-vocabulary sentinel for terms that appear in no query.
        self._vocabulary = np.append(queries.vocabulary, ~np.uint64(0))
        self._rarities = idf[get_term_buckets(self._vocabulary)]

        # Recover the fraction of documents containing each term from its IDF.
        doc_fractions = np.exp(-self._rarities[:-1])
        self._products = [
            _DenseScorer(queries, doc_fractions, *span)
            for span in itertools.pairwise(queries.bounds)
        ]
        # Assign each common term to the group with the highest fraction of queries containing it.
        self._homes = np.full(len(self._vocabulary), len(self._products), np.uint8)
        max_fractions = np.zeros_like(doc_fractions)
        for group, scorer in enumerate(self._products):
            is_best = scorer.shares > max_fractions[scorer.terms]
            self._homes[scorer.terms[is_best]], max_fractions[scorer.terms[is_best]] = (
                group,
                scorer.shares[is_best],
            )

        # The full posting lists come first, followed by each dense scorer's shorter residual lists.
        counts = [
            np.append(queries.counts, 0),
            *(scorer.n_left for scorer in self._products),
        ]
        self._first_lists = lengths_to_offsets([*map(len, counts)])[1:]
        counts = np.concatenate(counts, dtype=np.int64)
        query_ids = np.concatenate(
            [queries.askers, *(scorer.left for scorer in self._products)]
        )
        # Pad posting list rows with dummy query IDs past the last real one. Their scores are discarded.
        self._first_rows = lengths_to_offsets(-(-counts // _ROW_WIDTH))
        self._lists = np.tile(
            _downcast(self._size + np.arange(_ROW_WIDTH)), (self._first_rows[-1], 1)
        )
        counts_and_padding = np.column_stack([counts, -counts % _ROW_WIDTH]).ravel()
        self._lists.reshape(-1)[
            np.repeat(np.tile([True, False], len(counts)), counts_and_padding)
        ] = query_ids

        self._scores = np.zeros(
            (DOCUMENT_BATCH_SIZE, self._size + _ROW_WIDTH), np.float32
        )

    def scores(
        self, shard: ShardPostings, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document indices and a document-by-query score matrix for each batch of ``doc_indices``.

        Batches are yielded in group order. The matrix is a reused buffer that the next batch overwrites.
        """
        if not len(doc_indices):
            return
        term_map = np.searchsorted(self._vocabulary, shard.vocabulary)
        term_map[self._vocabulary[term_map] != shard.vocabulary] = (
            len(self._vocabulary) - 1
        )

        for group, batch in self._blocks(shard, term_map, doc_indices):
            indices, counts = shard.held_by(batch)
            terms = term_map.take(shard.terms.take(indices))
            term_freqs = shard.repeats.take(indices).astype(np.float32)
            lengths = np.repeat(shard.lengths[batch], counts)
            weights = _weights(
                self._rarities.take(terms), term_freqs, lengths, self._mean_length
            )
            scorer = self._products[group]
            scores = self._scores[: len(batch)]
            columns = scorer.columns.take(terms)
            scorer.write(scores[:, : self._size], counts, columns, weights)

            list_ids = np.where(
                columns < len(scorer.terms), self._first_lists[group] + columns, terms
            )
            first_rows = self._first_rows.take(list_ids)
            n_rows = self._first_rows[1:].take(list_ids) - first_rows
            nonempty = np.flatnonzero(n_rows > 0)
            offsets = np.searchsorted(nonempty, lengths_to_offsets(counts))
            self._add_listed(
                scores,
                offsets,
                first_rows.take(nonempty),
                n_rows.take(nonempty),
                weights.take(nonempty),
            )
            yield batch, scores[:, : self._size]

    def _blocks(
        self, shard: ShardPostings, term_map: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (group, document batch) pairs, assigning each document to a group by a vote of its first terms."""
        counts = np.minimum(np.diff(shard.offsets)[doc_indices], _VOTING_TERMS)
        n_bins = len(self._products) + 1
        term_groups = self._homes.take(
            term_map.take(
                shard.terms.take(concat_ranges(shard.offsets[doc_indices], counts))
            )
        )
        votes = np.bincount(
            lengths_to_segment_ids(counts) * n_bins + term_groups,
            minlength=len(doc_indices) * n_bins,
        )
        groups = votes.reshape(-1, n_bins)[:, :-1].argmax(axis=1)
        for group in distinct(groups).tolist():
            group_docs = doc_indices[groups == group]
            for batch in np.array_split(
                group_docs, -(-len(group_docs) // DOCUMENT_BATCH_SIZE)
            ):
                yield group, batch

    def _add_listed(
        self,
        scores: np.ndarray,
        offsets: np.ndarray,
        first_rows: np.ndarray,
        n_rows: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each posting's weight to its document's scores for the queries in its posting list rows."""
        # ``np.add.at`` is many times slower with the dtype of an unpickled array.
        weights = weights.view(np.float32)
        cell_offsets = lengths_to_offsets(n_rows)[offsets] * _ROW_WIDTH
        starts = np.arange(len(scores)) * scores.shape[1]
        n_cells = np.diff(cell_offsets)
        bounds = run_offsets(cell_offsets[:-1] // _CELLS_PER_BATCH).tolist()
        for first, last in zip(bounds, bounds[1:]):
            span = slice(offsets[first], offsets[last])
            flat_indices = np.repeat(starts[first:last], n_cells[first:last])
            flat_indices += self._lists.take(
                concat_ranges(first_rows[span], n_rows[span]), axis=0
            ).reshape(-1)
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                np.repeat(weights[span], n_rows[span] * _ROW_WIDTH),
            )


class _DenseScorer:
    """Computes the dense (matrix product) part of the scores for documents similar to query group ``first:last``.

    ``shares`` is the fraction of the group's queries containing each of ``terms``. The leading terms are scored for
    all queries and the rest only for the group; ``left`` lists the residual query IDs, ``n_left`` per term.
    ``columns[t]`` is the matrix column of term ``t``, or one past the last column if the term is not dense.
    """

    def __init__(
        self, queries: QueryIndex, doc_fractions: np.ndarray, first: int, last: int
    ):
        is_in_group = (queries.askers >= first) & (queries.askers < last)
        n_in_group = reduce_segments(
            np.add,
            is_in_group,
            lengths_to_offsets(queries.counts),
            queries.counts.dtype,
        )
        group_fractions = n_in_group / np.float32(last - first)
        other_fractions = (queries.counts - n_in_group) / np.float32(
            queries.size - (last - first) or 1
        )
        # Assume a term is overrepresented in these documents by the same factor as in the group's queries.
        doc_fractions = np.minimum(
            doc_fractions * group_fractions * queries.size / queries.counts, 1
        )

        max_terms = _DENSE_CELLS // max(
            queries.size, DOCUMENT_BATCH_SIZE * (len(queries.bounds) - 1)
        )
        shared = _top_k_indices(
            doc_fractions * other_fractions,
            _DENSE_PAIR_FRACTION,
            max_terms // (len(queries.bounds) - 1),
        )
        doc_fractions[shared] = 0
        terms = np.concatenate(
            [
                shared,
                _top_k_indices(
                    doc_fractions * group_fractions,
                    _DENSE_PAIR_FRACTION,
                    max_terms - len(shared),
                ),
            ]
        )
        self.terms = terms
        self.shares = group_fractions[terms]
        self.columns = np.full(
            len(doc_fractions) + 1, len(terms), np.min_scalar_type(len(terms))
        )
        self.columns[terms] = np.arange(len(terms))

        incidence = queries.holders(terms)
        self._parts = []
        for n_terms, span in (
            (len(shared), np.s_[:first]),
            (len(terms), np.s_[first:last]),
            (len(shared), np.s_[last:]),
        ):
            self._parts.append((span, incidence[:n_terms, span].astype(np.float32)))
            incidence[:n_terms, span] = False
        rows, residual_queries = np.divmod(np.flatnonzero(incidence), queries.size)
        self.n_left = np.bincount(rows, minlength=len(terms))
        self.left = _downcast(residual_queries)
        self._weights = np.empty((DOCUMENT_BATCH_SIZE, len(terms) + 1), np.float32)

    def write(
        self,
        scores: np.ndarray,
        counts: np.ndarray,
        columns: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Overwrite ``scores`` with dense scores, given the columns and weights of ``counts`` postings per document."""
        matrix = self._weights[: len(scores)]
        matrix.fill(0)
        matrix.reshape(-1)[
            np.repeat(np.arange(len(counts)) * matrix.shape[1], counts) + columns
        ] = weights
        for span, incidence in self._parts:
            np.matmul(matrix[:, : len(incidence)], incidence, out=scores[:, span])


def _cluster_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return each unit vector's cluster. Each cluster is seeded by the medoid of the vectors far from earlier ones."""
    centroids, remaining = [], vectors
    for _ in range(_MAX_GROUPS):
        if len(remaining) < _QUERIES_PER_CENTRE:
            break
        medoid = remaining[(remaining @ remaining.sum(axis=0)).argmax()]
        centroid = _normalize(
            remaining[
                np.argsort(-(remaining @ medoid), kind="stable")[:_QUERIES_PER_CENTRE]
            ].sum(axis=0)
        )
        if all(centroid @ other < _SAME_GROUP_COSINE for other in centroids):
            centroids.append(centroid)
        similarity = remaining @ centroid
        remaining = remaining[similarity < similarity.max() / 2]
    if not centroids:
        return np.zeros(len(vectors), np.int64)
    similarity = vectors @ np.transpose(centroids)
    sizes = np.bincount(similarity.argmax(axis=1), minlength=len(centroids))
    return similarity[:, sizes >= _LEAST_GROUP_SHARE * len(vectors)].argmax(axis=1)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(np.float32).tiny
    )


def _top_k_indices(values: np.ndarray, threshold: float, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values that are at least ``threshold``."""
    if 0 < k < len(values):
        threshold = max(threshold, np.partition(values, -k)[-k])
    indices = np.flatnonzero(values >= threshold)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _weights(
    idf: np.ndarray, term_freqs: np.ndarray, lengths: np.ndarray, mean_length: float
) -> np.ndarray:
    return (
        idf
        * term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * lengths / (mean_length or 1)))
    )


def _compress_integers(
    numbers: np.ndarray, low_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split integers into low bits that fit ``low_dtype`` and run-length encoded high bits (values and lengths)."""
    low_bits = numbers.astype(low_dtype)
    high_bits = numbers ^ low_bits
    runs = run_offsets(high_bits)
    return low_bits, high_bits[runs[:-1]], _downcast(np.diff(runs))


def _decompress_integers(
    low_bits: np.ndarray, high_bits: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    numbers = np.repeat(high_bits, counts)
    numbers |= low_bits
    return numbers


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
