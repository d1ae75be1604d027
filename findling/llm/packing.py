"""Pack documents into training sequences so that neighbouring documents are lexically similar."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from findling.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_binary,
)
from findling.llm.bm25 import (
    N_BUCKETS,
    Bm25Index,
    build_term_bags,
    get_term_buckets,
    compute_idf,
    build_postings,
)
from findling.llm.chains import plan_packing_order
from findling.llm.corpus import (
    ROW_BYTES,
    group_evenly,
    map_text_chunks,
    struct_array,
    text_bytes,
    select_texts,
)
from findling.llm.retrieval import CorpusIndex
from findling.llm.tokenizer import DocumentTokenizer
from findling.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, iter_text_chunks
from findling.operators.joins import lookup_join
from findling.runtime import coalesce_scan

SEQUENCE_TOKENS = 4096
SHARD_BYTES = 4 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_N_STRIPES = 64


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of ``sequence_tokens`` tokens.

    Each sequence starts with a seed document and is filled with the seed's top unused BM25 neighbours from the
    whole corpus. The overflow of the last document seeds the next sequence.

    A corpus larger than ``shard_bytes`` is indexed in shards of about that size. Every seed is scored against all
    shards, so the cost is O(seeds * documents). Several chains of sequences are filled in turn, and only the last
    sequence of a chain can be short. Documents are assigned on the driver, which holds a few numbers per document.
    Texts are shuffled once if the packing order is small enough to broadcast, and twice otherwise.
    The result does not depend on cluster size.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and ``token_ids`` as little-endian unsigned 32-bit
    integers. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just the end token. Score ties are broken by the smallest ``doc_id`` in a
    single-shard corpus, and by a hash of id and text otherwise. Duplicate rows are packed once per occurrence.
    """
    texts = select_texts(docs)
    corpus = _Corpus.measure(texts, shard_bytes)
    if corpus.n_shards <= 1:
        return _pack_in_one_task(texts, corpus, tokenizer, sequence_tokens)

    index = corpus.index(texts, tokenizer)
    order, positions = plan_packing_order(index, sequence_tokens, corpus.n_shards)
    shard_ids = (lengths_to_offsets(index.n_bytes[order])[:-1] // shard_bytes).astype(
        np.int32
    )
    shard_starts = positions[run_offsets(shard_ids)[:-1]]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("position", "ascending"), ("doc_id", "ascending")])
        token_ids, lengths = tokenizer.encode(shard["text"])
        planned = shard["position"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        # Duplicate rows share one planned position, so lay them out consecutively from there.
        row_positions = (
            planned + offsets[:-1] - offsets[np.searchsorted(planned, planned)]
        )
        return _split_at_sequence_boundaries(
            token_ids,
            shard["doc_id"].to_numpy(),
            lengths,
            row_positions,
            sequence_tokens,
            shard_starts,
        )

    plan = pa.table(
        {"key": index.keys[order], "shard": shard_ids, "position": positions}
    )
    assigned = lookup_join(
        _with_document_key(texts), docs.sparkSession.createDataFrame(plan), "key"
    )
    return group_evenly(assigned, "shard", corpus.n_shards).applyInArrow(
        pack_shard, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence with its ``doc_ids``, piece ``lengths`` and concatenated ``token_ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate(
                "pieces.token_ids",
                lit(b""),
                lambda acc, piece_tokens: concat(acc, piece_tokens),
            ).alias("token_ids"),
        )
    )


def compute_retrieval_order(
    index: Bm25Index, lengths: list[int], sequence_tokens: int
) -> list[int]:
    """Return a shard's document indices in greedy packing order."""
    penalties = np.zeros(len(lengths))
    order, n_filled, seed, scores = [], 0, 0, None
    for _ in lengths:
        if n_filled == 0:
            doc_idx = seed = int(penalties.argmax())
        else:
            if scores is None:
                scores = index.scores(seed) + penalties
            doc_idx = int(scores.argmax())
            scores[doc_idx] = -np.inf
        penalties[doc_idx] = -np.inf
        order.append(doc_idx)
        n_filled += lengths[doc_idx]
        if n_filled >= sequence_tokens:
            n_filled = n_filled % sequence_tokens
            seed = doc_idx
            scores = None
    return order


def _pack_in_one_task(
    texts: DataFrame,
    corpus: "_Corpus",
    tokenizer: DocumentTokenizer,
    sequence_tokens: int,
) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, lengths = tokenizer.encode(table["text"])
        index = Bm25Index(table["text"], corpus.idf, corpus.mean_length)
        order = compute_retrieval_order(index, lengths.tolist(), sequence_tokens)
        tokens_by_doc = np.split(token_ids, lengths_to_offsets(lengths)[1:-1])
        token_stream = np.concatenate([tokens_by_doc[doc_idx] for doc_idx in order])
        doc_ids = table["doc_id"].to_numpy()[order]
        positions = lengths_to_offsets(lengths[order])[:-1]
        return _split_at_sequence_boundaries(
            token_stream,
            doc_ids,
            lengths[order],
            positions,
            sequence_tokens,
            positions[:1],
        )

    return (
        texts.withColumn("shard", lit(0))
        .groupBy("shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def _with_document_key(texts: DataFrame) -> DataFrame:
    return texts.withColumn("key", xxhash64("doc_id", "text"))


@dataclass(frozen=True)
class _Corpus:
    """Corpus-wide statistics needed by every shard. They take one megabyte regardless of corpus size."""

    idf: np.ndarray
    mean_length: float
    n_shards: int

    @classmethod
    def measure(cls, texts: DataFrame, shard_bytes: int) -> "_Corpus":
        schema = "stripe long, counts binary"
        partial_counts = coalesce_scan(texts.select("text")).mapInArrow(
            _count_terms, schema
        )
        stripes = (
            partial_counts.groupBy("stripe")
            .applyInArrow(_sum_stripes, schema)
            .toArrow()
            .sort_by("stripe")
        )
        counts = (
            from_binary(stripes["counts"], np.int64)[0]
            if len(stripes)
            else _zero_counts()
        )
        doc_frequencies, (n_documents, n_terms, n_bytes) = _split_counts(counts)
        idf = compute_idf(doc_frequencies, n_documents)
        return cls(idf, n_terms / max(n_documents, 1), math.ceil(n_bytes / shard_bytes))

    def index(self, texts: DataFrame, tokenizer: DocumentTokenizer) -> CorpusIndex:
        def extract_features(chunk: pa.Array) -> pa.StructArray:
            return struct_array(
                n_tokens=tokenizer.encode(chunk)[1], bag=build_term_bags(chunk)
            )

        features = map_text_chunks(
            extract_features, "n_tokens long, bag binary", "text"
        ).alias("found")
        rows = _with_document_key(texts).select(
            "key", (text_bytes() + ROW_BYTES).alias("n_bytes"), features
        )
        return CorpusIndex(
            rows.select("key", "n_bytes", "found.*"),
            self.n_shards,
            self.idf,
            self.mean_length,
        )


def _zero_counts() -> np.ndarray:
    return np.zeros(N_BUCKETS + 3, np.int64)


def _split_counts(counts: np.ndarray) -> list[np.ndarray]:
    """Return views of the document frequency per term bucket and of the document, term and byte totals."""
    return np.split(counts, [N_BUCKETS])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = _zero_counts()
    doc_frequencies, totals = _split_counts(counts)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            words = TokenizedTexts(chunk, LETTERS_AND_DIGITS)
            hashes = words.hashes()
            np.add.at(
                doc_frequencies,
                get_term_buckets(build_postings(hashes, words.counts)[0]),
                1,
            )
            totals += (
                len(chunk),
                len(hashes),
                (np.diff(words.text_offsets) + ROW_BYTES).sum(),
            )
    if totals[0]:
        bounds = np.arange(_N_STRIPES + 1) * len(counts) // _N_STRIPES
        yield pa.record_batch(
            {"stripe": np.arange(_N_STRIPES), "counts": to_binary(counts, bounds)}
        )


def _sum_stripes(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        from_binary(batch["counts"], np.int64)[0].reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch({"stripe": [key[0].as_py()], "counts": [total.tobytes()]})


def _split_at_sequence_boundaries(
    token_ids: np.ndarray,
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    sequence_tokens: int,
    shard_starts: np.ndarray,
) -> pa.Table:
    """Split documents starting at ``positions`` into one piece per sequence.

    A sequence id encodes the shard in which that sequence starts.
    """
    first_sequences = positions // sequence_tokens
    n_pieces = (positions + lengths - 1) // sequence_tokens - first_sequences + 1
    doc_indices = lengths_to_segment_ids(n_pieces)
    sequence_starts = concat_ranges(first_sequences, n_pieces) * sequence_tokens
    piece_starts = np.maximum(sequence_starts - positions[doc_indices], 0)
    bounds = np.append(
        lengths_to_offsets(lengths)[doc_indices] + piece_starts, len(token_ids)
    )
    shard_ids = np.searchsorted(shard_starts, sequence_starts, side="right") - 1
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices],
            "start": piece_starts,
            "length": np.diff(bounds),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": (shard_ids << 32)
            + (sequence_starts - shard_starts[shard_ids]) // sequence_tokens,
            "offset": positions[doc_indices] + piece_starts - sequence_starts,
            "token_ids": to_binary(token_ids, bounds),
        }
    )
