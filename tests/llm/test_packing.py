"""Tests for BM25 retrieval and retrieval-based sequence packing."""

import dataclasses
import itertools
import math
import pickle
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from findling.llm import bm25, chains, retrieval
from findling.llm.arrays import from_binary
from findling.llm.bm25 import (
    N_BUCKETS,
    Bm25Index,
    get_term_buckets,
    compute_idf,
    build_postings,
)
from findling.llm.corpus import select_texts
from findling.llm.jobs import pack_related_documents
from findling.llm.packing import _Corpus, assemble_sequences, pack_by_retrieval
from findling.llm.words import TokenizedTexts
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_by_id, generate_text, table
from tests.support import rows, settings, read_table_rows


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are non-empty and contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


def make_trilingual_corpus(n_texts):
    """Generate texts from three vocabularies. All share a few words, and some mix in another vocabulary."""
    languages = [
        [start + end for start in starts for end in "aeiou"]
        for starts in ("bd", "kl", "rs")
    ]
    return [
        f"{generate_text(n, n % 90, languages[n % 3])} {generate_text(n, 2, ['zu'])} {generate_text(n, n % 11 // 9, languages[n % 2])}"
        for n in range(n_texts)
    ]


def test_index_scores_match_bm25_formula():
    texts = [
        generate_text(i, 5 + i, ["ka", "lo", "mi", "nu", "pe", "ra"]) for i in range(60)
    ] + [""]
    words = TokenizedTexts(pa.array(texts))
    bags = [Counter(text.split()) for text in texts]
    doc_freqs = np.bincount(
        get_term_buckets(build_postings(words.hashes(), words.counts)[0]),
        minlength=N_BUCKETS,
    )
    index = Bm25Index(
        pa.array(texts), compute_idf(doc_freqs, len(texts)), words.counts.mean()
    )

    def score_term(term, bag):
        doc_freq = sum(term in other for other in bags)
        idf = math.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / words.counts.mean()))
        )

    for seed in (0, 31, 60):
        expected = [sum(score_term(term, bag) for term in bags[seed]) for bag in bags]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("dense_cells", [0, 5000, 1 << 20])
def test_shard_scores_are_independent_of_dense_matrix_size(monkeypatch, dense_cells):
    monkeypatch.setattr(bm25, "_DENSE_CELLS", dense_cells)
    texts = pa.array([generate_text(i, i % 90) for i in range(1500)])
    bags = bm25.build_term_bags(texts)
    all_postings, shard = (
        bm25.ShardPostings(*from_binary(subset, np.uint64))
        for subset in (bags, bags[:1000])
    )
    idf = compute_idf(
        np.bincount(
            get_term_buckets(from_binary(bags, np.uint64)[0]), minlength=N_BUCKETS
        ),
        1500,
    )
    seeds = np.arange(0, 1500, 6)
    positions = np.flatnonzero(np.arange(1000) % 7)
    full_index = Bm25Index(texts, idf, 45)
    scorer = bm25.Bm25Scorer(
        bm25.QueryIndex(all_postings.as_queries(seeds, np.arange(250)), 250), idf, 45
    )
    actual = np.vstack([scores.copy() for _, scores in scorer.scores(shard, positions)])
    np.testing.assert_allclose(
        actual.T, [full_index.scores(seed)[positions] for seed in seeds], rtol=1e-5
    )


def test_grouping_queries_preserves_scores_and_reduces_sparse_updates():
    texts = pa.array([*make_trilingual_corpus(1499), None])
    bags, offsets = from_binary(bm25.build_term_bags(texts), np.uint64)
    shard = bm25.ShardPostings(bags, offsets)
    seeds = np.arange(4, 1500, 5)
    idf = compute_idf(np.bincount(get_term_buckets(bags), minlength=N_BUCKETS), 1500)
    queries = bm25.QueryIndex(shard.as_queries(seeds, np.arange(300)), 300)
    full_index = Bm25Index(texts, idf, 45)

    def count_sparse_updates(seeds):
        scorer = bm25.Bm25Scorer(queries, idf, 45)
        actual = np.full((1500, 300), np.nan)
        with mock.patch.object(
            scorer, "_add_listed", wraps=scorer._add_listed
        ) as add_listed_spy:
            for positions, scores in scorer.scores(shard, np.arange(1500)):
                actual[positions] = scores
        np.testing.assert_allclose(
            actual.T, [full_index.scores(seed) for seed in seeds], rtol=1e-5
        )
        return sum(call.args[3].sum() for call in add_listed_spy.call_args_list)

    ungrouped_updates = count_sparse_updates(seeds)
    assert count_sparse_updates(seeds[queries.regroup(idf)]) < 0.7 * ungrouped_updates
    assert len(queries.bounds) > 3


@pytest.mark.parametrize("n_texts", [0, 1500])
def test_pickled_shard_is_compact_and_round_trips(n_texts):
    texts = pa.array(
        [
            None,
            "again " * 50 * n_texts,
            *(generate_text(i, 200) for i in range(n_texts)),
        ]
    )
    shard = bm25.ShardPostings(*from_binary(bm25.build_term_bags(texts), np.uint64))
    serialized = pickle.dumps(shard)
    np.testing.assert_equal(vars(pickle.loads(serialized)), vars(shard))
    assert (
        len(serialized)
        < 3 * len(shard.terms) + 4 * len(shard.vocabulary) + 30 * len(shard) + 1000
    )


def test_pruning_used_documents_shrinks_index_without_changing_chains(
    spark, tokenizer, monkeypatch
):
    texts = select_texts(
        table(spark, list(enumerate([*make_trilingual_corpus(590), *[None] * 10])))
    )
    corpus = _Corpus.measure(texts, 40_000)
    index = corpus.index(texts, tokenizer)
    text_by_key = dict(texts.selectExpr("xxhash64(doc_id, text)", "text").collect())
    full_index = Bm25Index(
        pa.array([text_by_key[key] for key in index.keys]),
        corpus.idf,
        corpus.mean_length,
    )
    selections = list(chains.build_chains(index, 10, 512))
    is_unused = np.ones(600, bool)
    for _, seed, doc_idx in selections:
        if seed != doc_idx:
            assert full_index.scores(seed)[doc_idx] == pytest.approx(
                full_index.scores(seed)[is_unused].max(), rel=1e-5
            )
        is_unused[doc_idx] = False
    unpruned_bytes = index._shards.toArrow().nbytes
    monkeypatch.setattr(retrieval, "_SHED_BYTES", 0)
    assert list(chains.build_chains(index, 10, 512)) == selections
    assert index._shards.toArrow().nbytes < unpruned_bytes / 2


def test_every_token_of_edge_case_documents_is_packed_exactly_once(
    odd_docs, tokenizer, plain_ids
):
    pieces = (
        pack_by_retrieval(odd_docs, tokenizer, 64, shard_bytes=200_000)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    packed = []
    for piece in pieces:
        if piece.start == 0:
            packed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (packed[-1][0], len(packed[-1][2]))
        packed[-1][2].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    expected = [
        (doc_id, plain_ids(text))
        for doc_id, text, *_ in sort_by_id(EDGE_CASE_DOCUMENTS)
    ]
    assert sorted(packed) == sorted((doc_id, len(ids), ids) for doc_id, ids in expected)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) == 64
    assert sum(length < 64 for length in lengths.values()) <= 4


def test_sequences_group_documents_by_topic(spark, tokenizer):
    topics = [[f"{start}{end}" for end in "aeiou"] for start in "bdfgklmn"]
    docs = table(spark, [(i, generate_text(i, 30, topics[i % 8])) for i in range(320)])
    sequences = assemble_sequences(pack_by_retrieval(docs, tokenizer, 256)).collect()
    assert all(
        len(sequence.token_ids) == 4 * sum(sequence.lengths) for sequence in sequences
    )
    pairs = [
        pair for sequence in sequences for pair in itertools.pairwise(sequence.doc_ids)
    ]
    assert sum(first % 8 == second % 8 for first, second in pairs) > 0.9 * len(pairs)


def test_nearest_neighbours_are_packed_together_across_shards(
    spark, tokenizer, plain_ids, either_size
):
    words = [
        word
        for word in sorted(set(generate_text("words", 9000).split()))
        if len(plain_ids(word)) == 2
    ]
    # All texts share their first 60 words; the last three are unique to each document pair.
    texts = [
        " ".join(words[:60] + words[60 + 3 * pair : 63 + 3 * pair])
        for pair in range(40)
    ]
    docs = table(spark, [(i, texts[i // 2]) for i in range(80)])
    first_pieces = pack_by_retrieval(docs, tokenizer, 64, shard_bytes=6000).filter(
        "start = 0"
    )
    doc_order = [
        doc_id
        for _, _, doc_id in rows(first_pieces.select("sequence_id", "offset", "doc_id"))
    ]
    assert sorted(doc_order) == list(range(80))
    assert (
        sum(
            first // 2 == second // 2 for first, second in itertools.pairwise(doc_order)
        )
        >= 32
    )


def test_chains_select_top_scoring_unused_document_across_shards(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(chains, "_FIRST_DEPTH", 2)
    documents = [
        (n, generate_text(n % 380, 5 + n % 380 % 40) if n % 50 else None)
        for n in range(400)
    ]
    texts = select_texts(table(spark, documents))
    corpus = _Corpus.measure(texts, 10_000)
    index = corpus.index(texts, tokenizer)
    text_by_key = dict(texts.selectExpr("xxhash64(doc_id, text)", "text").collect())
    full_index = Bm25Index(
        pa.array([text_by_key[key] for key in index.keys]),
        corpus.idf,
        corpus.mean_length,
    )
    is_unused = np.ones(400, bool)
    for _, seed, doc_idx in chains.build_chains(index, 12, 256):
        assert is_unused[doc_idx]
        if seed != doc_idx:
            assert full_index.scores(seed)[doc_idx] == pytest.approx(
                full_index.scores(seed)[is_unused].max(), rel=1e-5
            )
        is_unused[doc_idx] = False
    assert corpus.n_shards > 10 and not is_unused.any()


def test_top_k_search_limits_task_output_without_losing_neighbours(
    spark, tokenizer, monkeypatch
):
    texts = select_texts(
        table(spark, [(n, generate_text(n, 5 + n % 40)) for n in range(4000)])
    )
    corpus = _Corpus.measure(texts, 110_000)
    index = corpus.index(texts, tokenizer)
    text_by_key = dict(texts.selectExpr("xxhash64(doc_id, text)", "text").collect())
    full_index = Bm25Index(
        pa.array([text_by_key[key] for key in index.keys]),
        corpus.idf,
        corpus.mean_length,
    )
    output_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(texts).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def count_output_bytes(batches):
            for batch in func(batches):
                output_bytes.add(batch.nbytes)
                yield batch

        return map_in_arrow(df, count_output_bytes, schema)

    monkeypatch.setattr(type(texts), "mapInArrow", map_in_arrow_spy)
    seeds = np.arange(0, 4000, 20)
    is_candidate = np.arange(4000) % 10 > 0
    top_k = index.best(seeds, is_candidate, 800)
    for seed, hits in zip(seeds, top_k):
        assert len(set(hits)) == 800 and is_candidate[hits].all()
        np.testing.assert_allclose(
            full_index.scores(seed)[hits],
            -np.sort(-full_index.scores(seed)[is_candidate])[:800],
            rtol=1e-5,
        )
    assert 8 * top_k.size <= output_bytes.value < 2 * 8 * top_k.size


def test_top_k_is_complete_when_one_task_holds_all_hits(spark, tokenizer):
    texts = select_texts(table(spark, [(i, None) for i in range(2000)]))
    index = _Corpus.measure(texts, 128_000).index(texts, tokenizer)
    seeds = np.arange(0, 2000, 125)
    with mock.patch.object(index, "_search", wraps=index._search) as search_spy:
        for _ in range(2):
            assert (
                index.best(seeds, np.ones(2000, bool), 400)
                == (seeds[:, None] + np.arange(1, 401)) % 2000
            ).all()
    assert search_spy.call_count == 3


@pytest.mark.parametrize("n_partitions", [2, 10])
def test_shards_are_balanced_across_tasks_regardless_of_shuffle_partitions(
    spark, tokenizer, n_partitions
):
    texts = select_texts(table(spark, [(i, generate_text(i, 20)) for i in range(400)]))
    corpus = dataclasses.replace(_Corpus.measure(texts, 10_000), n_shards=16)
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        index = corpus.index(texts, tokenizer)
    assert len(index.keys) == 400
    assert list(
        Counter(index._shards.selectExpr("spark_partition_id()").collect()).values()
    ) == [4, 4, 4, 4]


def test_duplicate_heavy_corpus_is_balanced_and_independent_of_partitioning(
    spark, tokenizer
):
    docs = table(
        spark, [(i, generate_text(i if i % 2 else "copy", 20)) for i in range(1200)]
    )
    pieces, repartitioned_pieces = (
        pack_by_retrieval(docs.repartition(n), tokenizer, 128, shard_bytes=45_000)
        for n in (1, 5)
    )
    assert rows(pieces) == rows(repartitioned_pieces)
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces.filter("start = 0").collect()
    )
    assert docs_per_shard.total() == 1200
    assert max(docs_per_shard.values()) < 170


def test_empty_input_returns_no_rows(no_docs, tokenizer):
    assert rows(pack_by_retrieval(no_docs, tokenizer)) == []


def test_job_packs_every_document_with_minimal_padding(spark, data_dir, plain_ids):
    ids_by_doc = {
        row["doc_id"]: np.array(plain_ids(row["text"]), "<u4")
        for row in read_table_rows(data_dir, "documents")
    }
    pieces = pack_related_documents(spark, data_dir).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) == 4096
    assert lengths.total() > 0.99 * 4096 * len(lengths)
