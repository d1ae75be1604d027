"""Tests for context-tree weighting (CTW) and unigram scoring."""

import math
import statistics
import zlib
from collections import Counter, defaultdict

import pytest

from findling.llm.context_tree import ContextTreeModel
from findling.llm.jobs import score_with_context_trees
from findling.llm.unigrams import UnigramModel
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    sort_by_id,
    generate_text,
    table,
    words_of,
)
from tests.support import rows, read_table_rows


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and its terminator."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def ctw_log_probability(events, depth, level=0):
    """Return the CTW log probability: an equal mixture of the node's KT estimate and the product over its children."""
    ones = sum(count for (_, bit), count in events.items() if bit)
    total = events.total()
    log_kt = (
        math.lgamma(ones + 0.5)
        + math.lgamma(total - ones + 0.5)
        - math.lgamma(total + 1)
        - math.log(math.pi)
    )
    if level == depth:
        return log_kt
    children = defaultdict(Counter)
    for event, count in events.items():
        children[event[0][level]][event] = count
    log_children = sum(
        ctw_log_probability(child, depth, level + 1) for child in children.values()
    )
    return max(log_kt, log_children) + math.log(
        (1 + math.exp(-abs(log_kt - log_children))) / 2
    )


def reference_ctw_score(train_texts, text, depth):
    counts = defaultdict(Counter)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in get_bit_contexts(train_text, depth)
    ):
        counts[prefix][context, bit] += 1
    return sum(
        ctw_log_probability(counts[prefix] + Counter([(context, bit)]), depth)
        - ctw_log_probability(counts[prefix], depth)
        for prefix, context, bit in get_bit_contexts(text, depth)
    ) / math.log(10)


def reference_base_scores(train_texts, documents):
    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    doc_token_freqs = (
        (doc_id, [counts[token] for token in tokenize(text)])
        for doc_id, text, *_ in documents
    )
    return counts.total(), sorted(
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in doc_token_freqs
    )


def assert_close(actual, expected):
    assert actual == [
        (*exact_fields, pytest.approx(score, rel=1e-9))
        for *exact_fields, score in expected
    ]


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_ctw_scores_match_reference(spark, depth):
    train_texts = [generate_text(i, 60, ["ab", "ba", "né"]) for i in range(5)] + [
        None,
        "ab",
        "ab",
    ]
    texts = ["abba néab ba", "Unseen 語\x00", "", None, "ab"]
    model = ContextTreeModel(table(spark, list(enumerate(train_texts))), depth)
    scored = model.score(table(spark, list(enumerate(texts))), block_bytes=400)
    expected = [
        (doc_id, reference_ctw_score(train_texts, text, depth))
        for doc_id, text in enumerate(texts)
    ]
    assert_close(rows(scored.select("doc_id", "score")), expected)


def test_untrained_model_scores_edge_case_documents_at_eight_bits_per_byte(
    no_docs, odd_docs
):
    model = ContextTreeModel(no_docs)
    scored = model.score(odd_docs)
    doc_sizes = sorted(
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in sort_by_id(EDGE_CASE_DOCUMENTS)
    )
    actual = rows(
        scored.selectExpr("doc_id", "key", "round(bits_per_byte, 9)", "-score")
    )
    assert_close(
        actual,
        [(doc_id, "mine", 8.0, size * math.log10(256)) for doc_id, size in doc_sizes],
    )
    assert rows(model.score(no_docs)) == []


def test_rejects_depth_above_ngram_limit(no_docs):
    with pytest.raises(ValueError, match="depth"):
        ContextTreeModel(no_docs, depth=7)


def test_unigram_scores_match_reference_on_edge_case_documents(odd_docs, no_docs):
    documents = sort_by_id(EDGE_CASE_DOCUMENTS)
    model = UnigramModel(odd_docs.filter("doc_id % 20 != 0"))
    n_tokens, expected = reference_base_scores(
        [text for doc_id, text, *_ in documents if doc_id % 20], documents
    )
    assert model.n_tokens == n_tokens
    assert_close(
        rows(
            model.score(odd_docs, 100_000).select(
                "doc_id", "n_tokens", "n_known", "base_score"
            )
        ),
        expected,
    )
    assert rows(UnigramModel(no_docs).score(no_docs)) == []


def test_job_fits_on_training_fold_only_and_compresses_held_out_documents(
    spark, data_dir
):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    held_out = {
        doc_id for doc_id, _ in documents if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    n_tokens, expected = reference_base_scores(
        [text for doc_id, text in documents if doc_id not in held_out], documents
    )
    actual = sorted(score_with_context_trees(spark, data_dir).collect())
    assert_close(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        expected,
    )
    assert {row.doc_id for row in actual if row.held_out} == held_out
    assert {row.train_tokens for row in actual} == {n_tokens}
    assert statistics.median(row.bits_per_byte for row in actual if row.held_out) < 2.5
