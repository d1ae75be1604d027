"""Tests for substring deduplication."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from findling.llm import substrings
from findling.llm.blocks import (
    MAX_BLOCK_BYTES,
    MIN_BLOCK_BYTES,
    choose_block_bytes,
    decode_delta_varints,
)
from findling.llm.jobs import deduplicate_passages
from findling.llm.jobs_sql import PASSAGES_REMOVED_SQL
from findling.llm.substrings import remove_duplicate_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_by_id,
    generate_text,
    table,
    words_of,
)
from tests.support import assert_same_table, get_physical_plan, rows, run_sql


def reference_remove_duplicate_substrings(documents, window_words):
    seen, results = set(), []
    for doc_id, text, *_ in sort_by_id(documents):
        words, removed = words_of(text), set()
        for start in range(len(words) - window_words + 1):
            window = tuple(words[start : start + window_words])
            if window in seen:
                removed.update(range(start, start + window_words))
            seen.add(window)
        results.append(
            (
                doc_id,
                len(words),
                sorted(removed),
                [w for pos, w in enumerate(words) if pos not in removed],
            )
        )
    return sorted(results)


def to_reference_format(result):
    records = []
    for row in result.collect():
        removed = [
            pos
            for start, length in row.removed_spans
            for pos in range(start, start + length)
        ]
        assert row.n_removed == len(removed)
        records.append((row.doc_id, row.n_words, removed, words_of(row.text)))
    return sorted(records)


@pytest.mark.parametrize(
    ("depth", "counters_per_byte"), [(2, 0.6), (1, 0.00001), (3, 2.0)]
)
def test_edge_case_documents_match_reference_for_any_sketch_size(
    odd_docs, depth, counters_per_byte
):
    result = remove_duplicate_passages(
        odd_docs, 20, depth, counters_per_byte, block_bytes=150_000
    )
    assert to_reference_format(result) == reference_remove_duplicate_substrings(
        EDGE_CASE_DOCUMENTS, 20
    )


def test_overlapping_duplicate_windows_match_reference(spark):
    documents = [(i * 7 % 90, generate_text(i, i % 25, ["a", "b"])) for i in range(90)]
    result = remove_duplicate_passages(
        table(spark, documents), window_words=3, block_bytes=3000
    )
    assert to_reference_format(result) == reference_remove_duplicate_substrings(
        documents, 3
    )


def test_preserves_whitespace_and_passthrough_columns(spark):
    docs = table(
        spark, [(1, " a  b\nc "), (2, "x\n\ta b c\ny  z\n"), (3, "a b c"), (4, None)]
    )
    result = remove_duplicate_passages(docs, window_words=3)
    assert result.columns == [*docs.columns, "removed_spans"]
    assert rows(result.select("doc_id", "text", "n_removed", "row", "block")) == [
        (1, " a  b\nc ", 0, "mine", "mine"),
        (2, "x\n\ty  z\n", 3, "mine", "mine"),
        (3, "", 3, "mine", "mine"),
        (4, None, 0, "mine", "mine"),
    ]


def test_sketch_filters_out_most_unique_windows_before_exact_pass():
    block = pa.table(
        {"block": [0], "doc_id": [1], "text": [generate_text("unique", 10_000)]}
    )
    finder = substrings._DuplicateWindowFinder(
        window_words=20, depth=2, slices_per_row=1, slice_width=40_000, n_groups=3
    )
    sketches = finder.sketch(block)
    estimates = [
        substrings._merge_sketches(sketches.filter(pc.field("slice") == row))
        for row in range(2)
    ]
    candidates, _ = decode_delta_varints(
        finder.candidates(block, pa.concat_tables(estimates))["positions"]
    )
    assert 0 < len(candidates) < 700


@pytest.mark.parametrize("corpus_bytes", [1, 30 * 10**9, 10**12, 10**13, 10**14])
def test_block_size_is_bounded_and_avoids_small_shuffle_messages(corpus_bytes):
    block_bytes = choose_block_bytes(corpus_bytes)
    n_blocks = corpus_bytes / block_bytes
    words_per_block = block_bytes / 6
    assert MIN_BLOCK_BYTES <= block_bytes <= MAX_BLOCK_BYTES
    assert words_per_block / n_blocks > 24


def test_empty_input_returns_no_rows(no_docs):
    assert rows(remove_duplicate_passages(no_docs)) == []


def test_job_matches_reference_sql_with_single_file_scan_in_final_plan(spark, data_dir):
    result = deduplicate_passages(spark, data_dir)
    assert_same_table(result.toArrow(), run_sql(data_dir, PASSAGES_REMOVED_SQL))
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
