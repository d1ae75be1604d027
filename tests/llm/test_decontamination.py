"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from findling.llm import cgk
from findling.llm.decontamination import (
    ItemIndex,
    drop_contaminated,
    find_contamination,
)
from findling.llm.jobs import SCHEMAS, find_benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    sort_by_id,
    generate_text,
    table,
)
from tests.support import sort_nulls_first, get_physical_plan, rows, read_table_rows


def reference_min_edit_distance(item, text):
    distances = [0] * (len(text) + 1)
    for i, item_symbol in enumerate(item, start=1):
        previous_row, distances = distances, [i]
        for j, text_symbol in enumerate(text):
            distances.append(
                min(
                    previous_row[j] + (item_symbol != text_symbol),
                    previous_row[j + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return min(distances)


def apply_random_edits(item, n_edits, rng):
    words = item.split()
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], [f"new{position}"], [f"new{position}", words[position]]]
        )
    return " ".join(words)


def make_contaminated_corpus(item_length, edit_percent, n_copies):
    """Generate ten benchmark items, and texts that each contain one with `edit_percent` percent of its words edited."""
    rng = random.Random(item_length)
    items = [(n, generate_text(("item", n), item_length)) for n in range(10)]
    copies = (
        apply_random_edits(items[n % 10][1], item_length * edit_percent // 100, rng)
        for n in range(n_copies)
    )
    return items, [
        f"{generate_text(n, n % 7 * 5)} {copy} {generate_text(-n, n % 3 * 9)}"
        for n, copy in enumerate(copies)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert cgk.substring_edit_distance(item, text) == reference_min_edit_distance(
        item, text
    )


def test_cgk_embedding_is_robust_to_shift_from_single_deletion():
    symbols = np.random.default_rng(0).integers(1, 2**32, 200, np.uint32)
    embeddings = cgk.embed(
        np.array([symbols[:64], symbols[1:65], symbols[100:164]]), range(200)
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.1
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.95


@pytest.mark.parametrize("length", [10, 25, 60, 200])
def test_recall_meets_target_at_max_edit_distance(length):
    items, texts = make_contaminated_corpus(length, 20, 200)
    matches = dict(ItemIndex(items, 20, 0.99, 8).matches(pa.array(texts)))
    assert len(matches) >= 0.99 * len(texts)
    for text_index, match in list(matches.items())[::10]:
        distance = reference_min_edit_distance(
            items[text_index % 10][1].split(), texts[text_index].split()
        )
        assert match == {
            "item_id": text_index % 10,
            "item_words": length,
            "edit_distance": distance,
        }


def test_window_pruning_does_not_change_matches(monkeypatch):
    items, texts = make_contaminated_corpus(30, 20, 60)
    index = ItemIndex(items, 20, 0.3, 8)
    matches_with_pruning = list(index.matches(pa.array(texts)))
    monkeypatch.setattr(
        index, "_possible_windows", lambda symbols: [(30, np.flatnonzero(symbols))]
    )
    assert len(matches_with_pruning) > 30
    assert list(index.matches(pa.array(texts))) == matches_with_pruning


def test_matching_ignores_case_and_punctuation_and_enforces_edit_threshold(spark):
    item = f"Été {generate_text('item', 19)}"
    other_item = generate_text("other", 30)
    benchmark = [
        (1, item),
        (1, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, "..."),
    ]
    words = item.split()
    documents = [
        (1, item),
        (2, f"before.{'!! '.join(words).upper()},after {other_item}"),
        (3, replace_words(item, [2, 7, 12, 17])),
        (4, replace_words(item, [2, 6, 10, 14, 17])),
        (5, " ".join(words[:10])),
        (6, " ".join(words[10:]) + " too short"),
    ]
    matches_df = find_contamination(
        table(spark, documents).orderBy("doc_id").coalesce(1),
        spark.createDataFrame(benchmark, SCHEMAS["benchmark"]),
        item_bytes_per_scan=200,
    )
    assert rows(matches_df) == [
        (1, 1, 20, 0),
        (2, None, 30, 0),
        (2, 1, 20, 0),
        (3, 1, 20, 4),
    ]


def test_drops_only_contaminated_edge_case_documents(spark, odd_docs, either_size):
    item = " ".join(generate_text("article", 120).split()[-30:])
    clean_df = drop_contaminated(
        odd_docs, spark.createDataFrame([(1, item)], SCHEMAS["benchmark"])
    )
    assert clean_df.columns == odd_docs.columns
    assert rows(clean_df.select("doc_id", "text", "row")) == [
        (doc_id, text, "mine")
        for doc_id, text, *_ in sort_by_id(EDGE_CASE_DOCUMENTS)
        if item not in " ".join((text or "").lower().split())
    ]


def test_multi_group_benchmark_is_searched_in_single_pass(spark, either_size):
    rng = random.Random(0)
    items = [(n or None, generate_text(("item", n), 8 + 7 * n)) for n in range(12)]
    copies = [
        apply_random_edits(text, len(text.split()) // 5, rng) for _, text in items
    ]
    documents = [
        (n, f"{generate_text(n, 9)} {copy} {generate_text(-n, 9)}")
        for n, copy in enumerate(copies)
    ]
    documents += [
        documents[3],
        (4, items[1][1]),
        (20, f"{items[0][1]} {items[2][1]}"),
        (21, None),
    ]
    benchmark_df = spark.createDataFrame(items + items[:2], SCHEMAS["benchmark"])
    matches_df = find_contamination(
        table(spark, documents), benchmark_df, item_bytes_per_scan=500
    )
    assert get_physical_plan(matches_df).count("MapInArrow") == 1
    distances = [
        (
            doc_id,
            item_id,
            len(item.split()),
            reference_min_edit_distance(item.split(), (text or "").split()),
        )
        for doc_id, text in documents
        for item_id, item in items
    ]
    assert rows(matches_df) == sort_nulls_first(
        row for row in distances if row[3] <= row[2] // 5
    )


def test_short_distinctive_items_require_exact_match(spark, either_size, caplog):
    short_item = "Name Zorbania's seventeenth prime minister"
    cjk_item = "蓝色的小河马每天早上吃几个苹果"
    benchmark_df = spark.createDataFrame(
        [(1, short_item), (2, cjk_item), (3, "too short"), (4, None)],
        SCHEMAS["benchmark"],
    )
    documents = [
        (n, f"{'x' * n} {short_item.upper().replace(' ', ',  ')}?") for n in range(17)
    ]
    documents += [
        (20, f"请问{cjk_item}呢。{cjk_item}"),
        (21, cjk_item[:-1]),
        (22, "too short"),
    ]
    documents += [
        (23, f"sur{short_item}"),
        (24, f"{short_item}s"),
        (25, replace_words(short_item, [4])),
    ]
    matches_df = find_contamination(table(spark, documents), benchmark_df)
    assert rows(matches_df) == [*((n, 1, 6, 0) for n in range(17)), (20, 2, 1, 0)]
    assert "2 of 4 distinct benchmark items" in caplog.text


def test_empty_tables_have_no_matches(spark, odd_docs, no_docs, either_size):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 20))], SCHEMAS["benchmark"]
    )
    assert rows(find_contamination(no_docs, benchmark_df)) == []
    assert rows(find_contamination(odd_docs, benchmark_df.limit(0))) == []


def test_job_finds_all_exact_matches_without_shuffle(spark, data_dir):
    def tokenize(text):
        return "".join(
            c if c.isalnum() or not c.isascii() else " " for c in text.lower()
        ).split()

    items = {
        row["item_id"]: tokenize(row["text"])
        for row in read_table_rows(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: tokenize(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    normalized_texts = {
        doc_id: f" {' '.join(words)} " for doc_id, words in texts.items()
    }
    exact_matches = {
        (d, i)
        for i, words in items.items()
        for d, text in normalized_texts.items()
        if f" {' '.join(words)} " in text
    }
    matches_df = find_benchmark_contamination(spark, data_dir)
    matches = rows(matches_df)
    assert exact_matches and exact_matches == {
        (doc_id, item_id) for doc_id, item_id, _, distance in matches if distance == 0
    }
    assert all(
        reference_min_edit_distance(items[i], texts[d]) == distance <= 0.2 * length
        for d, i, length, distance in matches
    )
    assert "Exchange" not in get_physical_plan(matches_df)
