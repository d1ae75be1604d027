"""Tests for near-duplicate detection and connected components."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from findling.llm import components, near_duplicates
from findling.llm.components import find_connected_components
from findling.llm.jobs import group_near_duplicates
from findling.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from findling.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from findling.llm.shingles import TensoredBands
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    replace_words,
    sort_by_id,
    generate_text,
    table,
    words_of,
)
from tests.support import assert_same_table, rows, run_sql


def shingle_set(text, shingle_size):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_duplicate_pairs(documents, shingle_size):
    shingle_sets = [
        (doc_id, shingle_set(text, shingle_size))
        for doc_id, text, *_ in sort_by_id(documents)
    ]
    pairs = itertools.combinations(shingle_sets, 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def reference_duplicate_groups(documents, shingle_size):
    roots = reference_connected_components(
        reference_duplicate_pairs(documents, shingle_size)
    )
    shingle_counts = (
        (doc_id, len(shingle_set(text, shingle_size)))
        for doc_id, text, *_ in sort_by_id(documents)
    )
    return sorted(
        (
            doc_id,
            n_shingles,
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, n_shingles in shingle_counts
    )


def cloud(n_documents):
    """Generate variants of one text, excluding the original, with pairwise similarities on both sides of the threshold."""
    rng = random.Random(1)
    original = generate_text("cloud", 120)
    edit_positions = range(4, 120, 8)
    return [
        (
            n,
            replace_words(
                original, rng.sample(edit_positions, rng.randint(2, 5)), n % 2
            ),
        )
        for n in range(n_documents)
    ]


def test_edge_case_groups_match_brute_force(odd_docs, either_size):
    assert rows(find_near_duplicates(odd_docs)) == reference_duplicate_groups(
        EDGE_CASE_DOCUMENTS, 5
    )


def test_finds_all_borderline_and_transitive_duplicates(spark):
    words = generate_text("chain", 400).split()
    chain = [
        (1000 + step * 17 % 40, " ".join(words[6 * step : 6 * step + 100]))
        for step in range(40)
    ]
    boundary_cases = [
        (2000, "a b c d e f g h"),
        (2001, "a b c d e f g h i"),
        (2002, "z a b c d e f g h y"),
    ]
    documents = cloud(150) + chain + boundary_cases
    expected = reference_duplicate_groups(documents, 5)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert expected[-2:] == [(2001, 5, 2000, False), (2002, 6, 2002, True)]
    assert rows(find_near_duplicates(table(spark, documents))) == expected


def test_prefix_filter_keeps_all_cross_group_duplicates_with_few_false_positives(
    spark, either_size
):
    documents = cloud(80) + [
        (100 + n, f"{generate_text('shared', 70)} {generate_text(n, 30)}")
        for n in range(40)
    ]
    docs_df = table(spark, documents).select(
        "doc_id", "text", expr("IF(doc_id < 30, 0, doc_id) AS component_id")
    )
    candidate_pairs = {
        tuple(sorted(pair[:2]))
        for pair in rows(
            near_duplicates._SimilarityRule(5, 80).pairs_across_groups(docs_df)
        )
    }
    expected_pairs = {
        pair for pair in reference_duplicate_pairs(documents, 5) if pair[1] >= 30
    }
    assert expected_pairs and expected_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.5 * len(expected_pairs)


def test_heavily_edited_copies_are_not_joined_to_large_duplicate_group(
    spark, monkeypatch
):
    join_row_counts = []
    salted_join = near_duplicates.salted_join

    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(near_duplicates, "salted_join", salted_join_spy)
    rng = random.Random(2)
    original = generate_text("popular", 200)
    documents = [
        (
            n,
            replace_words(
                original, rng.sample(range(4, 196, 5), 1 if n < 200 else 6), n
            ),
        )
        for n in range(300)
    ]
    docs_df = table(spark, documents).select(
        "doc_id", "text", expr("IF(doc_id < 200, 0, doc_id) AS component_id")
    )
    assert (
        rows(near_duplicates._SimilarityRule(5, 80).pairs_across_groups(docs_df)) == []
    )
    assert join_row_counts and sum(join_row_counts) < len(documents)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefix_filter_keeps_duplicate_pairs_across_set_sizes(spark, percent):
    words = generate_text("shortened", 104).split()
    sizes = [*range(1, 101), 100]
    docs_df = table(
        spark, [(n, " ".join(words[: size + 4])) for n, size in enumerate(sizes)]
    )
    candidates_df = near_duplicates._SimilarityRule(5, percent).pairs_across_groups(
        docs_df.withColumn("component_id", col("doc_id"))
    )
    expected_pairs = {
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sizes), 2)
        if 100 * a >= percent * b
    }
    assert {tuple(sorted(pair[:2])) for pair in rows(candidates_df)} == expected_pairs


def test_large_duplicate_group_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    confirm = near_duplicates._SimilarityRule.confirm

    def confirm_spy(rule, pairs, texts):
        comparison_counts.append(pairs.count())
        return confirm(rule, pairs, texts)

    monkeypatch.setattr(near_duplicates._SimilarityRule, "confirm", confirm_spy)
    original = generate_text("popular", 150)
    docs_df = table(
        spark,
        [
            (n, replace_words(original, [n % 150] if n % 4 else [], n))
            for n in range(1, 801)
        ],
    )
    assert rows(find_near_duplicates(docs_df).groupBy("component_id").count()) == [
        (1, 800)
    ]
    assert sum(comparison_counts) < 5 * 800


def test_tensored_lsh_collision_rate_matches_theoretical_probability():
    rng, n_pairs = np.random.default_rng(0), 4000
    bands = TensoredBands.for_similarity(0.8, max_miss=0.15)
    shingles = rng.integers(0, 2**64, (n_pairs, 50), np.uint64)
    offsets = np.arange(n_pairs + 1) * 45
    half_band_matches = bands.halves(shingles[:, :45].ravel(), offsets) == bands.halves(
        shingles[:, 5:].ravel(), offsets
    )
    collisions = half_band_matches[:, ::2].any(axis=1) & half_band_matches[:, 1::2].any(
        axis=1
    )
    assert bands.n_halves == 4
    assert half_band_matches.mean() == pytest.approx(0.8**3, abs=0.01)
    assert collisions.mean() == pytest.approx((1 - (1 - 0.8**3) ** 4) ** 2, abs=0.02)


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)),
    ]
    result = find_connected_components(
        spark.createDataFrame(edges, "first long, second long")
    )
    assert rows(result.parents) == sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )


def test_connected_components_of_fork_chain_and_duplicate_edges(spark, either_size):
    edges = [(9, 1), (2, 9), (2, 9), (12, 11), (11, 10), (20, 20)]
    result = find_connected_components(
        spark.createDataFrame(edges, "first long, second long")
    )
    assert rows(result.parents) == [(2, 1), (9, 1), (11, 10), (12, 10)]


def test_star_graphs_converge_without_iterating(spark, monkeypatch):
    monkeypatch.setattr(
        components, "_step", lambda *_: pytest.fail("there was nothing to move")
    )
    result = find_connected_components(
        spark.createDataFrame(
            [(1, 2), (3, 1), (1, 3), (7, 8)], "first long, second long"
        )
    )
    assert rows(result.parents) == [(2, 1), (3, 1), (8, 7)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    canonical_ids = sorted(
        {
            doc_id
            for doc_id, *_, is_canonical in reference_duplicate_groups(
                EDGE_CASE_DOCUMENTS, 5
            )
            if is_canonical
        }
    )
    assert deduplicated_df.columns == odd_docs.columns
    assert rows(deduplicated_df.select("doc_id", "kept", "component_id")) == [
        (doc_id, "mine", "mine") for doc_id in canonical_ids
    ]


def test_empty_table_has_no_groups(no_docs):
    assert rows(find_near_duplicates(no_docs)) == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_table(
        group_near_duplicates(spark, data_dir).toArrow(),
        run_sql(data_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )
