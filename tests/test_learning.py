"""Tests for trained models and indexes: persistence, error bounds and leakage of held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from findling.encoders.vocabulary import WordModelEncoder
from findling.errors import NotSettledError
from findling.functions.matrices import to_vectors, normalize_rows
from findling.functions.vectors import map_vectors
from findling.learning import kmeans
from findling.learning.cells import CellRouter
from findling.learning.clusters import Clustering
from findling.learning.codes import ProductQuantizer
from findling.learning.totals import sum_over_vectors
from findling.operators.approximate import CellIndex, search_cells
from findling.operators.blocks import BLOCK_VECTORS_SETTING
from findling.operators.compression import CompressedIndex
from findling.operators.search import top_k
from findling.plans.approximate import coded_index_search, reduced_index_search
from findling.plans.learning import learn_relevance_model, learn_text_encoder
from findling.runtime import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING, materialize
from findling.sources.index import IndexSpec
from findling.sources.workspace import Workspace
from tests import brute_force
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    LARGE_SCALE_CONF,
    rows,
    count_scanned_rows,
    settings,
    get_shuffle_write_bytes,
)


def make_vector_df(spark, key_col, matrix):
    keys = list(map(str, range(len(matrix))))
    return spark.createDataFrame(
        pa.table({key_col: keys, "embedding": to_vectors(np.float32(matrix))})
    )


def make_clustered_vectors(n_vectors, n_clusters, dimension, noise_scale, seed=0):
    """Generate unit vectors clustered around random directions that do not depend on ``seed``."""
    directions = np.random.default_rng(0).normal(size=(n_clusters, dimension))
    rng = np.random.default_rng(seed + 1)
    noise = noise_scale * rng.normal(size=(n_vectors, dimension))
    return np.float32(
        normalize_rows(directions[rng.integers(n_clusters, size=n_vectors)] + noise)
    )


def recall(matches, queries, vectors):
    fifth_best = np.sort(queries.astype(np.float64) @ vectors.T)[:, -5]
    assert len(matches) == 5 * len(queries)
    return np.mean(
        [score >= fifth_best[int(query_id)] - 1e-6 for query_id, _, _, score in matches]
    )


@pytest.fixture(scope="module")
def large(spark):
    vectors = make_clustered_vectors(70_000, 60, 16, 0.3)
    return vectors, materialize(make_vector_df(spark, "id", vectors))


def test_kmeans_considers_all_rows_of_large_table_for_seeding_and_training(
    spark, large
):
    vectors, records = large
    with_outlier = records.union(spark.sql("SELECT 'far', array_repeat(500F, 16)"))
    result = kmeans.train(with_outlier, 16, 2, min_gain=0.01)
    assert sorted(result.sizes[0]) == [1, 70_000]
    assert result.means[0, result.sizes.argmax()] == pytest.approx(
        vectors.mean(axis=0, dtype=np.float64), abs=1e-12
    )


def test_clustering_and_quantization_meet_error_bounds_on_large_table(large):
    vectors, records = large
    clustering = Clustering.fit(records, 32, 16)
    assigned = (
        clustering.assign(records)
        .selectExpr("int(id)", "cluster_no", "distance")
        .toArrow()
        .sort_by("id")
    )
    assert (
        kmeans.find_nearest_centroids(vectors, clustering.centres)[:, 0]
        == assigned["cluster_no"]
    ).mean() >= 0.98
    assert (
        np.sum(assigned["distance"].to_numpy())
        <= 0.75 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    ((error,),) = rows(
        ProductQuantizer.fit(records, 2, 16)
        .encode(records)
        .selectExpr("sum(squared_error)")
    )
    assert error <= 0.3 * len(vectors)


def test_cell_index_meets_recall_target_with_few_probes_on_large_table(
    spark, workspace, large
):
    (vectors, records), queries = large, make_clustered_vectors(
        100, 60, 16, 0.3, seed=1
    )
    cell_index = CellIndex.build(workspace.index(), records, IndexSpec(16))
    assert cell_index.default_probes < cell_index.router.n_cells / 10
    assert (
        recall(
            rows(cell_index.search(make_vector_df(spark, "query_id", queries))),
            queries,
            vectors,
        )
        >= 0.9
    )


def test_priority_threshold_prunes_seed_candidates_without_changing_centroids(
    spark, large
):
    _, records = large
    candidates = records.selectExpr(
        "-1 / ln(xxhash64(id) / pow(2, 64) + 0.5) AS priority"
    )
    assert 256 <= kmeans._filter_by_priority(candidates, 256).count() < 600
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        with_threshold = kmeans.train(records, 16, 8, min_gain=0.5)
    assert with_threshold.means == pytest.approx(
        kmeans.train(records, 16, 8, min_gain=0.5).means
    )


def test_training_raises_if_not_converged(spark):
    records = make_vector_df(spark, "id", make_clustered_vectors(500, 9, 8, 1.0))
    with pytest.raises(NotSettledError):
        kmeans.train(records, 8, 20, min_gain=0.0001, max_passes=2)
    with pytest.raises(NotSettledError):
        Clustering.fit(records, 20, 8, max_unsettled=0, max_passes=1)


@pytest.mark.parametrize(
    "job", [reduced_index_search, coded_index_search], ids=lambda job: job.__name__
)
def test_small_shortlist_preserves_recall(spark, data_root, job):
    brute_force.shortlisted_matches(
        rows(job(spark, f"{data_root}/sf0.1")), f"{data_root}/sf0.1"
    )


def test_search_skips_files_of_unprobed_cells_before_and_after_upserts(
    spark, workspace
):
    vectors = make_clustered_vectors(3000, 30, 16, 0.1)
    with settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        cell_index = CellIndex.build(
            workspace.index(), make_vector_df(spark, "id", vectors), IndexSpec(16)
        )
        cell_index.upsert(
            make_vector_df(spark, "id", vectors[:1999:-1]).selectExpr("*", "1L AS seq"),
            "seq",
        )
    routed = make_vector_df(spark, "query_id", vectors[:2]).withColumn(
        "cell", cell_index.router.nearest_cells(6)
    )
    for version, n_stored in enumerate([3000, 4000]):
        assert (
            0
            < count_scanned_rows(
                top_k(cell_index.index.read(version), routed, within="cell"),
                "embedding",
            )
            < n_stored / 3
        )


def test_search_probes_more_cells_until_k_matches_are_found(spark, workspace):
    vectors = np.random.default_rng(0).normal(size=(100, 8))
    CellIndex.build(
        workspace.index(), make_vector_df(spark, "id", vectors), IndexSpec(8)
    )
    cell_index = CellIndex(workspace.index())
    queries = make_vector_df(spark, "query_id", vectors[:1])
    assert cell_index.search(queries, k=12, n_probes=1).count() == 12
    assert rows(cell_index.search(queries, k=100, n_probes=1)) == rows(
        top_k(cell_index.index.read(), queries, 100)
    )


def test_duplicate_vectors_are_written_by_multiple_tasks(spark, workspace):
    vectors = np.random.default_rng(0).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    cell_index = CellIndex.build(
        workspace.index(), make_vector_df(spark, "id", vectors), IndexSpec(8)
    )
    assert (
        max(count for _, count in rows(cell_index.index.read().groupBy("cell").count()))
        >= 1000
    )
    assert (
        max(
            count
            for _, count in rows(
                cell_index.index.read().groupBy("_metadata.file_name").count()
            )
        )
        < 1000
    )


def test_upsert_that_rewrites_index_keeps_files_sorted_by_cell(spark, workspace):
    vectors = np.random.default_rng(0).normal(size=(400, 8))
    cell_index = CellIndex.build(
        workspace.index(), make_vector_df(spark, "id", vectors), IndexSpec(8)
    )
    with settings(spark, LARGE_SCALE_CONF):
        cell_index.upsert(
            make_vector_df(spark, "id", -vectors[:200]).selectExpr("*", "1L AS seq"),
            "seq",
        )
    assert cell_index.index.table.snapshot().changes == {}
    file_cell_counts = rows(
        cell_index.index.read().groupBy("_metadata.file_name", "cell").count()
    )
    assert sum(count for _, _, count in file_cell_counts) == 400
    assert [cell for _, cell, _ in file_cell_counts] == sorted(
        cell for _, cell, _ in file_cell_counts
    )


def test_compressed_scores_stay_within_one_percent_with_dominant_component(
    spark, workspace
):
    # With plain 8-bit quantization, one dominant component would push all the others below one quantization step.
    vectors = np.full((20, 384), 0.0039) + np.eye(20, 384)
    vectors *= np.logspace(-2, 6, 20)[:, None]
    queries = np.vstack([np.ones(384), np.eye(3, 384)])
    index = CompressedIndex(workspace.table("compressed"))
    index.rebuild(make_vector_df(spark, "id", vectors), IndexSpec())
    assert rows(index.table.read().selectExpr("max(octet_length(code))")) == [(400,)]
    matches = rows(index.search(make_vector_df(spark, "query_id", queries), k=20))
    assert len(matches) == 80
    for query_id, _, key, estimate in matches:
        query = queries[int(query_id)]
        vector = vectors[int(key)]
        assert abs(estimate - query @ vector) <= 0.01 * np.linalg.norm(
            query
        ) * np.linalg.norm(vector)


def test_held_out_articles_do_not_affect_stored_encoder(spark, tmp_path):
    articles = make_edge_case_tables()["articles"]
    models = []
    rewritten = [
        row | {"title": "ethics unheard of"} if row["row_key"] % 5 == 0 else row
        for row in articles
    ]
    for name, export in {"original": articles, "rewritten": rewritten}.items():
        workspace = Workspace(spark)
        learn_text_encoder(
            spark,
            write_tables(tmp_path / name, {"articles": export}),
            work_dir=workspace.path,
        )
        table = workspace.table("text_encoder")
        assert table.snapshot().properties == {
            "encoder": WordModelEncoder.from_table(table).name,
            "dimension": 384,
        }
        models.append(dict(rows(table.read())))
    assert models[0] == {
        token: pytest.approx(vector, abs=1e-5) for token, vector in models[1].items()
    }


def test_held_out_grades_do_not_affect_predicted_probabilities(spark, tmp_path):
    tables = make_edge_case_tables()
    flipped_labels = [
        (
            row | {"grade": 3 - row["grade"]}
            if row["query_id"] % 5 == 0 and row["grade"] is not None
            else row
        )
        for row in tables["relevance_labels"]
    ]
    original = rows(
        learn_relevance_model(spark, write_tables(tmp_path / "original", tables))
    )
    tables["relevance_labels"] = flipped_labels
    changed = rows(
        learn_relevance_model(spark, write_tables(tmp_path / "flipped", tables))
    )
    assert original
    assert changed == [
        (query, key, not relevant, pytest.approx(prob))
        for query, key, relevant, prob in original
    ]


def assign_to_cells(spark, vectors, n_centroids, n_offsets):
    offsets = np.float32(
        np.random.default_rng(0).normal(size=(n_offsets, vectors.shape[1])) / 100
    )
    router = CellRouter(vectors[:n_centroids], offsets)
    return router, materialize(
        make_vector_df(spark, "id", vectors).withColumn(
            "cell", router.nearest_cells(1)[0]
        )
    )


def test_large_query_set_is_not_shuffled_once_per_probed_cell(spark):
    vectors = make_clustered_vectors(3000, 6, 384, 0.3)
    (router, records), queries = assign_to_cells(spark, vectors, 24, 5), make_vector_df(
        spark, "query_id", vectors
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {BLOCK_VECTORS_SETTING: "1000"}):
        matches = rows(search_cells(records, queries, router, 5, n_probes=20))
    assert (
        vectors.nbytes
        < get_shuffle_write_bytes(spark) - bytes_before
        < 5 * vectors.nbytes
    )
    assert matches == rows(search_cells(records, queries, router, 5, n_probes=20))


def test_shuffle_search_matches_broadcast_search_with_skewed_cells_and_queries(spark):
    vectors = np.vstack(
        [make_clustered_vectors(300, 3, 8, 0.3), make_clustered_vectors(100, 1, 8, 0)]
    )
    (router, records), queries = assign_to_cells(spark, vectors, 12, 4), make_vector_df(
        spark, "query_id", vectors
    )
    with settings(spark, LARGE_SCALE_CONF):
        matches = rows(search_cells(records, queries, router, 5, n_probes=14))
    assert matches == rows(search_cells(records, queries, router, 5, n_probes=14))


def test_vector_sum_and_map_process_large_batch_in_chunks(spark):
    records = spark.range(0, 9000, numPartitions=1).selectExpr(
        "id", "array(float(id), 1F) AS embedding"
    )
    totals = sum_over_vectors(
        records,
        lambda chunk: np.append(chunk.sum(axis=0, dtype=float), len(chunk) > 2048),
        3,
    )
    assert list(totals) == [sum(range(9000)), 9000, 0]
    first_component = map_vectors(
        lambda vectors: pa.array(vectors[:, 0] * (len(vectors) <= 2048)), "float"
    )
    assert rows(records.select("id", first_component)) == [(i, i) for i in range(9000)]
