"""Compare each job with its SQL or brute-force reference on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from findling.cli import all_jobs
from findling.plans import (
    approximate,
    embedding,
    embedding_sql,
    indexing,
    indexing_sql,
    learning,
    learning_sql,
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    source_files,
    source_files_sql,
    streams,
    streams_sql,
    text_search,
    text_search_sql,
    vector_search,
    vector_search_sql,
    weekly,
    weekly_sql,
)
from tests import brute_force
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

REFERENCE_SQL = {
    embedding.embed_articles: embedding_sql.ARTICLE_ELEMENTS,
    embedding.embed_search_texts: embedding_sql.SEARCH_TEXT_VECTORS,
    embedding.embed_with_supplied_model: embedding_sql.WORD_MODEL_COVERAGE,
    indexing.build_article_index: indexing_sql.ARTICLE_INDEX,
    indexing.export_upsert_requests: indexing_sql.REQUESTED_RECORDS,
    indexing.failed_rebuild_keeps_index: indexing_sql.REBUILD_ATTEMPTS,
    indexing.import_precomputed_vectors: indexing_sql.IMPORTED_VECTORS,
    indexing.incremental_refresh: indexing_sql.REUSED_VECTORS,
    indexing.recreate_index: indexing_sql.STORE_PHASES,
    indexing.reembed_index: indexing_sql.REEMBEDDED_RECORDS,
    indexing.resume_interrupted_load: indexing_sql.RESUMED_LOAD,
    indexing.weekly_full_refresh: indexing_sql.FULL_REFRESH_CHANGES,
    learning.learn_token_weights_and_search: learning_sql.WEIGHTED_MATCHES,
    maintenance.audit_load_batches: maintenance_sql.LOAD_AUDIT,
    maintenance.describe_index: maintenance_sql.INDEX_HEALTH,
    maintenance.prune_withdrawn_records: maintenance_sql.RECORDS_AFTER_PRUNING,
    maintenance.reconcile_index_with_export: maintenance_sql.TEXT_MISMATCHES,
    maintenance.roll_back_index: maintenance_sql.RECORDS_AROUND_ROLLBACK,
    maintenance.upsert_change_report: maintenance_sql.MERGE_PREVIEW,
    maintenance.upsert_vector_records: maintenance_sql.MERGED_RECORDS,
    maintenance.validate_vector_records: maintenance_sql.UPSERT_VALIDATION_RESULTS,
    maintenance.weekly_index_versions: maintenance_sql.WEEKLY_VERSIONS,
    preparation.batch_manifest: preparation_sql.BATCH_MANIFEST,
    preparation.positional_id_drift: preparation_sql.ID_DRIFT,
    preparation.prepare_articles: preparation_sql.PREPARED_ARTICLES,
    preparation.profile_article_text: preparation_sql.TEXT_PROFILE,
    quality.dot_product_versus_cosine: quality_sql.RANKS_BY_METRIC,
    quality.evaluate_search_relevance: quality_sql.RELEVANCE_METRICS,
    quality.missing_text_ranking_impact: quality_sql.RANKS_BY_FILL_VALUE,
    quality.ranking_drift_after_refresh: quality_sql.RANKING_DRIFT,
    quality.upsert_if_quality_holds: quality_sql.QUALITY_BEFORE_AND_AFTER,
    quality.vector_drift_by_week: quality_sql.WEEKLY_DRIFT,
    source_files.infer_csv_column_types: source_files_sql.COLUMN_TYPES,
    source_files.land_source_files: source_files_sql.LANDED_SOURCES,
    source_files.preprocess_source_files: source_files_sql.STAGED_RECORDS,
    source_files.scan_article_csv: source_files_sql.SCANNED_ARTICLES,
    source_files.stage_typed_articles: source_files_sql.TYPED_CELLS,
    source_files.validate_source_files: source_files_sql.FILE_VALIDATION_RESULTS,
    streams.stream_load_counts: streams_sql.HOURLY_LOAD_COUNTS,
    streams.stream_search_requests: streams_sql.STORED_ANSWERS,
    streams.stream_source_files: source_files_sql.CURRENT_SOURCE_TEXTS,
    streams.stream_standing_queries: streams_sql.CONTINUOUS_QUERY_MATCHES,
    streams.stream_vector_deletes: streams_sql.RECORDS_AFTER_DELETES,
    streams.stream_vector_upserts: streams_sql.FINAL_RECORDS,
    text_search.answer_search_requests: text_search_sql.REQUEST_ANSWERS,
    text_search.article_exposure: text_search_sql.ARTICLE_EXPOSURE,
    text_search.frequent_search_texts: text_search_sql.FREQUENT_SEARCH_KEYS,
    text_search.fused_encoder_search: text_search_sql.FUSED_MATCHES,
    text_search.poorly_answered_searches: text_search_sql.LOW_SCORE_QUERIES,
    text_search.precompute_frequent_answers: text_search_sql.FREQUENT_ANSWERS,
    text_search.search_document_headings: text_search_sql.HEADING_MATCHES,
    text_search.search_sample_question: text_search_sql.SAMPLE_QUESTION_LINES,
    text_search.search_saved_questions: text_search_sql.SAVED_QUESTION_MATCHES,
    vector_search.related_records_in_publication: vector_search_sql.RELATED_IN_PUBLICATION,
    vector_search.rescore_candidates: vector_search_sql.RESCORED_CANDIDATES,
    vector_search.search_above_score: vector_search_sql.MATCHES_ABOVE_SCORE,
    vector_search.search_distinct_titles: vector_search_sql.DISTINCT_TITLE_MATCHES,
    vector_search.search_with_pending_upserts: vector_search_sql.MATCHES_WITH_PENDING,
    vector_search.search_within_publication: vector_search_sql.SCOPED_MATCHES,
    vector_search.vector_top_k: vector_search_sql.REQUESTED_MATCHES,
    weekly.refresh_and_search: weekly_sql.MATCHES_AFTER_REFRESH,
}

BRUTE_FORCE = {
    approximate.approximate_recall_by_probes: brute_force.recall_curve,
    approximate.approximate_related_records: brute_force.approximate_neighbours,
    approximate.approximate_score_quantiles: brute_force.quantiles,
    approximate.approximate_search_after_upserts: brute_force.approximate_matches_after_upserts,
    approximate.approximate_top_k: brute_force.approximate_matches,
    approximate.coded_index_search: brute_force.shortlisted_matches,
    approximate.compressed_index_search: brute_force.compressed_matches,
    approximate.reduced_index_search: brute_force.shortlisted_matches,
    indexing.embed_and_load_staged: brute_force.staged_index,
    learning.cluster_index_vectors: brute_force.clusters,
    learning.learn_reduced_vectors: brute_force.projection_losses,
    learning.learn_relevance_model: brute_force.relevance_predictions,
    learning.learn_text_encoder: brute_force.held_out_pairings,
    learning.learn_vector_codes: brute_force.vector_codes,
    preparation.decode_staged_metadata: brute_force.decoded_cells,
    preparation.export_staged_csv: brute_force.staged_csv,
    streams.stream_embed_staged: brute_force.streamed_staged_index,
    vector_search.diversified_top_k: brute_force.diversified_matches,
    vector_search.feedback_refined_search: brute_force.refined_matches,
}


@pytest.fixture(scope="module")
def inputs(spark, data_dir, tmp_path_factory):
    """Return the Spark session and data directory for each test scenario."""
    large_scale_session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(name, value)
    edge_cases = make_edge_case_tables()
    query_tables = {
        name: edge_cases[name]
        for name in ("model_tokens", "saved_questions", "vector_queries")
    }
    return {
        "sample": (spark, data_dir),
        "odd-without-broadcasts": (
            large_scale_session,
            write_tables(tmp_path_factory.mktemp("odd"), edge_cases),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), query_tables)),
    }


@pytest.fixture(scope="module")
def checks(request, inputs):
    """Run the selected checks concurrently, since query planning dominates the runtime of small jobs."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                check_job, case["job"], *inputs[case["tables"]]
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


def check_job(job, spark, data_dir, **options):
    result = job(spark, data_dir, **options)
    if job in REFERENCE_SQL:
        assert_same_table(result.toArrow(), run_sql(data_dir, REFERENCE_SQL[job]))
    else:
        BRUTE_FORCE[job]([tuple(row) for row in result.collect()], data_dir)
    plan = get_physical_plan(result)
    assert not [
        name
        for name in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if name in plan
    ]


def test_every_job_is_checked():
    model_dependent_jobs = {text_search.sentence_model_index_and_search}
    assert set(all_jobs().values()) == {
        *REFERENCE_SQL,
        *BRUTE_FORCE,
        *model_dependent_jobs,
    }


@pytest.mark.parametrize(
    "job", [*REFERENCE_SQL, *BRUTE_FORCE], ids=lambda job: job.__name__
)
@pytest.mark.parametrize("tables", ["sample", "odd-without-broadcasts", "empty"])
def test_job(checks, tables, job):
    checks[job, tables].result()
