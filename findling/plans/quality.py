"""Jobs that evaluate search quality and the factors that affect it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from findling.defaults import MISSING_TEXT, TOP_K
from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder
from findling.functions.times import utc_week
from findling.operators.evaluation import (
    compute_centroid_drift,
    compare_with_cosine,
    mean_relevance,
    compute_ranking_drift,
    relevance_metrics,
)
from findling.operators.prepare import assign_ids, with_metadata
from findling.operators.reranking import join_rankings
from findling.operators.text_search import search_texts
from findling.plans.common import (
    UPSERT_COLUMNS,
    job,
    read_prepared_articles,
    read_valid_queries,
    read_valid_records,
    read_valid_upserts,
    get_or_create_index,
)
from findling.runtime import materialize
from findling.sources.tables import read_table
from findling.sources.workspace import Workspace

log = logging.getLogger(__name__)


@job
def evaluate_search_relevance(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K
) -> DataFrame:
    """Compute precision, reciprocal rank and NDCG for each query from readers' relevance labels.

    Returns one row per valid query. Uses the latest grade for each query-record pair in ``relevance_labels``;
    grades of 2 or higher count as relevant.
    """
    labels = read_table(spark, data_dir, "relevance_labels")
    return relevance_metrics(
        read_valid_records(spark, data_dir),
        read_valid_queries(spark, data_dir),
        labels,
        k,
    )


@job
def upsert_if_quality_holds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_drop: float = 0.05,
    work_dir: str | None = None
) -> DataFrame:
    """Stage pending upserts and publish them only if they pass a quality check against the relevance labels.

    Returns the mean metrics of the ``live`` and ``candidate`` indexes, flagging the one now published.
    The candidate is rejected if mean NDCG drops by more than ``max_drop``.
    """
    index = get_or_create_index(Workspace(spark, work_dir), data_dir)
    _, staged_changes = index.stage_changes(
        index.winners(
            read_valid_upserts(spark, data_dir).select(*UPSERT_COLUMNS), "seq"
        )
    )
    queries = read_valid_queries(spark, data_dir)
    labels = read_table(spark, data_dir, "relevance_labels")
    live_metrics, candidate_metrics = (
        mean_relevance(records, queries, labels).select(lit(state).alias("state"), "*")
        for state, records in (
            ("live", index.read()),
            ("candidate", index.table.rows_of(staged_changes)),
        )
    )
    report = materialize(live_metrics.union(candidate_metrics))

    ndcg = dict(report.select("state", "mean_ndcg").collect())
    passes_quality_check = ndcg["candidate"] >= ndcg["live"] - max_drop
    if passes_quality_check:
        index.table.publish_changes(staged_changes)
    else:
        log.warning(
            "the upserts to %s were refused for their mean NDCG: %s", index.path, ndcg
        )
    return report.withColumn(
        "is_published",
        col("state") == ("candidate" if passes_quality_check else "live"),
    )


@job
def vector_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly embedding drift against the full index to detect an upstream model change.

    Returns one row per UTC week in ``vector_upserts``, with the valid row count and the cosine similarity
    between that week's centroid and the ``vector_records`` centroid. A sudden drop suggests a model change.
    """
    upserts = read_valid_upserts(spark, data_dir).withColumn(
        "week_start", utc_week("received_at")
    )
    return compute_centroid_drift(
        read_valid_records(spark, data_dir), upserts, "week_start"
    )


@job
def ranking_drift_after_refresh(
    spark: SparkSession, data_dir: str, *, encoder: Encoder = HashEncoder()
) -> DataFrame:
    """Compare each saved question's search results between last week's export and this week's.

    Run this before the new index goes live. Returns one row per question with non-null text, with the number
    of ids and texts common to both rankings and the top score of each.
    """
    questions = read_table(spark, data_dir, "saved_questions").filter(
        "query_text IS NOT NULL"
    )
    old_results, new_results = (
        search_texts(
            read_prepared_articles(spark, data_dir, table_name), questions, encoder
        )
        for table_name in ("prior_articles", "articles")
    )
    return compute_ranking_drift(questions, old_results, new_results)


@job
def missing_text_ranking_impact(
    spark: SparkSession, data_dir: str, *, encoder: Encoder = HashEncoder()
) -> DataFrame:
    """Compare the saved questions' rankings when missing text is filled with 'nan' versus an empty string.

    Returns one row per question and article in either top five, with its rank in each (null if absent).
    """
    articles = assign_ids(read_table(spark, data_dir, "articles"))
    questions = read_table(spark, data_dir, "saved_questions")
    corpora = {
        "nan": with_metadata(articles, MISSING_TEXT),
        "empty": with_metadata(articles, ""),
    }
    rankings = {
        name: search_texts(corpus, questions, encoder, include_metadata=False)
        for name, corpus in corpora.items()
    }
    return join_rankings(rankings, "question_id")


@job
def dot_product_versus_cosine(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K
) -> DataFrame:
    """Compare dot product and cosine rankings to check whether unnormalized vectors distort the results.

    Returns one row per query and record in either top k, with both scores and its rank in each (null if absent).
    """
    return compare_with_cosine(
        read_valid_records(spark, data_dir), read_valid_queries(spark, data_dir), k
    )
