"""Jobs that run exact vector search for ``vector_queries`` over the index dump, ``vector_records``.

Records and queries with invalid vectors are excluded.
"""

from pyspark.sql import DataFrame, SparkSession

from findling.defaults import TOP_K
from findling.operators.neighbours import knn_within_groups
from findling.operators.records import merge_records
from findling.operators.reranking import (
    diversify,
    refine_by_feedback,
    rescore,
    top_distinct_titles,
)
from findling.operators.search import (
    find_matches_above_threshold,
    title_if_requested,
    top_k,
    requested_top_k,
)
from findling.plans.common import (
    job,
    read_records_for_reuse,
    read_valid_queries,
    read_valid_records,
    read_valid_upserts,
)
from findling.sources.tables import read_table


@job
def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``top_k`` matches for each query vector, with titles unless ``include_metadata`` is false.

    Returns one row per query and match, ranked from 1. A null ``top_k`` defaults to five; zero or less
    returns no rows.
    """
    queries = read_valid_queries(spark, data_dir)
    matches = top_k(
        read_valid_records(spark, data_dir),
        queries,
        requested_top_k(),
        carry=["metadata"],
    )
    options = queries.select("query_id", "include_metadata")
    return matches.join(options, "query_id").select(
        "query_id", "rank", "id", "score", title_if_requested()
    )


@job
def search_with_pending_upserts(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K
) -> DataFrame:
    """Search the index with its upserts merged on read, flagging matches from those upserts as ``pending``.

    Nothing is written. Returns one row per query and match; vectors superseded by ``vector_upserts`` never
    match.
    """
    merged = merge_records(
        read_valid_records(spark, data_dir), read_valid_upserts(spark, data_dir), "seq"
    )
    matches = top_k(
        merged, read_valid_queries(spark, data_dir), k, carry=["metadata", "seq"]
    )
    return matches.selectExpr(
        "query_id",
        "rank",
        "id",
        "score",
        "metadata.title",
        "seq IS NOT NULL AS pending",
    )


@job
def search_within_publication(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K
) -> DataFrame:
    """Search within each query's publication, filtering before ranking so that no top-k slots are lost.

    Returns one row per query and match. A query without a publication searches all records, and one with an
    unknown publication returns no rows.
    """
    records = read_valid_records(spark, data_dir)
    queries = read_valid_queries(spark, data_dir)
    matches = top_k(
        records, queries, k, within="publication", carry=["publication", "metadata"]
    )
    return matches.select(
        "query_id", "rank", "id", "score", "publication", "metadata.title"
    )


@job
def search_above_score(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.6
) -> DataFrame:
    """Return all matches that meet a score threshold, with no top-k limit, for collections and alerts.

    Returns one row per query and record that scores at least ``min_score``, in no particular order.
    """
    records = read_valid_records(spark, data_dir)
    queries = read_valid_queries(spark, data_dir)
    matches = find_matches_above_threshold(
        records, queries, min_score, carry=["metadata"]
    )
    return matches.select("query_id", "id", "score", "metadata.title")


@job
def search_distinct_titles(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K
) -> DataFrame:
    """Return each query's top matches deduplicated by title, keeping the highest-scoring record per title.

    Returns one row per query and title, where ``n_copies`` is the number of records with that title. Records
    with a null title are never deduplicated.
    """
    return top_distinct_titles(
        read_valid_records(spark, data_dir), read_valid_queries(spark, data_dir), k
    )


@job
def related_records_in_publication(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K
) -> DataFrame:
    """Find each record's exact nearest neighbours within its publication, excluding itself.

    Returns one row per source record (``from_id``) and match. A record returns no rows if it has no
    publication or is the only record in its publication.
    """
    return knn_within_groups(read_valid_records(spark, data_dir), "publication", k)


@job
def rescore_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all records that have a relevance label for each query.

    Returns one row per query-record pair in ``relevance_labels``. Score and rank are null if the query or
    record is unknown or has an invalid vector.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("relevance_labels", "vector_records", "vector_queries")
    )
    return rescore(*tables)


@job
def diversified_top_k(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, pool: int = 50
) -> DataFrame:
    """Rerank matches for relevance and diversity, so that near-duplicates do not dominate the results.

    Selects ``k`` of each query's top ``pool`` candidates. Returns one row per selected match, ranked in
    selection order, with its ``gain``: its score penalized by its similarity to previously selected matches.
    """
    return diversify(
        read_valid_records(spark, data_dir),
        read_valid_queries(spark, data_dir),
        k,
        pool,
    )


@job
def feedback_refined_search(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    n_refinements: int = 3,
    depth: int = 20
) -> DataFrame:
    """Iteratively refine each query vector with pseudo-relevance feedback to improve recall.

    Returns one row per query and final match, scored against the refined vector. ``is_new`` flags matches
    that the original query would not have returned.
    """
    records = read_records_for_reuse(spark, data_dir)
    queries = read_valid_queries(spark, data_dir)
    return refine_by_feedback(records, queries, k, n_refinements, depth)
