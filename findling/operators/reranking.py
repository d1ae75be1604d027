"""Reranking of search results: deduplication, rank fusion, diversification, relevance feedback and rescoring."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from findling.defaults import DIMENSION, TOP_K
from findling.functions.matrices import round_scores, to_matrix
from findling.functions.vectors import is_valid_vector, pair_score
from findling.operators.joins import lookup_join
from findling.operators.search import (
    top_k,
    filter_valid_queries,
    with_rank,
    with_range_partitioned_rank,
)
from findling.runtime import materialize

RRF_RANK_CONSTANT = 60
RRF_SCORE_DECIMALS = 9


def top_distinct_titles(
    records: DataFrame, queries: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each query's top ``k`` distinct titles, with the best record and record count (``n_copies``) per title."""
    titles = records.withColumn("title", col("metadata.title"))
    matches = materialize(
        top_k(titles, queries, k, carry=["title"], distinct_by="title")
    )
    matched_df = lookup_join(
        titles.select("id", "title"),
        matches.select("title").distinct(),
        "title",
        spread_by="id",
    )
    title_counts = matched_df.groupBy("title").agg(expr("count(*) AS n_copies"))
    return (
        matches.join(title_counts, "title", "left")
        .fillna(1, "n_copies")
        .select(*matches.columns, "n_copies")
    )


def join_rankings(rankings: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per query and id found in any ranking, with its rank in each as ``<name>_rank``."""
    rank_dfs = [
        ranking.select(key, "id", col("rank").alias(f"{name}_rank"))
        for name, ranking in rankings.items()
    ]
    union_df = rank_dfs[0]
    for ranking in rank_dfs[1:]:
        union_df = union_df.unionByName(ranking, allowMissingColumns=True)
    return union_df.groupBy(key, "id").agg(
        *(expr(f"min({name}_rank) AS {name}_rank") for name in rankings)
    )


def fuse_rankings(
    rankings: Mapping[str, DataFrame], key: str, k: int = TOP_K
) -> DataFrame:
    """Combine rankings by reciprocal rank fusion (Cormack et al., 2009), which does not need comparable scores."""
    rrf_sql = " + ".join(
        f"coalesce(1D / ({RRF_RANK_CONSTANT} + {name}_rank), 0D)" for name in rankings
    )
    fused_df = join_rankings(rankings, key).withColumn(
        "fused_score", expr(f"round({rrf_sql}, {RRF_SCORE_DECIMALS})")
    )
    rank_cols = [f"{name}_rank" for name in rankings]
    return with_rank(fused_df, key, limit=k, score="fused_score").select(
        key, "rank", "id", "fused_score", *rank_cols
    )


def diversify(
    records: DataFrame, queries: DataFrame, k: int = TOP_K, pool: int = 50
) -> DataFrame:
    """Select ``k`` of each query's top ``pool`` records by maximal marginal relevance (Carbonell and Goldstein, 1998).

    A candidate's ``gain`` is its score minus its highest dot product with any previously selected record.
    """

    def select_by_mmr(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        vectors = to_matrix(candidates["embedding"]).astype(np.float64)
        scores = candidates["score"].to_numpy()
        selected_rows, selected_gains = [], []
        for _ in range(min(k, len(candidates))):
            max_similarities = (
                round_scores(vectors[selected_rows] @ vectors.T).max(axis=0)
                if selected_rows
                else 0.0
            )
            gains = round_scores(scores - max_similarities)
            gains[selected_rows] = -np.inf
            selected_rows.append(int(gains.argmax()))
            selected_gains.append(gains.max())
        result = candidates.drop_columns("embedding").take(
            pa.array(selected_rows, pa.int64())
        )
        result = result.add_column(1, "rank", [np.arange(1, len(selected_rows) + 1)])
        return result.append_column("gain", [np.array(selected_gains)])

    candidate_pool = _with_vectors(top_k(records, queries, pool), records)
    schema = candidate_pool.selectExpr(
        "query_id", "rank", "id", "score", "score AS gain"
    ).schema.toNullable()
    return (
        candidate_pool.drop("rank")
        .groupBy("query_id")
        .applyInArrow(select_by_mmr, schema)
    )


def refine_by_feedback(
    records: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    n_refinements: int = 3,
    depth: int = 20,
) -> DataFrame:
    """Apply pseudo-relevance feedback (Rocchio, 1971): search again with the query plus the mean of its matches.

    Each refinement scans the records twice, to rank them and to fetch the matches' vectors. ``is_new`` flags
    the final matches that were not in the initial top ``k``.
    """
    original_df = queries.selectExpr(
        "query_id", "CAST(embedding AS array<double>) AS original"
    )
    current_queries = original_df.selectExpr(
        "*", "original AS embedding", "CAST(NULL AS array<string>) AS first_ids"
    )
    sum_sql = """aggregate(feedback, array_repeat(0D, size(original)),
                         (sums, match) -> zip_with(sums, match.embedding, (a, b) -> a + b))"""
    for _ in range(n_refinements):
        feedback_df = (
            _with_vectors(top_k(records, current_queries, max(depth, k)), records)
            .groupBy("query_id")
            .agg(
                expr(
                    f"sort_array(collect_list(IF(rank <= {depth}, struct(rank, embedding), NULL))) AS feedback"
                ),
                expr(f"collect_list(IF(rank <= {k}, id, NULL)) AS best_ids"),
            )
        )
        current_queries = materialize(
            feedback_df.join(current_queries.drop("embedding"), "query_id").selectExpr(
                "query_id",
                "original",
                f"zip_with(original, {sum_sql}, (own, sum) -> own + sum / size(feedback)) AS embedding",
                "coalesce(first_ids, best_ids) AS first_ids",
            )
        )
    matches = top_k(records, current_queries, k)
    return matches.join(
        current_queries.select("query_id", "first_ids"), "query_id"
    ).selectExpr(*matches.columns, "array_contains(first_ids, id) IS FALSE AS is_new")


def rerank_shortlist(
    shortlist: DataFrame, records: DataFrame, queries: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Rerank a small shortlist from a cheaper search by exact score and return each query's top ``k``."""
    candidates = lookup_join(
        records.selectExpr("id", "embedding AS vector"),
        shortlist.select("query_id", "id"),
        "id",
    )
    pairs = lookup_join(candidates, queries.select("query_id", "embedding"), "query_id")
    scored_df = pairs.select(
        "query_id", "id", pair_score("embedding", "vector").alias("score")
    )
    return with_rank(scored_df, "query_id", limit=k).select(
        "query_id", "rank", "id", "score"
    )


def rescore(
    candidates: DataFrame,
    records: DataFrame,
    queries: DataFrame,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Score and rank all candidate ids per query; pairs with a missing or invalid vector get a null score and rank.

    Records are not shuffled if the candidate set is small. Candidates may be heavily skewed towards one query.
    """
    pairs = candidates.select("query_id", "id").distinct()
    valid_vector = when(is_valid_vector("embedding", dimension), col("embedding"))
    candidate_records = lookup_join(
        records.select("id", "metadata.title", valid_vector.alias("vector")),
        pairs,
        "id",
    )
    valid_queries = filter_valid_queries(queries, dimension).select(
        "query_id", "embedding"
    )
    joined_df = lookup_join(
        candidate_records, valid_queries, "query_id", spread_by="id", how="left"
    )
    scores = materialize(
        joined_df.select(
            "query_id", "id", pair_score("embedding", "vector").alias("score"), "title"
        )
    )

    return (
        with_range_partitioned_rank(scores.filter("score IS NOT NULL"), "query_id")
        .select("query_id", "id", "score", "rank", "title")
        .unionByName(scores.filter("score IS NULL"), allowMissingColumns=True)
        .unionByName(
            pairs.join(scores, ["query_id", "id"], "left_anti"),
            allowMissingColumns=True,
        )
    )


def _with_vectors(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Join ``embedding`` onto the matches. Carrying it through the search would shuffle every candidate's vector."""
    return lookup_join(records.select("id", "embedding"), matches, "id").select(
        *matches.columns, "embedding"
    )
