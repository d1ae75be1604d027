"""DuckDB reference queries for the search quality jobs."""

from findling.plans.common_sql import (
    MERGED,
    QUERIES,
    QUESTIONS,
    RECORDS,
    UPSERTS,
    articles,
    dot,
    ranked,
    text_matches,
    vector_scores,
)


def _relevance_metrics(records: str) -> str:
    return f"""
    WITH grades AS (
        SELECT query_id, id, arg_max(grade, label_id) AS grade FROM relevance_labels
        WHERE grade BETWEEN 0 AND 3 GROUP BY ALL),
    graded AS (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC NULLS LAST) AS ideal_rank
        FROM {ranked(vector_scores(records))} LEFT JOIN grades USING (query_id, id))
    SELECT query_id, count(grade) FILTER (rank <= 5) AS n_rated,
           count(*) FILTER (rank <= 5 AND grade >= 2) / 5 AS precision_at_5,
           coalesce(1 / min(rank) FILTER (rank <= 5 AND grade >= 2), 0) AS reciprocal_rank,
           sum(coalesce(grade, 0) / log2(rank + 1)) FILTER (rank <= 5)
               / nullif(sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 5), 0) AS ndcg_at_5
    FROM {QUERIES} LEFT JOIN graded USING (query_id) GROUP BY query_id"""


RELEVANCE_METRICS = _relevance_metrics(RECORDS)

_MEANS = """count(*) AS n_queries, coalesce(avg(precision_at_5), 0) AS mean_precision,
            coalesce(avg(reciprocal_rank), 0) AS mean_reciprocal_rank, coalesce(avg(ndcg_at_5), 0) AS mean_ndcg"""

QUALITY_BEFORE_AND_AFTER = f"""
    WITH live AS (SELECT {_MEANS} FROM ({RELEVANCE_METRICS})),
    candidate AS (SELECT {_MEANS} FROM ({_relevance_metrics(MERGED)})),
    verdict AS (SELECT (SELECT mean_ndcg FROM candidate) >= (SELECT mean_ndcg FROM live) - 0.05)
    SELECT 'live' AS state, *, NOT (FROM verdict) AS is_published FROM live
    UNION ALL SELECT 'candidate', *, (FROM verdict) FROM candidate"""

WEEKLY_DRIFT = f"""
    WITH stored AS (
        SELECT element_no, avg(element) AS centre
        FROM (SELECT unnest(range(384)) AS element_no, unnest(embedding) AS element FROM {RECORDS}) GROUP BY ALL),
    weekly AS (
        SELECT week_start, element_no, avg(element) AS mean, count(*) AS n_rows
        FROM (SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
                     unnest(range(384)) AS element_no, unnest(embedding) AS element FROM {UPSERTS})
        GROUP BY ALL)
    SELECT week_start, n_rows,
           sum(mean * centre) / nullif(sqrt(sum(mean * mean) * sum(centre * centre)), 0) AS centre_similarity
    FROM weekly LEFT JOIN stored USING (element_no) GROUP BY ALL"""

RANKING_DRIFT = f"""
    WITH old AS (FROM {text_matches(QUESTIONS, articles("prior_articles"))} WHERE rank <= 5),
    new AS (FROM {text_matches(QUESTIONS, articles())} WHERE rank <= 5)
    SELECT query_id AS question_id, count(*) FILTER (old.id = new.id) AS n_same_ids,
           count(DISTINCT old.title) FILTER (old.title = new.title) AS n_same_texts,
           max(old.score) AS old_top_score, max(new.score) AS new_top_score
    FROM (SELECT id AS query_id FROM {QUESTIONS}) LEFT JOIN old USING (query_id) LEFT JOIN new USING (query_id)
    GROUP BY query_id"""

RANKS_BY_FILL_VALUE = f"""
    SELECT query_id AS question_id, id, filled.rank AS nan_rank, blank.rank AS empty_rank
    FROM (FROM {text_matches(QUESTIONS, articles())} WHERE rank <= 5) filled
    FULL JOIN (FROM {text_matches(QUESTIONS, articles(filler=""))} WHERE rank <= 5) blank USING (query_id, id)"""

RANKS_BY_METRIC = f"""
    WITH products AS (
        SELECT query_id, id, {dot("q.embedding", "r.embedding")} AS product,
               sqrt({dot("q.embedding", "q.embedding")}) * sqrt({dot("r.embedding", "r.embedding")}) AS lengths
        FROM {QUERIES} q JOIN {RECORDS} r ON true),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY dot_score DESC, id) AS by_dot,
               row_number() OVER (PARTITION BY query_id ORDER BY cosine_score DESC, id) AS by_cosine
        FROM (SELECT query_id, id, round(product, 6) + 0.0 AS dot_score,
                     round(IF(lengths = 0, 0, product / lengths), 6) + 0.0 AS cosine_score FROM products))
    SELECT query_id, id, dot_score, cosine_score, IF(by_dot <= 5, by_dot, NULL) AS dot_rank,
           IF(by_cosine <= 5, by_cosine, NULL) AS cosine_rank
    FROM placed WHERE least(by_dot, by_cosine) <= 5"""
