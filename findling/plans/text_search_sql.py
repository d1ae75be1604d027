"""DuckDB SQL for the expected results of the text search jobs."""

from findling.plans.common_sql import (
    QUESTIONS,
    SAMPLE_QUESTION,
    TOKENS,
    articles,
    modelled,
    ranked,
    text_matches,
)

_HEADINGS = """(
    SELECT doc_id AS row_key, nullif(split_part(text, chr(10), 1), '') AS title,
           nullif(split_part(text, chr(10), 2), '') AS subtitle
    FROM documents)"""
_LOGGED_TEXTS = "(SELECT DISTINCT query_text AS id, query_text AS text FROM search_requests WHERE text IS NOT NULL)"

SAMPLE_QUESTION_LINES = f"""
    SELECT rank, id, score, printf('ID: %s, Score: %.6f, Title: %s...', id, score, left(title, 50)) AS line
    FROM {text_matches(SAMPLE_QUESTION, articles())} WHERE rank <= 5"""

HEADING_MATCHES = f"""
    SELECT rank, id, score, left(title, 50) || '...' AS preview
    FROM {text_matches(SAMPLE_QUESTION, articles(_HEADINGS))} WHERE rank <= 5"""

SAVED_QUESTION_MATCHES = f"""
    SELECT query_id AS question_id, rank, id, score, title FROM {text_matches(QUESTIONS, articles())} WHERE rank <= 5"""

REQUEST_ANSWERS = f"""
    SELECT request_id, rank, id, score, IF(coalesce(include_metadata, true), title, NULL) AS title
    FROM (SELECT DISTINCT * FROM search_requests)
    JOIN {text_matches(_LOGGED_TEXTS, articles())} ON query_id = query_text AND rank <= coalesce(top_k, 5)"""

ARTICLE_EXPOSURE = f"""
    SELECT id, count(rank) AS n_shown, count(*) FILTER (rank = 1) AS n_first, min(rank) AS best_rank
    FROM {articles()} LEFT JOIN ({REQUEST_ANSWERS}) USING (id) GROUP BY id"""

LOW_SCORE_QUERIES = f"""
    SELECT query_text, count(DISTINCT request_id) AS n_requests, id AS best_id, score AS best_score
    FROM search_requests
    LEFT JOIN (FROM {text_matches(_LOGGED_TEXTS, articles())} WHERE rank = 1) ON query_id = query_text
    WHERE query_text IS NOT NULL AND coalesce(score < 0.5, true) GROUP BY ALL"""

FUSED_MATCHES = f"""
    WITH fused AS (
        SELECT query_id, id, by_hash.rank AS hash_rank, by_model.rank AS model_rank,
               round(coalesce(1 / (60 + by_hash.rank), 0) + coalesce(1 / (60 + by_model.rank), 0), 9) AS score
        FROM (FROM {text_matches(QUESTIONS, articles())} WHERE rank <= 50) by_hash
        FULL JOIN (FROM {text_matches(QUESTIONS, articles(), modelled)} WHERE rank <= 50) by_model USING (query_id, id))
    SELECT query_id AS question_id, rank, id, score AS fused_score, hash_rank, model_rank
    FROM {ranked("fused")} WHERE rank <= 5"""

FREQUENT_SEARCH_KEYS = f"""
    SELECT array_to_string({TOKENS}, ' ') AS search_key, count(*) AS estimated_count
    FROM (SELECT query_text AS text FROM search_requests) WHERE search_key != ''
    GROUP BY search_key QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()"""

FREQUENT_ANSWERS = f"""
    WITH frequent AS (SELECT search_key AS id, search_key AS text FROM ({FREQUENT_SEARCH_KEYS}))
    SELECT query_id AS search_key, rank, id, score, title FROM {text_matches("frequent", articles())} WHERE rank <= 5"""
