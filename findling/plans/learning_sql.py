"""DuckDB reference queries for the deterministic training jobs."""

import functools

from findling.plans.common_sql import QUESTIONS, TOKENS, articles, hashed, text_matches

_IDF_WEIGHT = """(1 + ln((1 + (SELECT count(*) FROM articles))
                     / (1 + coalesce((SELECT n_texts FROM holders WHERE holders.token = used.token), 0))))"""

WEIGHTED_MATCHES = f"""
    WITH holders AS (
        SELECT token, count(DISTINCT id) AS n_texts FROM (SELECT id, unnest({TOKENS}) AS token FROM {articles()})
        GROUP BY token)
    SELECT query_id AS question_id, rank, id, score
    FROM {text_matches(QUESTIONS, articles(), functools.partial(hashed, weight=_IDF_WEIGHT))} WHERE rank <= 5"""
