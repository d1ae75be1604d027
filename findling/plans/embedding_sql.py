"""DuckDB reference queries for the embedding jobs."""

from findling.plans.common_sql import (
    TOKENS,
    articles,
    hashed,
    is_valid,
    modelled,
    with_checksums,
)

_TEXTS = f"texts AS (SELECT row_key AS id, text FROM {articles()})"

ARTICLE_ELEMENTS = (
    f"WITH {_TEXTS} SELECT id AS row_key, element_no, element FROM {hashed('texts')}"
)

SEARCH_TEXT_VECTORS = f"""
    WITH texts AS (
        SELECT query_text AS id, query_text AS text, count(DISTINCT request_id) AS n_requests
        FROM search_requests WHERE query_text IS NOT NULL GROUP BY query_text)
    SELECT text AS query_text, n_requests, coalesce(n_elements, 0)::INTEGER AS n_nonzero, checksum
    FROM {with_checksums("texts")}
    LEFT JOIN (SELECT id, count(*) AS n_elements FROM {hashed("texts")} GROUP BY id) USING (id)"""

WORD_MODEL_COVERAGE = f"""
    WITH {_TEXTS},
    known AS (
        SELECT id, count(*) AS n_known FROM (SELECT id, unnest({TOKENS}) AS token FROM texts)
        WHERE token IN (SELECT token FROM model_tokens WHERE {is_valid()}) GROUP BY id)
    SELECT id AS row_key, len({TOKENS}) AS n_tokens, coalesce(n_known, 0) AS n_known, checksum
    FROM {with_checksums("texts", modelled("texts"))} LEFT JOIN known USING (id)"""
