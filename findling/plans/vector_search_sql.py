"""DuckDB SQL for the expected results of the exact vector search jobs."""

from findling.plans.common_sql import (
    MERGED,
    QUERIES,
    RECORDS,
    dot,
    ranked,
    vector_scores,
)

REQUESTED_MATCHES = f"""
    SELECT query_id, rank, id, score, IF(coalesce(include_metadata, true), title, NULL) AS title
    FROM {ranked(vector_scores())} JOIN vector_queries USING (query_id) WHERE rank <= coalesce(top_k, 5)"""

MATCHES_WITH_PENDING = f"""
    SELECT query_id, rank, id, score, title, last_seq IS NOT NULL AS pending
    FROM {ranked(vector_scores(MERGED))} WHERE rank <= 5"""

SCOPED_MATCHES = f"""
    SELECT query_id, rank, id, score, publication, title
    FROM {ranked(vector_scores(condition="q.publication IS NULL OR q.publication = r.publication"))} WHERE rank <= 5"""

MATCHES_ABOVE_SCORE = (
    f"SELECT query_id, id, score, title FROM {vector_scores()} WHERE score >= 0.6"
)

DISTINCT_TITLE_MATCHES = f"""
    WITH representatives AS (
        SELECT *, count(*) OVER copies AS n_copies FROM {vector_scores()}
        WINDOW copies AS (PARTITION BY query_id, title, IF(title IS NULL, id, NULL))
        QUALIFY row_number() OVER (copies ORDER BY score DESC, id) = 1)
    SELECT query_id, rank, id, score, title, n_copies FROM {ranked("representatives")} WHERE rank <= 5"""

RELATED_IN_PUBLICATION = f"""
    WITH asking AS (SELECT id AS query_id, embedding, publication FROM {RECORDS})
    SELECT query_id AS from_id, rank, id, score
    FROM {ranked(vector_scores(RECORDS, "asking", "q.publication = r.publication AND q.query_id != r.id"))}
    WHERE rank <= 5"""

RESCORED_CANDIDATES = f"""
    WITH pairs AS (SELECT DISTINCT query_id, id FROM relevance_labels),
    scored AS (
        SELECT query_id, id, round({dot("q.embedding", "r.embedding")}, 6) + 0.0 AS score
        FROM pairs JOIN {QUERIES} q USING (query_id) JOIN {RECORDS} r USING (id))
    SELECT query_id, id, score, rank, metadata.title
    FROM pairs LEFT JOIN {ranked("scored")} USING (query_id, id) LEFT JOIN vector_records USING (id)"""
