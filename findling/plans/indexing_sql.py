"""DuckDB reference queries for the indexing jobs."""

from findling.plans.common_sql import (
    CHECKSUM,
    RECORDS,
    articles,
    is_valid,
    modelled,
    with_checksums,
)

_INDEXED = with_checksums(articles())

ARTICLE_INDEX = f"SELECT id, text AS title, 384 AS dimension, checksum FROM {_INDEXED}"

REQUESTED_RECORDS = f"""
    SELECT position // 100 + 1 AS batch_no, (position % 100)::INTEGER AS record_no, id, text AS title,
           384 AS dimension, checksum
    FROM {_INDEXED}"""

IMPORTED_VECTORS = f"""
    SELECT vec_id::VARCHAR AS id, label::VARCHAR AS title, 64 AS dimension, {CHECKSUM} AS checksum
    FROM embeddings WHERE {is_valid(dimension=64)}"""

STORE_PHASES = f"""
    SELECT phase, index_name, 384 AS dimension, 'dotproduct' AS metric,
           IF(phase = 'reset' AND index_name != 'archive', 0, (SELECT count(*) FROM {RECORDS})) AS n_records
    FROM (SELECT phase, unnest(['archive', 'semantic-search-fast']) AS index_name
          FROM (SELECT unnest(['loaded', 'reset', 'reloaded']) AS phase))"""

REBUILD_ATTEMPTS = f"""
    WITH latest AS (
        SELECT embedding, id IS NOT NULL AND {is_valid()} AS ok FROM vector_upserts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
    first AS (SELECT count(*) AS n, coalesce(sum({CHECKSUM}), 0) AS checksum FROM {RECORDS}),
    second AS (SELECT count(*) AS n, count(*) FILTER (NOT ok) AS bad FROM latest),
    third AS (SELECT count(*) AS n, coalesce(sum({CHECKSUM}), 0) AS checksum FROM latest WHERE ok)
    SELECT 1 AS attempt, n AS n_offered, 0 AS n_invalid, 'published' AS outcome, n AS n_records, checksum FROM first
    UNION ALL
    SELECT 2, second.n, bad, IF(bad > 0, 'refused', 'published'), IF(bad > 0, first.n, third.n),
           IF(bad > 0, first.checksum, third.checksum)
    FROM first, second, third
    UNION ALL
    SELECT 3, n, 0, 'published', n, checksum FROM third"""

RESUMED_LOAD = f"""
    SELECT id, batch_no, IF(batch_no <= max(batch_no) OVER () // 2, 1, 2) AS run_no, checksum
    FROM (SELECT *, position // 100 + 1 AS batch_no FROM {_INDEXED})"""

FULL_REFRESH_CHANGES = f"""
    SELECT id, CASE WHEN old.text IS NULL THEN 'added' WHEN new.text IS NULL THEN 'dropped'
                    WHEN old.text = new.text THEN 'same' ELSE 'replaced' END AS change,
           new.text AS title, checksum
    FROM {articles("prior_articles")} old FULL JOIN {_INDEXED} new USING (id)"""

REUSED_VECTORS = f"""
    SELECT id, text AS title, text IN (SELECT text FROM {articles("prior_articles")}) AS reused, checksum
    FROM {_INDEXED}"""

REEMBEDDED_RECORDS = f"""
    WITH titled AS (SELECT id, metadata.title AS text, publication FROM vector_records WHERE metadata.title IS NOT NULL)
    SELECT id, text AS title, publication, checksum FROM {with_checksums("titled", modelled("titled"))}"""
