"""DuckDB reference queries for the preparation jobs."""

from findling.plans.common_sql import articles

PREPARED_ARTICLES = f"""
    SELECT id, row_key, coalesce(title, '') AS title, coalesce(subtitle, '') AS subtitle, text,
           url, publication, likes, reading_minutes, published_on
    FROM {articles(filler="")}"""

BATCH_MANIFEST = f"""
    SELECT position // 100 + 1 AS batch_no, count(*) AS n_rows, min(position) AS first_pos, max(position) AS last_pos,
           arg_min(row_key, position) AS first_row_key, arg_max(row_key, position) AS last_row_key,
           count(*) OVER () AS total_batches
    FROM {articles()} GROUP BY batch_no"""

TEXT_PROFILE = rf"""
    SELECT publication, count(*) AS n_articles, count(*) - count(title) AS n_no_title,
           count(*) - count(subtitle) AS n_no_subtitle,
           count(*) FILTER (NOT regexp_matches(text, '[\p{{L}}\p{{N}}]')) AS n_no_tokens,
           count(DISTINCT text) AS n_distinct_texts, max(length(text)) AS max_chars
    FROM {articles()} GROUP BY publication"""

_FIRST_OF_SOURCE = "WHERE source_id IS NOT NULL QUALIFY row_key = min(row_key) OVER (PARTITION BY source_id)"

ID_DRIFT = f"""
    SELECT source_id, old.id AS old_id, new.id AS new_id,
           CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed'
                WHEN old.id = new.id THEN 'kept' ELSE 'moved' END AS status,
           old.text != new.text AS text_changed
    FROM (FROM {articles("prior_articles")} {_FIRST_OF_SOURCE}) old
    FULL JOIN (FROM {articles()} {_FIRST_OF_SOURCE}) new USING (source_id)"""
