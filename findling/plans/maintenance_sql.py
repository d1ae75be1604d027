"""DuckDB reference queries for the maintenance jobs."""

from findling.plans.common_sql import (
    CHECKSUM,
    MERGED,
    RECORDS,
    UPSERTS,
    WRITES,
    articles,
    dot,
    is_valid,
)

MERGED_RECORDS = (
    f"SELECT id, title, publication, {CHECKSUM} AS checksum, last_seq FROM {MERGED}"
)

RECORDS_AROUND_ROLLBACK = f"""
    SELECT 'before' AS phase, * FROM ({MERGED_RECORDS})
    UNION ALL SELECT 'after', id, title, publication, {CHECKSUM}, NULL FROM {RECORDS}"""

WEEKLY_VERSIONS = f"""
    WITH writes AS (
        SELECT id, last_seq, {CHECKSUM} AS checksum,
               date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week
        FROM {WRITES}),
    versions AS (
        SELECT row_number() OVER (ORDER BY week NULLS FIRST) - 1 AS version_no, week AS week_start
        FROM (SELECT week FROM writes UNION SELECT NULL))
    SELECT version_no, week_start, count(id) AS n_records, count(last_seq) AS n_upserted,
           coalesce(sum(checksum), 0) AS checksum
    FROM (FROM versions LEFT JOIN writes ON week IS NULL OR week <= week_start
          QUALIFY row_number() OVER (PARTITION BY version_no, id ORDER BY last_seq DESC NULLS LAST) = 1)
    GROUP BY ALL"""

RECORDS_AFTER_PRUNING = f"""
    SELECT id, title, {CHECKSUM} AS checksum FROM {RECORDS}
    ANTI JOIN (SELECT text FROM {articles("prior_articles")} ANTI JOIN articles USING (source_id)
               WHERE source_id IS NOT NULL
               EXCEPT SELECT text FROM {articles()}) ON title = text"""

UPSERT_VALIDATION_RESULTS = f"""
    SELECT DISTINCT seq, id, len(embedding)::INTEGER AS n_elements,
           CASE WHEN id IS NULL THEN 'missing_id' WHEN embedding IS NULL THEN 'missing_vector'
                WHEN len(embedding) != 384 THEN 'wrong_dimension' WHEN NOT {is_valid()} THEN 'bad_element' END AS reason
    FROM vector_upserts"""

MERGE_PREVIEW = f"""
    SELECT id,
           CASE WHEN last_seq IS NULL THEN 'kept' WHEN old.embedding IS NULL THEN 'inserted'
                WHEN old.embedding = new.embedding AND old.title IS NOT DISTINCT FROM new.title
                     AND old.publication IS NOT DISTINCT FROM new.publication THEN 'unchanged'
                ELSE 'replaced' END AS action,
           coalesce(n_writes, 0) AS n_upserts,
           IF(last_seq IS NULL, NULL, list_distance(old.embedding::DOUBLE[], new.embedding::DOUBLE[])) AS vector_shift
    FROM {MERGED} new
    LEFT JOIN {RECORDS} old USING (id)
    LEFT JOIN (SELECT id, count(DISTINCT seq) AS n_writes FROM {UPSERTS} GROUP BY id) USING (id)"""

LOAD_AUDIT = f"""
    SELECT batch_id, count(*) AS n_sent, count(*) - count(DISTINCT seq) AS n_repeats,
           count(DISTINCT seq) FILTER (NOT ok) AS n_invalid,
           count(DISTINCT seq) FILTER (ok AND seq < newest) AS n_superseded,
           count(DISTINCT seq) FILTER (ok AND seq = newest) AS n_effective
    FROM (SELECT *, max(seq) OVER (PARTITION BY id, ok) AS newest
          FROM (SELECT batch_id, seq, id, id IS NOT NULL AND {is_valid()} AS ok FROM vector_upserts))
    GROUP BY batch_id"""

INDEX_HEALTH = f"""
    SELECT grouping(publication) = 1 AS is_total, publication, count(*) AS n_records,
           count(*) - count(metadata.title) AS n_untitled, count(*) - count(length) AS n_invalid,
           count(*) FILTER (length = 0) AS n_zero, count(*) FILTER (abs(length - 1) > 0.001) AS n_not_unit,
           avg(length) AS mean_length, max(length) AS max_length
    FROM vector_records
    LEFT JOIN (SELECT id, sqrt({dot("embedding", "embedding")}) AS length FROM {RECORDS}) USING (id)
    GROUP BY ROLLUP (publication)"""

TEXT_MISMATCHES = f"""
    SELECT text, coalesce(exported, 0) AS n_articles, coalesce(indexed, 0) AS n_records,
           CASE WHEN indexed IS NULL THEN 'not_indexed' WHEN exported IS NULL THEN 'orphaned'
                ELSE 'count_differs' END AS status
    FROM (SELECT text, count(*) AS exported FROM {articles()} GROUP BY text)
    FULL JOIN (SELECT title AS text, count(*) AS indexed FROM {RECORDS} GROUP BY title) USING (text)
    WHERE exported IS DISTINCT FROM indexed"""
