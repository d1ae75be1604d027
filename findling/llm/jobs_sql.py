"""Unoptimized DuckDB reference queries for the corpus jobs that can be expressed in SQL."""


def _words_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


def _windows_sql(words: str, width: int) -> str:
    return f"[array_to_string({words}[i:i + {width - 1}], ' ') FOR i IN range(1, len({words}) - {width - 2})]"


PASSAGES_REMOVED_SQL = f"""
    WITH split AS (SELECT doc_id, {_words_sql("text")} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        QUALIFY count(*) OVER ahead = 20),
    repeats AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, {_words_sql("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")} AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id, CASE WHEN len(words) BETWEEN 1 AND 3 THEN [array_to_string(words, ' ')]
                            ELSE list_distinct({_windows_sql("words", 4)}) END AS shingles
        FROM split),
    holders AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM holders a JOIN holders b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""

QUALITY_RESULTS_SQL = f"""
    WITH split AS (SELECT *, {_words_sql("text")} AS words FROM documents),
    lines AS (
        SELECT *, len({_words_sql("line")}) AS n_words, array_to_string({_words_sql("lower(line)")}, ' ') AS plain
        FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM documents)
        WHERE n_words > 0),
    hosts AS (SELECT source, count(DISTINCT [text]) AS n_documents FROM documents GROUP BY source),
    judged AS (
        SELECT lines.*, count(DISTINCT content) OVER (PARTITION BY lines.source, plain)
                        > greatest(5, 0.002 * n_documents) AS goes
        FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source),
    by_line AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_twice, count(*) FILTER (goes) AS n_gone,
               sum(n_words) FILTER (NOT goes)::BIGINT AS n_left
        FROM judged GROUP BY doc_id),
    windows AS (
        SELECT doc_id, unnest(passages) AS passage, generate_subscripts(passages, 1) AS place
        FROM (SELECT doc_id, {_windows_sql("words", 5)} AS passages FROM split)),
    repeats AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
    by_window AS (
        SELECT doc_id, count(DISTINCT covered) AS n_covered
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeats) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(n_twice, 0) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           NOT base_failed AND coalesce(n_left, 0) >= greatest(10, 0.2::DOUBLE * n_words) AS kept,
           coalesce(n_gone, 0) AS n_lines_removed, coalesce(n_left, 0) AS n_words_left
    FROM split LEFT JOIN by_line USING (doc_id) LEFT JOIN by_window USING (doc_id)"""
