"""SQL fragments for the DuckDB reference queries that define the jobs' expected results.

The queries are deliberately brute force, as they only verify the jobs on small tables.
Each helper returns a parenthesised subquery or an expression.
"""

from collections.abc import Callable

# DuckDB lowercases per character, so handle the Unicode rules for dotted I and word-final sigma explicitly.
_LOWERCASED = r"lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
TOKENS = rf"regexp_extract_all({_LOWERCASED}, '[\pL\pN]+')"
QUESTIONS = "(SELECT question_id AS id, query_text AS text FROM saved_questions WHERE query_text IS NOT NULL)"
SAMPLE_QUESTION = "(SELECT 0 AS id, 'what is ethics in AI' AS text)"
CHECKSUM = (
    "list_dot_product(embedding::DOUBLE[], range(1, len(embedding) + 1)::DOUBLE[])"
)


def is_valid(vector: str = "embedding", dimension: int = 384) -> str:
    """Build a predicate that checks a vector has exactly ``dimension`` elements, all finite."""
    n_finite = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = {dimension} AND {n_finite} = {dimension}, false)"


def dot(left: str, right: str) -> str:
    """Build a double-precision dot product expression."""
    return f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"


def articles(table: str = "articles", filler: str = "nan") -> str:
    """Select an article export with added ``position``, ``id`` and ``text`` columns."""
    return f"""(
        SELECT *, position::VARCHAR AS id
        FROM (SELECT *, row_number() OVER (ORDER BY row_key) - 1 AS position,
                     coalesce(title, '{filler}') || ' ' || coalesce(subtitle, '{filler}') AS text
              FROM {table}))"""


def hashed(texts: str, weight: str = "1") -> str:
    """Select the non-zero elements of the feature-hashed ``text`` per ``id``; ``weight`` may use ``used.token``."""
    return _l2_normalize(f"""(
        SELECT id, (('0x' || md5(token)[1:8])::BIGINT % 384)::INTEGER AS element_no,
               sum(IF(md5(token)[9] < '8', 1, -1) * {weight})::DOUBLE AS total
        FROM (SELECT id, unnest({TOKENS}) AS token FROM {texts}) used
        GROUP BY ALL)""")


def modelled(texts: str) -> str:
    """Select the non-zero elements of the word-model embedding of ``text`` per ``id``."""
    return _l2_normalize(f"""(
        SELECT id, element_no, sum(element::DOUBLE) AS total
        FROM (SELECT id, unnest(range(384)) AS element_no, unnest(embedding) AS element
              FROM (SELECT id, unnest({TOKENS}) AS token FROM {texts})
              JOIN (FROM model_tokens WHERE {is_valid()}) USING (token))
        GROUP BY ALL)""")


def with_checksums(texts: str, elements: str | None = None) -> str:
    """Add a vector ``checksum`` to each row of ``texts``, using hashed vectors unless ``elements`` is given."""
    return f"""(
        SELECT texts.*, coalesce(total, 0) AS checksum
        FROM {texts} texts
        LEFT JOIN (SELECT id, sum(element::DOUBLE * (element_no + 1)) AS total
                   FROM {elements or hashed(texts)} GROUP BY id) USING (id))"""


def text_matches(
    questions: str, corpus: str, encode: Callable[[str], str] = hashed
) -> str:
    """Rank every text in ``corpus`` against every question."""
    return ranked(f"""(
        SELECT asked.id AS query_id, found.id, found.text AS title, round(coalesce(total, 0), 6) + 0.0 AS score
        FROM {questions} asked
        JOIN {corpus} found ON true
        LEFT JOIN (SELECT q.id AS asked_id, r.id AS found_id, sum(q.element::DOUBLE * r.element) AS total
                   FROM {encode(questions)} q JOIN {encode(corpus)} r USING (element_no) GROUP BY ALL)
               ON asked_id = asked.id AND found_id = found.id)""")


def ranked(scored: str) -> str:
    """Add a ``rank`` by descending score within each ``query_id``."""
    return f"(SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank FROM {scored})"


RECORDS = f"(SELECT id, embedding, metadata.title, publication FROM vector_records WHERE {is_valid()})"
QUERIES = f"(FROM vector_queries WHERE {is_valid()})"
UPSERTS = f"(SELECT *, metadata.title FROM vector_upserts WHERE id IS NOT NULL AND {is_valid()})"
WRITES = f"""(
    SELECT *, NULL::BIGINT AS last_seq, NULL::TIMESTAMPTZ AS received_at FROM {RECORDS}
    UNION ALL SELECT id, embedding, title, publication, seq, received_at FROM {UPSERTS})"""
MERGED = f"(FROM {WRITES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_seq DESC NULLS LAST) = 1)"


def vector_scores(
    records: str = RECORDS, queries: str = QUERIES, condition: str = "true"
) -> str:
    """Join queries ``q`` to records ``r`` on ``condition`` and compute each pair's ``score``."""
    return f"""(
        SELECT q.query_id, r.* EXCLUDE (embedding), round({dot("q.embedding", "r.embedding")}, 6) + 0.0 AS score
        FROM {queries} q JOIN {records} r ON {condition})"""


def _l2_normalize(totals: str) -> str:
    return f"""(
        SELECT id, element_no, (total / sqrt(sum(total * total) OVER (PARTITION BY id)))::FLOAT AS element
        FROM {totals} WHERE total != 0)"""
