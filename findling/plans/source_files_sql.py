"""DuckDB reference queries for the source file jobs. CSV is parsed with regular expressions."""

from findling.functions.csv_cells import MISSING_MARKERS

_CELL_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)'
_QUOTED_CELL_PATTERN = r'(?s)^"((?:[^"]|"")*)"(.*)$'
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
# Casting a BLOB to VARCHAR renders line breaks as hex escape sequences.
_N_LINES = r"""len(regexp_extract_all(body::VARCHAR, '\\x0D\\x0A|\\x0D|\\x0A'))
               + (octet_length(body) > 0 AND right(body::VARCHAR, 4) NOT IN ('\x0D', '\x0A'))::BIGINT"""

_FILES = rf"""
    decoded AS (
        SELECT fetch_id, url, {_N_LINES} AS n_lines, regexp_replace(try(decode(body)), '^\x{{FEFF}}', '') AS content
        FROM source_fetches WHERE http_status = 200 AND body IS NOT NULL),
    split AS (
        SELECT *, [
            [IF(c[1] = '"',
                replace(regexp_extract(c, '{_QUOTED_CELL_PATTERN}', 1), '""', '"') || regexp_extract(c, '{_QUOTED_CELL_PATTERN}', 2), c)
             FOR c IN regexp_extract_all(',' || line, ',({_CELL_PATTERN})', 1)]
            FOR line IN regexp_extract_all(content || chr(10), '({_CELL_PATTERN}(?:,{_CELL_PATTERN})*)[\r\n]', 1)
            IF NOT regexp_full_match(line, '[ \t]*')] AS lines
        FROM decoded),
    files AS (
        SELECT fetch_id, url, n_lines, lines[1] AS header, lines[2:] AS records,
               CASE WHEN content IS NULL THEN 'bad_encoding'
                    WHEN NOT regexp_full_match(content, '{_CELL_PATTERN}(?:[,\r\n]{_CELL_PATTERN})*') THEN 'open_quote'
                    WHEN list_has_all(header, ['title', 'subtitle']) IS NOT TRUE THEN 'missing_column'
                    WHEN list_max([len(cells) FOR cells IN lines]) > len(header) THEN 'long_record' END AS reason
        FROM split),
    usable AS (FROM (FROM files QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)) WHERE reason IS NULL),
    file_records AS (
        SELECT url, fetch_id, header, record_no, [IF(c IN ({_MISSING_MARKERS_SQL}), NULL, c) FOR c IN raw] AS cells
        FROM (SELECT url, fetch_id, header, unnest(range(len(records))) AS record_no, unnest(records) AS raw
              FROM usable))"""


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _cast_cell(name: str, pattern: str, sql_type: str) -> str:
    return f"IF(regexp_full_match({_cell(name)}, '{pattern}'), try_cast({_cell(name)} AS {sql_type}), NULL)"


_TEXT = (
    f"coalesce({_cell('title')}, 'nan') || ' ' || coalesce({_cell('subtitle')}, 'nan')"
)

LANDED_SOURCES = f"""
    SELECT url, n_attempts, last_status, outcome, octet_length(body) AS n_bytes, md5(body) AS md5, {_N_LINES} AS n_lines
    FROM (SELECT url, count(*) AS n_attempts, last(http_status ORDER BY fetch_id) AS last_status,
                 CASE WHEN last(ok ORDER BY fetch_id) THEN 'fresh' WHEN bool_or(ok) THEN 'stale'
                      ELSE 'failed' END AS outcome,
                 last(body ORDER BY fetch_id) FILTER (ok) AS body
          FROM (SELECT *, coalesce(http_status = 200 AND body IS NOT NULL, false) AS ok FROM source_fetches)
          GROUP BY url)"""

FILE_VALIDATION_RESULTS = f"""
    WITH {_FILES}
    SELECT fetch_id, url, reason, n_lines, IF(reason IS NULL, len(records), NULL) AS n_records FROM files"""

SCANNED_ARTICLES = f"""
    WITH {_FILES}
    SELECT url, record_no, {_cast_cell("id", "[+-]?[0-9]+", "BIGINT")} AS source_id,
           {_cell("title")} AS title, {_cell("subtitle")} AS subtitle, {_cell("publication")} AS publication,
           {_cast_cell("likes", "[+-]?[0-9]+", "BIGINT")} AS likes,
           {_cast_cell("published_on", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")} AS published_on
    FROM file_records"""

COLUMN_TYPES = rf"""
    WITH {_FILES},
    columns AS (SELECT url, unnest(range(len(header)))::INTEGER AS column_no, unnest(header) AS column_name FROM usable)
    SELECT url, column_no, column_name,
           CASE WHEN count(record_no) = 0 THEN 'string'
                WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) = count(record_no) THEN 'integer'
                WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                     = count(cell) THEN 'float'
                ELSE 'string' END AS inferred_type,
           count(record_no) - count(cell) AS n_missing
    FROM (SELECT columns.*, record_no, cells[column_no + 1] AS cell FROM columns LEFT JOIN file_records USING (url))
    GROUP BY url, column_no, column_name"""

STAGED_RECORDS = f"""
    WITH {_FILES}
    SELECT (row_number() OVER (ORDER BY url, record_no) - 1)::VARCHAR AS id, url, record_no, {_TEXT} AS text,
           {_cell("publication")} AS publication
    FROM file_records"""

CURRENT_SOURCE_TEXTS = (
    f"WITH {_FILES} SELECT url, record_no, fetch_id, {_TEXT} AS text FROM file_records"
)

TYPED_CELLS = rf"""
    WITH {_FILES},
    numbered AS (SELECT *, (row_number() OVER (ORDER BY url, record_no) - 1)::VARCHAR AS id FROM file_records),
    named AS (
        SELECT id, column_name, cells[list_position(header, column_name)] AS cell
        FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM numbered)),
    types AS (
        SELECT column_name,
               CASE WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) = count(*)
                    THEN IF(count(try_cast(cell AS BIGINT)) = count(*), 'integer', 'string')
                    WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                         = count(cell) THEN 'float'
                    ELSE 'string' END AS column_type
        FROM named GROUP BY column_name)
    SELECT id, column_name, column_type, IF(column_type = 'integer', cell, NULL)::BIGINT AS integer_value,
           IF(column_type = 'float', cell, NULL)::DOUBLE AS float_value,
           IF(column_type = 'string', cell, NULL) AS string_value
    FROM numbered JOIN types ON true LEFT JOIN named USING (id, column_name)"""
