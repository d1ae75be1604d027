"""DuckDB SQL for the expected result of the weekly pipeline."""

from findling.plans.common_sql import SAMPLE_QUESTION, text_matches
from findling.plans.source_files_sql import STAGED_RECORDS

MATCHES_AFTER_REFRESH = f"""
    WITH staged AS ({STAGED_RECORDS})
    SELECT rank, id, score, title, left(title, 50) || '...' AS preview, (SELECT count(*) FROM staged) AS n_indexed
    FROM {text_matches(SAMPLE_QUESTION, "staged")} WHERE rank <= 5"""
