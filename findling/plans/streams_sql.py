"""DuckDB SQL for the expected final state of the streaming jobs, computed as one batch over all rows."""

from findling.plans.common_sql import is_valid
from findling.plans.maintenance_sql import MERGED_RECORDS
from findling.plans.text_search_sql import REQUEST_ANSWERS
from findling.plans.vector_search_sql import MATCHES_WITH_PENDING

FINAL_RECORDS = f"SELECT id, title, checksum, last_seq FROM ({MERGED_RECORDS})"

RECORDS_AFTER_DELETES = f"""
    SELECT merged.* FROM ({MERGED_RECORDS}) merged
    ANTI JOIN vector_deletes gone ON gone.id = merged.id AND coalesce(gone.seq >= merged.last_seq, true)"""

STORED_ANSWERS = f"SELECT request_id, rank, id, score FROM ({REQUEST_ANSWERS})"

CONTINUOUS_QUERY_MATCHES = (
    f"SELECT query_id, rank, id, score FROM ({MATCHES_WITH_PENDING})"
)

HOURLY_LOAD_COUNTS = f"""
    SELECT to_timestamp(floor(epoch(coalesce(sent_at, received_at)) / 3600) * 3600) AS hour_start,
           count(DISTINCT seq) AS n_sent,
           count(DISTINCT seq) FILTER (id IS NULL OR NOT {is_valid()}) AS n_invalid,
           count(DISTINCT seq) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS n_late
    FROM vector_upserts GROUP BY hour_start"""
