"""Hourly metrics for a streaming load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.streaming import StreamingQuery

from findling.defaults import DIMENSION
from findling.functions.times import utc_hour
from findling.operators.records import is_valid_record
from findling.sources.workspace import Workspace
from findling.streaming.batches import start_foreach_batch

LOAD_COUNTS_TABLE = "load_counts"
_SCHEMA = "hour_start timestamp, n_sent bigint, n_invalid bigint, n_late bigint"


def start_load_counts_stream(
    upserts_df: DataFrame,
    workspace: Workspace,
    dimension: int = DIMENSION,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``load_counts``: total, invalid and late (by over an hour) upserts per UTC hour of send time.

    No watermark is used because late and duplicate rows must be handled correctly whenever they arrive.
    Vectors are reduced to a validity flag before the shuffle, and the deduplication state stores only ``seq``.
    """
    counts_table = workspace.table(LOAD_COUNTS_TABLE)
    counts_table.create_if_missing(_SCHEMA)
    hourly_counts_df = (
        upserts_df.select(
            "seq",
            utc_hour(coalesce("sent_at", "received_at")).alias("hour_start"),
            is_valid_record(dimension).alias("is_valid"),
            expr("received_at > sent_at + INTERVAL 1 HOUR AS is_late"),
        )
        .dropDuplicates(["seq"])
        .groupBy("hour_start")
        .agg(
            expr("count(*) AS n_sent"),
            expr("count_if(NOT is_valid) AS n_invalid"),
            expr("count_if(is_late) AS n_late"),
        )
    )

    def upsert_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.replace_keys(batch_df, "hour_start")

    return start_foreach_batch(
        hourly_counts_df,
        workspace,
        LOAD_COUNTS_TABLE,
        upsert_hourly_counts,
        trigger_interval,
        output_mode="update",
    )
