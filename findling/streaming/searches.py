"""Process a stream of text search requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from findling.encoders.base import Encoder
from findling.operators.text_search import answer_requests
from findling.runtime import materialize
from findling.sources.index import VectorIndex
from findling.sources.workspace import Workspace
from findling.streaming.batches import start_foreach_batch

ANSWERS_TABLE = "answers"
_SCHEMA = "request_id bigint, rank bigint, id string, score double"


def start_search_requests_stream(
    requests_df: DataFrame,
    index: VectorIndex,
    encoder: Encoder,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Search the latest index version and append each request's matches to the ``answers`` table exactly once.

    Requests may be redelivered at any time. They are deduplicated against the output table,
    so no watermark or streaming state is needed.
    """
    answers_table = workspace.table(ANSWERS_TABLE)
    answers_table.create_if_missing(_SCHEMA)

    def process_requests(batch_df: DataFrame, batch_id: int) -> None:
        matches_df = answer_requests(
            index.read_for(encoder),
            materialize(_get_unanswered_requests(batch_df, answers_table.read())),
            encoder,
        )
        answers_table.append_batch(
            matches_df.select("request_id", "rank", "id", "score"), batch_id
        )

    return start_foreach_batch(
        requests_df.select("request_id", "query_text", "top_k"),
        workspace,
        ANSWERS_TABLE,
        process_requests,
        trigger_interval,
    )


def _get_unanswered_requests(
    requests_df: DataFrame, answers_df: DataFrame
) -> DataFrame:
    """Return the distinct unanswered requests. Only answers within the requests' ID range are read."""
    min_id, max_id = requests_df.select(
        F.min("request_id"), F.max("request_id")
    ).first()
    answered_df = answers_df.filter(
        (col("rank") == 1) & col("request_id").between(min_id, max_id)
    )
    return requests_df.distinct().join(answered_df, "request_id", "left_anti")
