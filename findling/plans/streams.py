"""Streaming jobs that process all available data from an input table and return the persisted state.

Rerunning a job with the same ``work_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder
from findling.operators.loading import build_index
from findling.plans.common import (
    UPSERT_COLUMNS,
    job,
    listing,
    read_prepared_articles,
    read_valid_queries,
    get_or_create_index,
)
from findling.sources.index import IndexSpec
from findling.sources.tables import stream_table
from findling.sources.workspace import Workspace
from findling.streaming.downloads import read_current_articles, start_downloads_stream
from findling.streaming.monitoring import LOAD_COUNTS_TABLE, start_load_counts_stream
from findling.streaming.searches import ANSWERS_TABLE, start_search_requests_stream
from findling.streaming.standing import (
    read_current_matches,
    start_standing_queries_stream,
)
from findling.streaming.upserts import (
    start_staged_load_stream,
    start_upserts_stream,
    start_cdc_stream,
)


@job
def stream_source_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of article texts as downloads arrive, replacing a source's rows with each newer file.

    Streams ``source_fetches``. Returns one row per record in each URL's latest successful download. If that
    file is invalid, it is quarantined and the URL has no rows.
    """
    workspace = Workspace(spark, work_dir)
    start_downloads_stream(
        stream_table(spark, data_dir, "source_fetches"), workspace
    ).awaitTermination()
    return read_current_articles(workspace)


@job
def stream_embed_staged(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None
) -> DataFrame:
    """Embed and index staged rows as they arrive, instead of waiting for the weekly load.

    Streams ``staged_articles``, quarantining malformed rows. Returns the row with the highest ``line_key``
    for each id, regardless of arrival order.
    """
    workspace = Workspace(spark, work_dir)
    index = workspace.index()
    if not index.exists():
        index.reset(IndexSpec.of(encoder))
    start_staged_load_stream(
        stream_table(spark, data_dir, "staged_articles"), index, encoder, workspace
    ).awaitTermination()
    return listing(index.read_with_last_seq()).selectExpr(
        "id", "last_seq AS line_key", "title", "checksum"
    )


@job
def stream_vector_upserts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Apply upserts to the stored index as they arrive, tolerating late and duplicate events.

    Streams ``vector_upserts`` into an index initialized from ``vector_records``, quarantining invalid rows.
    Returns one row per id, equivalent to a single batch merge of all upserts.
    """
    workspace = Workspace(spark, work_dir)
    index = get_or_create_index(workspace, data_dir)
    start_upserts_stream(
        _read_upsert_stream(spark, data_dir), index, workspace
    ).awaitTermination()
    return listing(index.read_with_last_seq()).select(
        "id", "title", "checksum", "last_seq"
    )


@job
def stream_vector_deletes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Apply deletes and upserts as they arrive, without letting a late upsert restore a deleted record.

    Streams ``vector_upserts`` and ``vector_deletes`` into an index initialized from ``vector_records``,
    quarantining invalid writes. The highest ``seq`` per id wins, and deletes take precedence on ties.
    Returns one row per remaining record.
    """
    workspace = Workspace(spark, work_dir)
    index = get_or_create_index(workspace, data_dir)
    deletes = stream_table(spark, data_dir, "vector_deletes")
    start_cdc_stream(
        _read_upsert_stream(spark, data_dir), deletes, index, workspace
    ).awaitTermination()
    return listing(index.read_with_last_seq()).select(
        "id", "title", "publication", "checksum", "last_seq"
    )


@job
def stream_search_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None
) -> DataFrame:
    """Run text searches against the stored article index as they arrive, writing each result exactly once.

    Streams ``search_requests``, first indexing ``articles`` if the index does not exist. Returns the
    ``answers`` table, with one row per request and match.
    """
    workspace = Workspace(spark, work_dir)
    index = workspace.index()
    if not index.exists():
        build_index(index, read_prepared_articles(spark, data_dir), encoder)
    start_search_requests_stream(
        stream_table(spark, data_dir, "search_requests"), index, encoder, workspace
    ).awaitTermination()
    return workspace.table(ANSWERS_TABLE).read()


@job
def stream_standing_queries(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top five matches for each query vector as records are upserted.

    Streams ``vector_upserts`` into an index initialized from ``vector_records``. Returns one row per query
    and match, equivalent to an exact search of the final index.
    """
    workspace = Workspace(spark, work_dir)
    index = get_or_create_index(workspace, data_dir)
    queries = read_valid_queries(spark, data_dir)
    start_standing_queries_stream(
        _read_upsert_stream(spark, data_dir), queries, index, workspace
    ).awaitTermination()
    return read_current_matches(workspace)


@job
def stream_load_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Monitor a running load with hourly counts of sent, invalid and late records.

    Streams ``vector_upserts``, deduplicating by ``seq``. Returns the ``load_counts`` table, with one row
    per UTC hour of send time.
    """
    workspace = Workspace(spark, work_dir)
    start_load_counts_stream(
        stream_table(spark, data_dir, "vector_upserts"), workspace
    ).awaitTermination()
    return workspace.table(LOAD_COUNTS_TABLE).read()


def _read_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "vector_upserts").select(*UPSERT_COLUMNS)
