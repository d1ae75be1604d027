"""Input table schemas and their batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from findling.sources import storage

DEFAULT_BYTES_PER_BATCH = 64 << 30

_ARTICLE_SCHEMA = (
    "row_key bigint, source_id bigint, url string, title string, subtitle string, publication string, "
    "likes bigint, reading_minutes int, published_on date"
)
_RECORD_SCHEMA = "id string, embedding array<float>, metadata struct<title: string>, publication string"

SCHEMAS = {
    "source_fetches": "fetch_id bigint, url string, fetched_at timestamp, http_status int, body binary",
    "articles": _ARTICLE_SCHEMA,
    "prior_articles": _ARTICLE_SCHEMA,
    "staged_articles": (
        "line_key bigint, id string, metadata string, publication string, staged_at timestamp, received_at timestamp"
    ),
    "vector_records": _RECORD_SCHEMA,
    "vector_upserts": f"seq bigint, batch_id bigint, {_RECORD_SCHEMA}, sent_at timestamp, received_at timestamp",
    "vector_deletes": "seq bigint, id string, received_at timestamp",
    "search_requests": (
        "request_id bigint, query_text string, top_k int, include_metadata boolean, "
        "requested_at timestamp, received_at timestamp"
    ),
    "relevance_labels": "label_id bigint, query_id bigint, id string, grade int, rated_at timestamp",
    "vector_queries": (
        "query_id bigint, embedding array<float>, top_k int, include_metadata boolean, publication string"
    ),
    "saved_questions": "question_id bigint, query_text string",
    "model_tokens": "token string, embedding array<float>",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the table's ``<name>.parquet`` path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = get_table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = get_table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )
