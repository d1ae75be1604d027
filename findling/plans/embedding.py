"""Jobs that embed articles or query texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from findling.defaults import BATCH_SIZE
from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder
from findling.encoders.vocabulary import WordModelEncoder
from findling.functions.text import article_text
from findling.functions.vectors import checksum, nonzero_elements
from findling.plans.common import job
from findling.runtime import repartition_if_small
from findling.sources.tables import read_table, get_table_path
from findling.sources.workspace import Workspace


def load_word_model(spark: SparkSession, data_dir: str) -> WordModelEncoder:
    """Load the word model from the ``model_tokens`` input table."""
    return WordModelEncoder.from_path(spark, get_table_path(data_dir, "model_tokens"))


@job
def embed_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Embed every article and return the non-zero elements of its vector.

    Returns one row per ``row_key`` and zero-based ``element_no``. All-zero vectors produce no rows.
    """
    vectors = encoder.embed(_read_article_texts(spark, data_dir), "text", batch_size)
    return vectors.select("row_key", inline(nonzero_elements()))


@job
def embed_search_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None
) -> DataFrame:
    """Embed each distinct query text in the search log and store the vectors for reuse.

    Writes the table ``search_vectors``. Returns one row per raw query text in ``search_requests``, with its
    distinct request count and a summary of its vector.
    """
    requests = read_table(spark, data_dir, "search_requests").filter(
        "query_text IS NOT NULL"
    )
    texts = requests.groupBy("query_text").agg(
        expr("count(DISTINCT request_id) AS n_requests")
    )
    vectors = encoder.embed(texts, "query_text")
    stored = Workspace(spark, work_dir).store(
        "search_vectors", vectors, encoder=encoder.name
    )
    n_nonzero = expr("array_size(array_remove(embedding, 0F)) AS n_nonzero")
    return stored.select(
        "query_text", "n_requests", n_nonzero, checksum().alias("checksum")
    )


@job
def embed_with_supplied_model(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    work_dir: str | None = None
) -> DataFrame:
    """Embed each article with the supplied word model and store its vector and vocabulary coverage.

    Fails if the model table ``model_tokens`` is missing. Writes the table ``article_vectors`` and
    returns one row per article; low coverage means the model is a poor fit for the text.
    """
    encoder = load_word_model(spark, data_dir)
    vectors = encoder.embed_with_coverage(
        _read_article_texts(spark, data_dir), "text", batch_size
    ).drop("text")
    stored = Workspace(spark, work_dir).store(
        "article_vectors", vectors, encoder=encoder.name
    )
    return stored.select("row_key", "n_tokens", "n_known", checksum().alias("checksum"))


def _read_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "articles").select(
            "row_key", article_text().alias("text")
        ),
        "row_key",
    )
