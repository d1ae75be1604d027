"""Search jobs for text queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from findling.defaults import INDEX_NAME, PREVIEW_WIDTH, SAMPLE_QUESTION, TOP_K
from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder
from findling.encoders.sentence import SentenceEncoder
from findling.errors import MissingModelError
from findling.operators.loading import build_index
from findling.operators.reranking import fuse_rankings
from findling.operators.search import format_matches, title_if_requested
from findling.operators.text_search import (
    answer_requests,
    search_articles,
    compute_exposure,
    find_frequent_searches,
    search_index,
    search_texts,
    find_low_score_queries,
)
from findling.plans.common import job, read_prepared_articles
from findling.plans.embedding import load_word_model
from findling.sources import storage
from findling.sources.tables import read_table
from findling.sources.workspace import Workspace

SENTENCE_MODEL_SETTING = "spark.findling.sentenceModel"
FREQUENT_SEARCH_MIN_SHARE = 0.005


@job
def search_sample_question(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = SAMPLE_QUESTION,
    k: int = TOP_K,
    preview_width: int = PREVIEW_WIDTH,
    encoder: Encoder = HashEncoder(),
) -> DataFrame:
    """Search the articles for a single question and format each match as a printable line.

    No index is stored: ``articles`` are embedded and scored in one pass. Returns one row per match, ranked from 1.
    """
    matches = search_articles(
        read_table(spark, data_dir, "articles"), "row_key", question, encoder, k
    )
    return format_matches(matches, preview_width).select("rank", "id", "score", "line")


@job
def search_document_headings(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = SAMPLE_QUESTION,
    encoder: Encoder = HashEncoder(),
) -> DataFrame:
    """Search plain-text documents for a single question, using their first two lines as title and subtitle.

    A document's id is its position in ``documents`` ordered by ``doc_id``. Returns the top five matches,
    each with a preview of its heading.
    """
    headings = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        r"nullif(split_part(text, '\n', 1), '') AS title",
        r"nullif(split_part(text, '\n', 2), '') AS subtitle",
    )
    matches = search_articles(headings, "doc_id", question, encoder)
    return format_matches(matches).select("rank", "id", "score", "preview")


@job
def search_saved_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None,
) -> DataFrame:
    """Build the article index, open it by name and return the top five matches for each saved question.

    Returns one row per question in ``saved_questions`` and match, with the article's text. There is no score
    threshold, so a question with no tokens matches the lowest ids. A question with null text returns no rows.
    """
    workspace = Workspace(spark, work_dir)
    build_index(
        workspace.index(INDEX_NAME), read_prepared_articles(spark, data_dir), encoder
    )
    matches = search_index(
        workspace.indexes.open(INDEX_NAME),
        read_table(spark, data_dir, "saved_questions"),
        encoder,
    )
    return matches.select("question_id", "rank", "id", "score", "metadata.title")


@job
def sentence_model_index_and_search(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Index the articles and run semantic search for the saved questions with a pretrained sentence model.

    The model directory is ``model_path``, falling back to the ``spark.findling.sentenceModel`` setting.
    If neither is set, the job fails before reading any data; it never falls back to another encoder.
    """
    model_path = model_path or spark.conf.get(SENTENCE_MODEL_SETTING, None)
    if not model_path:
        raise MissingModelError(
            f"name a sentence model's folder in model_path or in {SENTENCE_MODEL_SETTING}"
        )
    encoder = SentenceEncoder(storage.qualify_path(spark, model_path))
    return search_saved_questions(spark, data_dir, encoder=encoder, work_dir=work_dir)


@job
def answer_search_requests(
    spark: SparkSession, data_dir: str, *, encoder: Encoder = HashEncoder()
) -> DataFrame:
    """Answer each logged search request using its own ``top_k`` and ``include_metadata`` options.

    Returns one row per request in ``search_requests`` and match in ``articles``. Redelivered requests are
    deduplicated. A request with null text or a ``top_k`` below 1 returns no rows.
    """
    articles = read_prepared_articles(spark, data_dir)
    requests = _read_distinct_requests(spark, data_dir)
    answers = answer_requests(
        articles, requests, encoder, carry=["metadata"], fetch_by="row_key"
    )
    return answers.select("request_id", "rank", "id", "score", title_if_requested())


@job
def article_exposure(
    spark: SparkSession, data_dir: str, *, encoder: Encoder = HashEncoder()
) -> DataFrame:
    """Count search impressions per article, to find articles that dominate the results or never appear.

    Returns one row per article with the number of ``search_requests`` that return it, the number that rank it
    first, and its ``best_rank``, which is null if it is never returned.
    """
    articles = read_prepared_articles(spark, data_dir)
    requests = _read_distinct_requests(spark, data_dir)
    return compute_exposure(articles, requests, encoder)


@job
def poorly_answered_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.5,
    encoder: Encoder = HashEncoder(),
) -> DataFrame:
    """List low-scoring logged queries with their request counts, to identify gaps in the corpus.

    Returns one row per query text in ``search_requests`` whose best match scores below ``min_score``,
    including that match.
    """
    articles = read_prepared_articles(spark, data_dir)
    requests = _read_distinct_requests(spark, data_dir)
    return find_low_score_queries(articles, requests, encoder, min_score)


@job
def fused_encoder_search(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, depth: int = 50
) -> DataFrame:
    """Combine the hash encoder and word model rankings for each saved question using reciprocal rank fusion.

    Each ranking is limited to ``depth`` articles. Returns one row per question and fused match, with its rank
    from each encoder, or null if that encoder did not retrieve it.
    """
    articles = read_prepared_articles(spark, data_dir)
    questions = read_table(spark, data_dir, "saved_questions")
    rankings = {
        name: search_texts(articles, questions, encoder, depth, include_metadata=False)
        for name, encoder in {
            "hash": HashEncoder(),
            "model": load_word_model(spark, data_dir),
        }.items()
    }
    return fuse_rankings(rankings, "question_id", k)


@job
def frequent_search_texts(
    spark: SparkSession, data_dir: str, *, min_share: float = FREQUENT_SEARCH_MIN_SHARE
) -> DataFrame:
    """Find queries frequent enough to precompute results for, ignoring case and punctuation.

    Returns one row per ``search_key`` that accounts for at least ``min_share`` of the ``search_requests`` rows
    containing any tokens. Duplicate deliveries are counted, because each one triggers a search.
    """
    frequent_searches = find_frequent_searches(
        read_table(spark, data_dir, "search_requests"), min_share
    )
    return frequent_searches.withColumnRenamed("n_requests", "estimated_count")


@job
def precompute_frequent_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = FREQUENT_SEARCH_MIN_SHARE,
    k: int = TOP_K,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None,
) -> DataFrame:
    """Precompute matches for frequent queries into a small lookup table that can be served without searching.

    Uses the same queries as :func:`frequent_search_texts`. Writes and returns the ``frequent_answers``
    table, with one row per ``search_key`` and match in ``articles``.
    """
    frequent_searches = find_frequent_searches(
        read_table(spark, data_dir, "search_requests"), min_share
    )
    questions = frequent_searches.withColumn("query_text", col("search_key"))
    matches = search_texts(
        read_prepared_articles(spark, data_dir), questions, encoder, k, key="search_key"
    )
    answers = matches.select("search_key", "rank", "id", "score", "metadata.title")
    return Workspace(spark, work_dir).store(
        "frequent_answers", answers, encoder=encoder.name
    )


def _read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "search_requests")
    return requests.select(
        "request_id", "query_text", "top_k", "include_metadata"
    ).distinct()
