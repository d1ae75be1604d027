"""Text search: embed questions and logged requests, then rank the corpus against them.

A corpus is either index records or prepared rows with ``id`` and ``metadata`` but no
``embedding``. Prepared rows are embedded on the fly and the embeddings are not stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    sequence,
    transform,
)

from findling.defaults import TOP_K
from findling.encoders.base import Encoder
from findling.functions.matrices import round_scores, to_matrix
from findling.functions.text import search_key, text_digest
from findling.functions.vectors import fingerprint
from findling.operators.blocks import max_block_rows
from findling.operators.joins import semi_join, lookup_join
from findling.operators.prepare import assign_ids, with_metadata
from findling.operators.search import top_k, requested_top_k, with_rank
from findling.runtime import max_broadcast_bytes, materialize
from findling.sources.index import VectorIndex

_FLOAT_BYTES = 4


def search_texts(
    corpus: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
    *,
    key: str = "question_id",
    include_metadata: bool = True,
) -> DataFrame:
    """Return the top ``k`` records for each question with a non-null ``query_text``, which is embedded unmodified."""
    carry = ["metadata"] if include_metadata else []
    queries = encoder.embed(questions.filter("query_text IS NOT NULL"), "query_text")
    return _search_top_k(corpus, queries, encoder, k=k, key=key, carry=carry)


def search_index(
    index: VectorIndex,
    questions: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
    *,
    key: str = "question_id",
    include_metadata: bool = True,
) -> DataFrame:
    """Run :func:`search_texts` on a stored index, raising if the index was built with a different encoder."""
    return search_texts(
        index.read_for(encoder),
        questions,
        encoder,
        k,
        key=key,
        include_metadata=include_metadata,
    )


def search_question(
    corpus: DataFrame, question: str, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` records for a single question, as ``rank``, ``id``, ``score`` and ``metadata``."""
    return search_texts(
        corpus, _create_question_df(corpus.sparkSession, question), encoder, k
    ).drop("question_id")


def search_articles(
    articles: DataFrame, key: str, question: str, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Like :func:`search_question`, for articles that have a unique sort ``key`` but no ids yet.

    Articles are scored within their partitions. Only keys and scores are shuffled to assign ids, and text is
    joined back for the top ``k`` rows only.
    """
    texts = with_metadata(articles).select(key, "metadata")
    query = encoder.embed(
        _create_question_df(articles.sparkSession, question), "query_text"
    ).toArrow()["embedding"]
    records, decode = encoder.embed_for_search(texts, "metadata.title")

    @arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(
            round_scores(
                decode(pa.chunked_array([vectors]))
                @ to_matrix(query)[0].astype(np.float64)
            )
        )

    scores = materialize(records.select(key, score("embedding").alias("score")))
    top_matches = with_rank(assign_ids(scores, [key]), limit=k)
    return lookup_join(texts, top_matches, key).select(
        "rank", "id", "score", "metadata"
    )


def answer_requests(
    corpus: DataFrame,
    requests: DataFrame,
    encoder: Encoder,
    carry: Sequence[str] = (),
    fetch_by: str | None = None,
) -> DataFrame:
    """Join each request to its matches, up to the request's own ``top_k``.

    ``request_id`` must be unique. Each distinct query text is searched once, and its matches are joined back
    with a broadcast or salted join because search logs are heavily skewed towards a few texts.

    Every scoring task emits candidates for every text, and most are discarded. With ``fetch_by``, candidates are
    shuffled without the ``carry`` columns, which a second scan fetches for the final matches. ``fetch_by`` is the
    key used to assign corpus ids, since recomputing ``id`` would shuffle all texts again. If a matched key is
    null or duplicated, the search is rerun with the ``carry`` columns included.
    """
    valid_requests = _filter_valid_requests(requests)
    results = None
    if fetch_by:
        results = _search_distinct_texts(
            corpus, valid_requests, encoder, [fetch_by]
        ).fetch(corpus, fetch_by, carry)
    if results is None:
        results = _search_distinct_texts(corpus, valid_requests, encoder, carry)
    return results.hand_to(
        valid_requests.drop("query_text"), spread_by=["request_id"]
    ).drop("_text", "_wanted")


def compute_exposure(
    corpus: DataFrame, requests: DataFrame, encoder: Encoder
) -> DataFrame:
    """Compute each record's impression count, rank-1 count and best rank over deduplicated requests."""
    valid_requests = _filter_valid_requests(requests)
    request_counts = valid_requests.groupBy("_text", "_wanted").agg(
        expr("count(*) AS n_requests")
    )
    exposure = (
        _search_distinct_texts(corpus, valid_requests, encoder)
        .hand_to(request_counts, spread_by=["_text", "_wanted"])
        .groupBy("id")
        .agg(
            expr("sum(n_requests) AS n_shown"),
            expr("sum(IF(rank = 1, n_requests, 0)) AS n_first"),
            expr("min(rank) AS best_rank"),
        )
    )
    return (
        corpus.select("id")
        .join(exposure, "id", "left")
        .fillna(0, ["n_shown", "n_first"])
    )


def find_low_score_queries(
    corpus: DataFrame, requests: DataFrame, encoder: Encoder, min_score: float
) -> DataFrame:
    """Return the texts of deduplicated requests where no record reaches ``min_score``, with their best match."""
    counts = (
        requests.filter("query_text IS NOT NULL")
        .groupBy("query_text")
        .agg(expr("count(*) AS n_requests"))
    )
    texts = materialize(
        counts.withColumns({"_text": text_digest("query_text"), "_wanted": lit(1)})
    )
    top1 = _search_distinct_texts(corpus, texts, encoder).hand_to(
        texts.select("_text", "_wanted"), spread_by=["_text"]
    )
    return (
        texts.join(top1, "_text", "left")
        .filter(isnull("score") | (col("score") < min_score))
        .selectExpr("query_text", "n_requests", "id AS best_id", "score AS best_score")
    )


def find_frequent_searches(requests: DataFrame, min_share: float) -> DataFrame:
    """Return ``n_requests`` for each ``search_key`` with at least ``min_share`` of the requests that contain tokens.

    Pre-aggregating by raw text leaves little to tokenise or shuffle, which makes exact counts affordable.
    """
    counts = (
        requests.groupBy("query_text")
        .count()
        .groupBy(search_key("query_text").alias("search_key"))
        .agg(expr("sum(count) AS n_requests"))
        # Zero the count instead of filtering: a predicate on the key would be pushed down to every row of the log.
        .withColumn("n_requests", expr("IF(search_key != '', n_requests, 0)"))
    )
    threshold = counts.select(
        greatest(lit(1), F.sum("n_requests") * Decimal(str(min_share)))
    ).scalar()
    return counts.filter(col("n_requests") >= threshold)


def _create_question_df(spark: SparkSession, question: str) -> DataFrame:
    return spark.sql("SELECT 0L AS question_id").withColumn("query_text", lit(question))


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    keyed = requests.withColumns(
        {"_text": text_digest("query_text"), "_wanted": requested_top_k()}
    )
    return keyed.filter("query_text IS NOT NULL AND _wanted > 0")


@dataclass(frozen=True)
class _Lists:
    """Search results: a mapping from ``_text`` digest to ``_vector`` fingerprint, and the matches per ``_vector``."""

    vectors: DataFrame
    matches: DataFrame

    def fetch(
        self, corpus: DataFrame, key: str, columns: Sequence[str]
    ) -> "_Lists | None":
        """Join corpus ``columns`` to the matches on ``key``; return None unless each key has exactly one record."""
        matches = materialize(self.matches)
        key_stats = Observation()
        record_stats = Observation()
        n_rows = expr("count(*) AS n_rows")
        keys = (
            matches.select(key)
            .distinct()
            .observe(key_stats, n_rows, count(key).alias("n_not_null"))
        )
        matched_records = semi_join(corpus.select(key, *columns), keys, key).observe(
            record_stats, n_rows
        )
        enriched = lookup_join(matches, matched_records, key, spread_by="_vector")
        is_one_to_one = (
            key_stats.get["n_rows"]
            == key_stats.get["n_not_null"]
            == record_stats.get["n_rows"]
        )
        return _Lists(self.vectors, enriched.drop(key)) if is_one_to_one else None

    def hand_to(self, requests: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Join each request to the matches for its ``_text``, up to rank ``_wanted``.

        Matches are bucketed into pages by the number of digits in the rank, and a request joins only the pages it
        needs. This stops one large top-k request from inflating the join for all small ones with the same text.
        """

        def page_key(page_no: Column) -> Column:
            return concat_ws(":", "_vector", page_no)

        def n_digits(rank_col: str) -> Column:
            return length(col(rank_col).cast("string"))

        paged_requests = (
            lookup_join(requests, self.vectors, "_text", spread_by=spread_by)
            .withColumn(
                "_page",
                explode(transform(sequence(lit(1), n_digits("_wanted")), page_key)),
            )
            .drop("_vector")
        )
        pages = self.matches.withColumn("_page", page_key(n_digits("rank"))).drop(
            "_vector"
        )
        return (
            lookup_join(paged_requests, pages, "_page", spread_by=spread_by)
            .filter("rank <= _wanted")
            .drop("_page")
        )


def _search_distinct_texts(
    corpus: DataFrame, requests: DataFrame, encoder: Encoder, carry: Sequence[str] = ()
) -> _Lists:
    """Search each distinct ``_text`` with its largest requested k. Texts with identical vectors share one search."""
    texts = requests.groupBy("query_text").agg(expr("max(_wanted) AS _wanted"))
    stats = Observation()
    keys = {"_text": text_digest("query_text"), "_vector": fingerprint("embedding")}
    embedded = encoder.embed(texts, "query_text").withColumns(keys).drop("query_text")
    vectors = materialize(
        embedded.observe(
            stats, expr("count(*) AS n_texts"), expr("max(_wanted) AS max_k")
        )
    )
    queries = vectors.groupBy("_vector").agg(
        expr("first(embedding) AS embedding"), expr("max(_wanted) AS _depth")
    )
    options = {
        "k": col("_depth"),
        "max_k": stats.get["max_k"],
        "key": "_vector",
        "carry": carry,
    }
    n_texts = stats.get["n_texts"]
    n_bytes = n_texts * encoder.dimension * _FLOAT_BYTES
    if n_texts > max_block_rows(corpus) or n_bytes > max_broadcast_bytes(
        corpus.sparkSession
    ):
        options["tiled"] = True
        # Each record is replicated to one tile per query block, so embed it up front to avoid re-encoding per tile.
        if "embedding" not in corpus.columns:
            corpus = materialize(
                encoder.embed(corpus, "metadata.title").select(
                    "id", "embedding", *carry
                )
            )
    return _Lists(
        vectors.select("_text", "_vector"),
        _search_top_k(corpus, queries, encoder, **options),
    )


def _search_top_k(
    corpus: DataFrame, queries: DataFrame, encoder: Encoder, **options: Any
) -> DataFrame:
    if "embedding" in corpus.columns:
        return top_k(corpus, queries, **options)
    records, decode = encoder.embed_for_search(corpus, "metadata.title")
    return top_k(records, queries, decode=decode, **options)
