"""Word vectors learned from a corpus by random indexing (Kanerva et al., 2000; Sahlgren, 2005)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from findling.defaults import DIMENSION
from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder, TokenBatch
from findling.functions.matrices import to_matrix, to_vectors, normalize_rows
from findling.functions.vectors import pair_score
from findling.learning.totals import compute_moments
from findling.operators.positions import with_positions

# Fraction of the mean variance added to every variance before whitening, to avoid amplifying noise.
_DAMPING = 0.1


def train_word_vectors(texts: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Train a word model (``token``, ``embedding``) that gives similar vectors to words found in similar texts.

    A word's direction is the mean hashed vector of the texts containing it, centred and whitened so
    that boilerplate does not dominate. Its norm is its squared inverse document frequency. Training
    only computes sums, so it takes two scans and no iteration, and common words are pre-aggregated
    in each task before the shuffle.
    """
    contexts = HashEncoder(dimension).embed(texts.filter("text IS NOT NULL"), "text")
    n_texts, mean, covariance = compute_moments(contexts, dimension)
    variances, eigenvectors = np.linalg.eigh(covariance)
    whitening = eigenvectors / np.sqrt(
        np.abs(variances) + _DAMPING * np.abs(variances).mean() + np.finfo(float).eps
    )

    @arrow_udf("array<float>")
    def compute_word_vectors(sums: pa.Array, doc_freqs: pa.Array) -> pa.Array:
        counts = doc_freqs.to_numpy()[:, None]
        element_indices, totals = sums.flatten().flatten()
        context_sums = np.zeros((len(sums), dimension))
        context_sums[sums.value_parent_indices(), element_indices] = totals
        idf = np.log((1 + n_texts) / (1 + counts))
        return to_vectors(
            (
                normalize_rows((context_sums / counts - mean) @ whitening) * idf**2
            ).astype(np.float32)
        )

    sums = contexts.select("text", "embedding").mapInArrow(
        _sum_context_vectors, "token string, element_no long, total double"
    )
    return (
        sums.groupBy("token", "element_no")
        .agg(expr("sum(total) AS total"))
        .groupBy("token")
        .agg(
            expr(
                "collect_list(IF(element_no >= 0, struct(element_no, total), NULL)) AS sums"
            ),
            expr("max(IF(element_no < 0, total, NULL)) AS n_holders"),
        )
        .select("token", compute_word_vectors("sums", "n_holders").alias("embedding"))
    )


def score_title_subtitle_pairs(articles: DataFrame, encoder: Encoder) -> DataFrame:
    """Score each title against its own subtitle and against that of the next article by ``row_key``.

    A good encoder scores the article's own subtitle higher. The last article is paired with the first.
    """
    complete_articles = articles.select("row_key", "title", "subtitle").dropna()
    n_articles = max(complete_articles.count(), 1)
    numbered_articles = with_positions(complete_articles, ["row_key"])
    next_articles = numbered_articles.selectExpr(
        f"pmod(position - 1, {n_articles}) AS position",
        "row_key AS other_row_key",
        "subtitle AS other_subtitle",
    )
    pairs = numbered_articles.join(next_articles, "position")
    for text_col in ("title", "subtitle", "other_subtitle"):
        pairs = encoder.embed(pairs, text_col).withColumnRenamed(
            "embedding", f"{text_col}_vector"
        )
    return pairs.select(
        "row_key",
        "other_row_key",
        pair_score("title_vector", "subtitle_vector").alias("own_score"),
        pair_score("title_vector", "other_subtitle_vector").alias("other_score"),
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and token, yield the non-zero sums of its texts' vectors. Element -1 is its document frequency."""
    for batch in batches:
        tokenized = TokenBatch.of(batch["text"].to_pylist())
        vectors = to_matrix(batch["embedding"])
        tokens = pa.array(tokenized.tokens, pa.string()).dictionary_encode()
        n_tokens = max(len(tokens.dictionary), 1)
        text_ids, token_ids = np.divmod(
            np.unique(tokenized.text_nos * n_tokens + tokens.indices.to_numpy()),
            n_tokens,
        )
        parts = []
        for element_index, column in enumerate(
            [np.ones(len(batch)), *vectors.T], start=-1
        ):
            totals = np.bincount(
                token_ids, np.ascontiguousarray(column)[text_ids]
            ).astype(np.float64)
            nonzero = np.flatnonzero(totals)
            parts.append(
                (nonzero, np.full(len(nonzero), element_index), totals[nonzero])
            )
        nonzero, element_indices, totals = map(np.concatenate, zip(*parts))
        yield pa.record_batch(
            {
                "token": tokens.dictionary.take(nonzero),
                "element_no": element_indices,
                "total": totals,
            }
        )
