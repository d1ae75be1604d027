"""A unigram model used as a baseline for language model scores."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log10

from findling.llm.arrays import ArrowColumn
from findling.llm.corpus import unnest_columns
from findling.llm.key_counts import KeyLookup, count_keys
from findling.llm.words import LOWER_CASE, TokenizedTexts
from findling.runtime import materialize

_END_KEY = 0


class UnigramModel:
    """A unigram model with additive smoothing. Tokens are ASCII-lowercased words plus one end token per text.

    Given N training tokens and vocabulary size V, a token with count c has probability
    (c + 0.5) / (N + 0.5 * (V + 1)). Words are identified by a 64-bit hash.
    """

    def __init__(self, training_docs: DataFrame):
        self.counts = materialize(count_keys(training_docs, _token_keys))
        self.n_tokens, self.n_kinds = self.counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

    def score(self, docs: DataFrame, block_bytes: int | None = None) -> DataFrame:
        """Replace each row's text with ``n_tokens``, ``n_known`` and the log10 probability ``base_score``."""
        smoothed_total = self.n_tokens + 0.5 * (self.n_kinds + 1)
        weights = self.counts.select(
            "key", log10((col("count") + 0.5) / smoothed_total).alias("weight")
        )
        sums = KeyLookup(docs, _token_keys, self.n_kinds, block_bytes).add_up(
            weights, math.log10(0.5 / smoothed_total)
        )
        return unnest_columns(
            sums,
            n_tokens=col("n_keys"),
            n_known=col("n_found"),
            base_score=col("total"),
        )


def _token_keys(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, LOWER_CASE)
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_KEY),
        words.counts + 1,
    )
