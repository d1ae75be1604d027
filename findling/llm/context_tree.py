"""Byte-level language model using context-tree weighting (CTW; Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, most significant bit first. Each of the 255 possible decisions
has a context tree over the preceding bytes. A node holds the Krichevsky-Trofimov (KT) estimate of the bits seen in
its context and averages it with the product of its children, so the root is a mixture over all prunings of the tree.

An n-gram packs a byte and its context into one integer, with the oldest byte lowest and the predicted byte highest.
A node's key stores its decision in the bits above its context, so dropping the lowest byte gives its parent's key.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from findling.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from findling.llm.corpus import unnest_columns
from findling.llm.key_counts import KeyLookup, count_keys
from findling.llm.words import as_bytes, sliding_uint64_view
from findling.runtime import materialize, parallelism

DEPTH = 4

# Sentinel byte that never occurs in UTF-8. It pads each text's initial context and marks the end of the text.
_TEXT_BOUNDARY = b"\xff"
# Subtrees at this depth are distributed across tasks. The levels above have at most 255 * 257 nodes and are broadcast.
_SPLIT_DEPTH = 2
_NGRAMS_PER_GROUP = 100_000
_EXACT_LOG_GAMMAS = np.array(
    [math.inf, *(math.lgamma(doubled / 2) for doubled in range(1, 512))]
)


class ContextTreeModel:
    """CTW model trained on all bytes of the training texts, with contexts of ``depth`` bytes (2 to 6).

    The model is stored as the n-gram ``counts`` table, which grows with the corpus and stays on the cluster.
    With ``fold_case``, A-Z are lower-cased for both training and scoring. Duplicate rows are counted each time
    they occur, and a model trained on no documents scores eight bits per byte.
    """

    def __init__(
        self, training_docs: DataFrame, depth: int = DEPTH, fold_case: bool = False
    ):
        if not _SPLIT_DEPTH <= depth <= 6:
            raise ValueError(f"depth must be from {_SPLIT_DEPTH} to 6, not {depth}")
        self.depth = depth
        self._grams_of = partial(_extract_ngrams, depth, fold_case)
        self.counts = materialize(count_keys(training_docs, self._grams_of))
        self._n_groups = max(
            parallelism(training_docs.sparkSession),
            math.ceil(self.counts.count() / _NGRAMS_PER_GROUP),
        )

        def aggregate_subtrees(ngrams: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _compute_subtree_weights(ngrams, depth, bit)[0].to_table()
                for bit in range(8)
            )

        partial_sums = self._by_subtree(self.counts).applyInArrow(
            aggregate_subtrees, _Level.COLUMNS
        )
        sums = partial_sums.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
        )
        self._crown = training_docs.sparkSession.sparkContext.broadcast(
            _Level.all_of_depth_one(sums.toArrow())
        )

    def score(self, docs: DataFrame, block_bytes: int | None = None) -> DataFrame:
        """Add ``score`` (the log10 probability of the text) and ``bits_per_byte`` to each row, and drop ``text``.

        Every bit is predicted as if it directly followed the training data, so texts are scored independently.
        The end-of-text marker counts as a byte, so null and empty texts also get a finite score.
        """
        depth, top_level = self.depth, self._crown

        def compute_log_probs(ngrams: pa.Table) -> pa.Table:
            log_probs = np.zeros(len(ngrams))
            roots = top_level.value.parents()[0]
            for bit in range(8):
                level, node_indices, outcomes, probs = _compute_subtree_weights(
                    ngrams, depth, bit
                )
                node_indices = level.keys[node_indices]
                probs = top_level.value.predict(node_indices, outcomes, probs)
                log_probs += np.log10(roots.predict(node_indices >> 8, outcomes, probs))
            return pa.table({"key": ngrams["key"], "weight": log_probs}).filter(
                ngrams["count"].to_numpy() == 0
            )

        lookup = KeyLookup(docs, self._grams_of, 0, block_bytes)
        # Add the n-grams being scored with a count of zero so that they do not affect any estimate.
        ngrams = self.counts.union(
            lookup.keys().withColumn("count", lit(0).cast("long"))
        )
        weights = self._by_subtree(ngrams).applyInArrow(
            compute_log_probs, "key long, weight double"
        )
        sums = lookup.add_up(weights, default=math.nan)
        return unnest_columns(
            sums,
            score=col("total"),
            bits_per_byte=-col("total") / math.log10(2) / col("n_keys"),
        )

    def _by_subtree(self, ngrams: DataFrame) -> GroupedData:
        context_suffix = (
            shiftright("key", 8 * (self.depth - _SPLIT_DEPTH)) % 256**_SPLIT_DEPTH
        )
        return ngrams.withColumn(
            "group", pmod(xxhash64(context_suffix), self._n_groups)
        ).groupBy("group")


@dataclass(frozen=True)
class _Level:
    """Nodes at one depth, sorted by key, with their bit counts and their own and their children's log probabilities."""

    COLUMNS = "key long, zeros double, ones double, log_children double"

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_own: np.ndarray
    log_children: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> "_Level":
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        # A leaf uses only its KT estimate, which is equivalent to mixing that estimate with itself.
        return cls(
            keys, zeros, ones, log_kt, log_kt if log_children is None else log_children
        )

    @classmethod
    def all_of_depth_one(cls, nodes: pa.Table) -> "_Level":
        """Build the dense depth-one level, where each node's key is its array index."""
        sums = (
            np.bincount(nodes["key"].to_numpy(), column.to_numpy(), 256 * 256)
            for column in nodes.columns[1:]
        )
        return cls.of(np.arange(256 * 256), *sums)

    def to_table(self) -> pa.Table:
        return pa.table(
            {
                "key": self.keys,
                "zeros": self.zeros,
                "ones": self.ones,
                "log_children": self.log_children,
            }
        )

    def parents(self) -> tuple["_Level", np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        offsets = run_offsets(self.keys >> 8)
        log_weighted = np.logaddexp(self.log_own, self.log_children) - math.log(2)
        sums = (
            np.add.reduceat(values, offsets[:-1])
            for values in (self.zeros, self.ones, log_weighted)
        )
        return _Level.of(self.keys[offsets[:-1]] >> 8, *sums), lengths_to_segment_ids(
            np.diff(offsets)
        )

    def estimate(self, node_indices: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return the Krichevsky-Trofimov probability of each outcome at its node."""
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        return (np.where(outcomes, ones, zeros) + 0.5) / (zeros + ones + 1)

    def predict(
        self, node_indices: np.ndarray, outcomes: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Mix the nodes' estimates with their children's predictions, weighted by training data likelihood."""
        weight = (0.5 + 0.5 * np.tanh((self.log_own - self.log_children) / 2))[
            node_indices
        ]
        return (
            weight * self.estimate(node_indices, outcomes) + (1 - weight) * child_probs
        )


def _compute_subtree_weights(
    ngrams: pa.Table, depth: int, bit: int
) -> tuple[_Level, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the weights of complete subtrees bottom-up for one bit position.

    Returns their partial aggregates for the depth-one nodes and, for each n-gram, its index into those nodes,
    its bit value, and the probability that its subtree assigns to that value.
    """
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    target_bytes, contexts = np.divmod(keys, 256**depth)
    outcomes = target_bytes >> (7 - bit) & 1 == 1
    decisions = (256 + target_bytes) >> (8 - bit)
    leaf_keys, indices = np.unique(
        decisions << 8 * depth | contexts, return_inverse=True
    )
    level = _Level.of(
        leaf_keys,
        np.bincount(indices, counts * ~outcomes),
        np.bincount(indices, counts * outcomes),
        None,
    )
    probs = level.estimate(indices, outcomes)
    for parent_depth in range(depth - 1, 0, -1):
        level, parent_indices = level.parents()
        indices = parent_indices[indices]
        if parent_depth >= _SPLIT_DEPTH:
            probs = level.predict(indices, outcomes, probs)
    return level, indices, outcomes, probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5 by table lookup, or by Stirling's series for large values."""
    results = _EXACT_LOG_GAMMAS.take((2 * values).astype(np.int64), mode="clip")
    large_indices = np.flatnonzero(2 * values >= len(_EXACT_LOG_GAMMAS))
    x = values[large_indices]
    results[large_indices] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return results


def _extract_ngrams(
    depth: int, fold_case: bool, texts: ArrowColumn
) -> tuple[np.ndarray, np.ndarray]:
    encoded_texts = as_bytes(texts)
    joined = (_TEXT_BOUNDARY * depth).join([b"", *encoded_texts, _TEXT_BOUNDARY * 8])
    counts = np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts)) + 1
    offsets = lengths_to_offsets(counts + depth - 1)
    data = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
    ngrams = sliding_uint64_view(data)[: offsets[-1]] & 256 ** (depth + 1) - 1
    padding_indices = concat_ranges(
        offsets[:-1] + counts, np.full(len(encoded_texts), depth - 1)
    )
    return np.delete(ngrams, padding_indices).view(np.int64), counts
