"""Encoders backed by a weights table with one row per token."""

import functools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, arrow_udf, col, desc, explode, expr

from findling.defaults import BATCH_SIZE, DIMENSION
from findling.encoders.base import Encoder, validate_batch_size, iter_text_batches
from findling.encoders.hashing import TokenBatch, sum_hashed_tokens
from findling.errors import MissingModelError
from findling.functions.matrices import (
    DecodeFunction,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from findling.functions.text import text_digest, tokens
from findling.functions.vectors import is_valid_vector
from findling.operators.joins import lookup_join, row_bytes_sql, salted_join
from findling.runtime import max_broadcast_bytes, materialize
from findling.sources import storage
from findling.sources.versioned import VersionedTable

_UNKNOWN = -1
_BYTES_PER_DICT_ENTRY = 100
_ENCODED_SCHEMA = "embedding array<float>, n_tokens bigint, n_known bigint"

# Takes a token batch, each token's row index (or _UNKNOWN) and the vocabulary values; returns one sum per text.
TokenAggregator = Callable[[TokenBatch, np.ndarray, np.ndarray], np.ndarray]


class _Entries(NamedTuple):
    """In-memory lookup table of vocabulary entries, used within a task."""

    row_of: dict[str, int]
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Entries":
        values = rows["value"]
        return cls(
            {token: index for index, token in enumerate(rows["token"].to_pylist())},
            (
                values.to_numpy()
                if pa.types.is_floating(values.type)
                else to_matrix(values)
            ),
        )

    def plus(self, other: "_Entries") -> "_Entries":
        if not (self.row_of and other.row_of):
            return self if self.row_of else other
        offset_indices = {
            token: index + len(self.values) for token, index in other.row_of.items()
        }
        return _Entries(
            self.row_of | offset_indices, np.concatenate([self.values, other.values])
        )


class VocabularyEncoder(Encoder):
    """Sums the per-token contributions for each text and L2-normalizes the result.

    If the vocabulary fits within the broadcast limit, it is broadcast and texts are encoded without
    a shuffle. Otherwise, only the most frequent entries are broadcast, which avoids skew from hot
    tokens, and the rare entries are joined to the texts that contain them. The name includes a
    vocabulary fingerprint, since different weights define a different encoder.
    """

    def __init__(
        self,
        family: str,
        dimension: int,
        vocabulary: DataFrame,
        add_up: TokenAggregator,
    ):
        entry_bytes = f"{row_bytes_sql(vocabulary.schema)} + {_BYTES_PER_DICT_ENTRY}"
        stats = vocabulary.selectExpr(
            "count(*) AS n_entries",
            f"coalesce(sum({entry_bytes}), 0) AS n_bytes",
            f"coalesce(max({entry_bytes}), 1) AS largest",
            "coalesce(bit_xor(xxhash64(token, value)), 0) AS fingerprint",
        ).first()
        broadcast_limit = max_broadcast_bytes(vocabulary.sparkSession)
        self.name = f"{family}-{dimension}-{stats.fingerprint % 2**64:016x}"
        self.dimension = dimension
        self.n_entries = stats.n_entries
        self._n_shared = (
            stats.n_entries
            if stats.n_bytes <= broadcast_limit
            else broadcast_limit // stats.largest
        )
        self._vocabulary = vocabulary
        self._add_up = add_up

    def embed(
        self, rows: DataFrame, text: Column | str, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        encoded = self._with_encoded(rows, text, batch_size)
        return encoded.withColumn("embedding", expr("_encoded.embedding")).drop(
            "_encoded"
        )

    def embed_with_coverage(
        self, rows: DataFrame, text: Column | str, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        """Like :meth:`embed`, but also add total (``n_tokens``) and in-vocabulary (``n_known``) token counts."""
        return (
            self._with_encoded(rows, text, batch_size)
            .drop("embedding")
            .select("*", "_encoded.*")
            .drop("_encoded")
        )

    def embed_for_search(
        self, rows: DataFrame, text: str
    ) -> tuple[DataFrame, DecodeFunction]:
        """Defer encoding to the scoring task if the full vocabulary can be broadcast."""
        if self._n_shared < self.n_entries:
            return super().embed_for_search(rows, text)
        broadcast = self._all_entries
        aggregate = self._add_up

        def encode_texts(texts: pa.ChunkedArray) -> np.ndarray:
            return to_matrix(
                _encode(
                    texts.combine_chunks(), broadcast.value, aggregate, BATCH_SIZE
                ).field("embedding")
            )

        return rows.withColumn("embedding", col(text)), encode_texts

    @functools.cached_property
    def _all_entries(self) -> Broadcast:
        return _broadcast_vocabulary(self._vocabulary)

    def _with_encoded(
        self, rows: DataFrame, text: Column | str, batch_size: int
    ) -> DataFrame:
        validate_batch_size(batch_size)
        encode = functools.partial(_encode, add_up=self._add_up, batch_size=batch_size)
        if self._n_shared == self.n_entries:
            broadcast, rare_entry_columns = self._all_entries, []
        else:
            broadcast, rows = self._split_by_use(rows, text)
            rare_entry_columns = ["_entries"]

        @arrow_udf(_ENCODED_SCHEMA)
        def encode_texts(texts: pa.Array, *joined_entries: pa.Array) -> pa.Array:
            rare_entries = (
                _Entries.of(pa.Table.from_struct_array(entries.flatten()))
                for entries in joined_entries
            )
            return encode(
                texts, functools.reduce(_Entries.plus, rare_entries, broadcast.value)
            )

        return rows.withColumn(
            "_encoded", encode_texts(text, *rare_entry_columns)
        ).drop("_entries")

    def _split_by_use(
        self, rows: DataFrame, text: Column | str
    ) -> tuple[Broadcast, DataFrame]:
        """Broadcast the entries most frequent in these texts and join each row's remaining ones as ``_entries``."""
        keyed = materialize(rows.withColumn("_digest", text_digest(text)))
        text_tokens = keyed.select(
            "_digest", explode(array_distinct(tokens(text))).alias("token")
        )
        token_counts = (
            text_tokens.groupBy("token").count().orderBy(desc("count"), "token")
        )
        frequent_tokens = materialize(
            token_counts.limit(self._n_shared).select("token")
        )
        rare_entries = (
            lookup_join(
                text_tokens,
                frequent_tokens,
                "token",
                spread_by="_digest",
                how="left_anti",
            )
            .distinct()
            .join(self._vocabulary, "token")
            .groupBy("_digest")
            .agg(expr("collect_list(struct(token, value)) AS _entries"))
        )
        hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        joined = salted_join(
            keyed, rare_entries, "_digest", spread_by=hashable_columns, how="left"
        ).drop("_digest")
        return (
            _broadcast_vocabulary(
                lookup_join(self._vocabulary, frequent_tokens, "token")
            ),
            joined,
        )


class WordModelEncoder(VocabularyEncoder):
    """Sums the vectors of a text's in-vocabulary tokens. Tokens with an invalid vector count as out of vocabulary."""

    def __init__(self, weights: DataFrame, dimension: int = DIMENSION):
        vocabulary = weights.filter(is_valid_vector("embedding", dimension)).selectExpr(
            "token", "embedding AS value"
        )
        super().__init__(
            "word-model",
            dimension,
            vocabulary,
            functools.partial(_sum_token_vectors, dimension),
        )

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, dimension: int = DIMENSION
    ) -> "WordModelEncoder":
        """Load a Parquet table of ``token`` and ``embedding``, raising if it is missing or has no valid vectors."""
        if not storage.exists(spark, path):
            raise MissingModelError(f"no word model at {path}")
        encoder = cls(
            spark.read.schema("token string, embedding array<float>").parquet(path),
            dimension,
        )
        if not encoder.n_entries:
            raise MissingModelError(
                f"the word model at {path} has no valid vector of dimension {dimension}"
            )
        return encoder

    @classmethod
    def store(
        cls, table: VersionedTable, weights: DataFrame, dimension: int = DIMENSION
    ) -> "WordModelEncoder":
        """Publish learned weights with their encoder's name and dimension, and return that encoder."""
        part = table.write_part(weights)
        encoder = cls(table.read_part(part, weights.schema), dimension)
        table.publish(
            [part], weights.schema, {"encoder": encoder.name, "dimension": dimension}
        )
        return encoder

    @classmethod
    def from_table(cls, table: VersionedTable) -> "WordModelEncoder":
        """Load the latest encoder published by :meth:`store`."""
        snapshot = table.snapshot()
        return cls(table.read(snapshot.version), snapshot.properties["dimension"])


class WeightedHashEncoder(VocabularyEncoder):
    """Feature hashing that scales each token by its ``weight``, or by ``unseen_weight`` if out of vocabulary."""

    def __init__(
        self, weights: DataFrame, unseen_weight: float, dimension: int = DIMENSION
    ):
        aggregate = functools.partial(_sum_weighted_hashes, dimension, unseen_weight)
        super().__init__(
            "weighted-hash",
            dimension,
            weights.selectExpr("token", "weight AS value"),
            aggregate,
        )


def _broadcast_vocabulary(entries: DataFrame) -> Broadcast:
    return entries.sparkSession.sparkContext.broadcast(_Entries.of(entries.toArrow()))


def _encode(
    texts: pa.Array, entries: _Entries, add_up: TokenAggregator, batch_size: int
) -> pa.StructArray:
    vectors, n_tokens, n_known = [], [], []
    for batch in map(TokenBatch.of, iter_text_batches(texts, batch_size)):
        row_indices = np.array(
            [entries.row_of.get(token, _UNKNOWN) for token in batch.tokens], np.int64
        )
        vectors.append(normalize_rows(add_up(batch, row_indices, entries.values)))
        n_tokens.append(np.bincount(batch.text_nos, minlength=batch.n_texts))
        n_known.append(
            np.bincount(
                batch.text_nos[row_indices != _UNKNOWN], minlength=batch.n_texts
            )
        )
    embeddings = to_vectors(np.concatenate(vectors, dtype=np.float32), texts.is_null())
    return pa.StructArray.from_arrays(
        [embeddings, np.concatenate(n_tokens), np.concatenate(n_known)],
        ["embedding", "n_tokens", "n_known"],
    )


def _sum_token_vectors(
    dimension: int, batch: TokenBatch, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    is_known = rows != _UNKNOWN
    # Counting duplicate tokens first bounds memory for long texts and makes the sum independent of word order.
    pairs, counts = np.unique(
        batch.text_nos[is_known] * len(values) + rows[is_known], return_counts=True
    )
    text_indices, rows = np.divmod(pairs, max(len(values), 1))
    offsets = np.searchsorted(text_indices, np.arange(batch.n_texts + 1))
    sums = np.zeros((batch.n_texts, dimension))
    for text_index in np.flatnonzero(np.diff(offsets)):
        text_slice = slice(offsets[text_index], offsets[text_index + 1])
        sums[text_index] = counts[text_slice] @ values[rows[text_slice]].astype(
            np.float64
        )
    return sums


def _sum_weighted_hashes(
    dimension: int,
    unseen_weight: float,
    batch: TokenBatch,
    rows: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    is_known = rows != _UNKNOWN
    weights = np.full(len(rows), unseen_weight)
    weights[is_known] = values[rows[is_known]]
    return sum_hashed_tokens(batch, dimension, weights)
