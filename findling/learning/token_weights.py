"""Inverse document frequency (IDF) weighting, which gives rare tokens more weight than common ones."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, ln

from findling.defaults import DIMENSION
from findling.encoders.vocabulary import WeightedHashEncoder
from findling.functions.text import tokens
from findling.operators.loading import embed_records
from findling.sources.index import IndexSpec, VectorIndex
from findling.sources.versioned import VersionedTable


def token_weights(texts: DataFrame, n_texts: int) -> DataFrame:
    """Return each ``token`` in ``text`` with its IDF ``weight``: 1 + ln((1 + n_texts) / (1 + document frequency))."""
    doc_freqs = (
        texts.select(explode(array_distinct(tokens("text"))).alias("token"))
        .groupBy("token")
        .count()
    )
    return doc_freqs.select(
        "token", (1 + ln((1 + n_texts) / (1 + col("count")))).alias("weight")
    )


def build_weighted_index(
    index: VectorIndex, records: DataFrame, texts: DataFrame, dimension: int = DIMENSION
) -> int:
    """Fit IDF weights on ``texts``, store them with the index, and use them to rebuild it from prepared ``records``."""
    n_texts = texts.count()
    weight_table = _open_weight_table(index)
    weight_table.overwrite(
        token_weights(texts, n_texts), {"unseen_weight": 1 + math.log(1 + n_texts)}
    )
    version = weight_table.version()
    encoder = _build_encoder(weight_table, version, dimension)
    return index.rebuild(
        embed_records(records, encoder),
        IndexSpec.of(encoder, token_weights_version=version),
    )


def load_encoder(index: VectorIndex) -> WeightedHashEncoder:
    """Load the query encoder for an index built by :func:`build_weighted_index`."""
    spec = index.spec()
    return _build_encoder(
        _open_weight_table(index), spec.model["token_weights_version"], spec.dimension
    )


def _open_weight_table(index: VectorIndex) -> VersionedTable:
    return VersionedTable(index.spark, f"{index.path}/token_weights")


def _build_encoder(
    table: VersionedTable, version: int, dimension: int
) -> WeightedHashEncoder:
    return WeightedHashEncoder(
        table.read(version),
        table.snapshot(version).properties["unseen_weight"],
        dimension,
    )
