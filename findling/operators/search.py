"""Exact dot-product search over a table of records for a table of query vectors.

Records have ``id`` and ``embedding``; queries have a unique key and ``embedding``. Both must hold
valid vectors of the same dimension. Scores are computed in double precision and rounded to six
decimals; matches are ranked by the rounded score descending, with ties broken by id.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    format_string,
    isnotnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from findling.defaults import DIMENSION, PREVIEW_WIDTH, SCORE_DECIMALS, TOP_K
from findling.functions.matrices import DecodeFunction, in_slices, to_matrix
from findling.functions.ranking import TopKAccumulator, generate_candidate_pairs
from findling.functions.text import preview
from findling.functions.vectors import is_valid_vector
from findling.operators.blocks import (
    Pooling,
    ScopeRouter,
    compare,
    compare_in_tiles,
    max_block_rows,
)
from findling.operators.joins import lookup_join
from findling.operators.positions import with_positions
from findling.runtime import materialize

# Largest k ranked in a single task, which receives up to this many candidates per query from every scoring task.
MAX_SHALLOW_MATCHES = 1000


def filter_valid_queries(queries: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the queries that have a valid vector."""
    return queries.filter(is_valid_vector("embedding", dimension))


def top_k(
    records: DataFrame,
    queries: DataFrame,
    k: Column | int = TOP_K,
    *,
    key: str = "query_id",
    carry: Sequence[str] = (),
    within: str | None = None,
    distinct_by: str | None = None,
    decode: DecodeFunction = to_matrix,
    tiled: bool = False,
    max_k: int | None = None,
    pooling: Pooling | None = None,
) -> DataFrame:
    """Return each query's top ``k`` records as ``key``, one-based ``rank``, ``id``, ``score`` and ``carry`` columns.

    Each task keeps only its local top ``k`` per query, so the shuffle for the final ranking
    does not grow with partition size. For very large ``k``, ranking is distributed across tasks.

    Args:
        k: An integer or a column expression over the queries. Zero or less returns no rows.
        carry: Record columns to return with each match.
        within: A filter column present on both sides. A query matches only records whose value equals
            its own or is in its array of values; a null query value matches all records.
        distinct_by: A string column to deduplicate on. Only the best record per non-null value is returned.
        decode: Converts the records' ``embedding`` to a matrix, if it is stored in another format.
        tiled: Skip the broadcast attempt. Use when the number of queries is known to grow with the data.
        max_k: The maximum value of an expression ``k``, if known; this saves a pass over the queries.
        pooling: Groups the values of ``within``, if they are small numbers. A query is then shuffled once per group.
    """
    query_df = queries.select(
        key, lit(k).cast("long").alias("_k"), "embedding", *_scopes(queries, within)
    )
    helper_cols = [col(within).alias("_scope")] if within else []
    output_cols = ["id", *carry]
    if distinct_by:
        # A record with a null value forms its own group; the prefixes prevent its id from colliding with a value.
        helper_cols.append(
            coalesce(concat(lit("="), distinct_by), concat(lit("#"), "id")).alias(
                "_group"
            )
        )
        output_cols.append("_group")
    record_df = records.select(
        *dict.fromkeys(["id", "embedding", *carry]), *helper_cols
    )

    def find_local_top_k(
        query_block: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        router = ScopeRouter(query_block)
        vectors = to_matrix(query_block["embedding"])
        limits = query_block["_k"].to_numpy()
        accumulator = TopKAccumulator(
            vectors, limits, "_group" if distinct_by else None
        )
        for block in itertools.chain.from_iterable(map(in_slices, blocks)):
            block = block.sort_by("id")
            accumulator.add(
                block.select(output_cols),
                decode(block["embedding"]),
                router.meetings(block),
            )
        return (
            with_query_columns(matches, query_block.select([key, "_k"]))
            for matches in accumulator.results()
        )

    schema = scored_schema(query_df.select(key, "_k"), record_df.select(output_cols))
    compare_fn = compare_in_tiles if tiled else compare
    candidates = compare_fn(
        record_df, query_df.filter("_k > 0"), find_local_top_k, schema, pooling
    )
    if distinct_by:
        candidates = with_rank(candidates, key, "_group", limit=1).drop("rank")
    max_rank = (
        k
        if isinstance(k, int)
        else max_k or query_df.select(F.max("_k")).first()[0] or 0
    )
    if max_rank > min(MAX_SHALLOW_MATCHES, max_block_rows(records)):
        ranked_df = with_range_partitioned_rank(materialize(candidates), key).filter(
            "rank <= _k"
        )
    else:
        ranked_df = with_rank(candidates, key, limit=max_rank).filter("rank <= _k")
    return ranked_df.select(key, "rank", "id", "score", *carry)


def find_matches_above_threshold(
    records: DataFrame,
    queries: DataFrame,
    min_score: float,
    *,
    key: str = "query_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return all query-record pairs that score at least ``min_score``, unranked and with no limit."""
    output_cols = ["id", *carry]

    def find_pairs(
        query_block: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        vectors = to_matrix(query_block["embedding"])
        thresholds = np.full(len(vectors), float(min_score))
        for block in blocks:
            limits = np.full(len(vectors), len(block))
            for pairs in generate_candidate_pairs(
                vectors, to_matrix(block["embedding"]), limits, thresholds
            ):
                matches = (
                    block.select(output_cols)
                    .take(pairs.record_rows)
                    .append_column("score", [pairs.scores])
                )
                yield matches.append_column(
                    key, query_block[key].take(pairs.query_rows)
                )

    record_df = records.select(*dict.fromkeys(["id", "embedding", *carry]))
    schema = scored_schema(queries.select(key), records.select(output_cols))
    return compare(
        record_df, queries.select(key, "embedding"), find_pairs, schema
    ).select(key, "id", "score", *carry)


def with_rank(
    matches: DataFrame, *keys: str, limit: Column | int, score: str = "score"
) -> DataFrame:
    """Add ``rank`` per key, by descending score then id, and keep ranks up to ``limit`` (an integer or a column)."""
    ranked_df = matches.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(desc(score), "id"))
    )
    # With a literal limit, Spark also applies it before the shuffle.
    return ranked_df.filter(col("rank") <= limit).withColumn(
        "rank", col("rank").cast("long")
    )


def with_range_partitioned_rank(matches: DataFrame, key: str) -> DataFrame:
    """Add ``rank`` like :func:`with_rank`, for materialized matches that may be skewed towards one key.

    All matches are numbered globally using range partitioning, then ranked by offset from the key's first position.
    """
    sortable_df = matches.withColumn("_negated", 0.0 - col("score"))
    numbered_df = with_positions(sortable_df, [key, "_negated", "id"], "_position")
    first_positions = numbered_df.groupBy(key).agg(expr("min(_position) AS _first"))
    joined_df = lookup_join(numbered_df, first_positions, key, spread_by="id")
    return joined_df.select(*matches.columns, expr("_position - _first + 1 AS rank"))


def requested_top_k() -> Column:
    """Return the number of matches a search requests: its ``top_k``, or the default if that is null."""
    return coalesce("top_k", lit(TOP_K))


def title_if_requested() -> Column:
    """Return the match's title, or null if the search set ``include_metadata`` to false."""
    return expr("IF(include_metadata IS FALSE, NULL, metadata.title) AS title")


def format_matches(matches: DataFrame, width: int = PREVIEW_WIDTH) -> DataFrame:
    """Add a ``preview`` of each match's title and a printable ``line``."""
    line_format = f"ID: %s, Score: %.{SCORE_DECIMALS}f, Title: %s"
    preview_df = matches.withColumn(
        "preview", preview(expr("coalesce(metadata.title, '')"), width)
    )
    return preview_df.withColumn(
        "line", format_string(line_format, "id", "score", "preview")
    )


def scored_schema(*dfs: DataFrame) -> StructType:
    """Build the output schema for a kernel that returns the columns of ``dfs`` plus a ``score``."""
    fields = [field for df in dfs for field in df.schema]
    return StructType([*fields, StructField("score", DoubleType())]).toNullable()


def with_query_columns(matches: pa.Table, queries: pa.Table) -> pa.Table:
    """Append the columns of ``queries`` to each match, looked up by ``query_row``. For use inside a kernel."""
    for name, column in zip(
        queries.column_names, queries.take(matches["query_row"]).columns
    ):
        matches = matches.append_column(name, column)
    return matches


def _scopes(queries: DataFrame, within: str | None) -> list[Column]:
    if within is None:
        return []
    if queries.schema[within].dataType.typeName() == "array":
        return [col(within).alias("_scopes")]
    return [when(isnotnull(within), array(within)).alias("_scopes")]
