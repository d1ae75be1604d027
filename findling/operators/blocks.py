"""Blockwise comparison of queries and records, where pairs are matrix entries and never materialized as rows.

A *kernel* takes a block of queries and the record blocks to compare them with, and returns a
small partial result, such as each query's top matches. Spark then combines these
partial results. There are two execution strategies:

* A small query set is broadcast, and records are scored in their input partitions, without a shuffle.
* Otherwise both sides are hashed into blocks of bounded size, and each pair of blocks, a *tile*,
  forms one shuffle group. Scopes are tiled separately, and a large scope is split into many tiles.

A *scope*, such as a publication, optionally restricts which pairs are compared. A record has one, ``_scope``; a
query has the array ``_scopes``, where null means all. When queries have many scopes, scopes that are queried
together can be tiled as one *pool*, so that a query is sent once per pool rather than once per scope.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from findling.functions.ranking import ALL_ROWS, QueryRecordSelection
from findling.operators.joins import lookup_join
from findling.runtime import (
    max_broadcast_bytes,
    coalesce_scan,
    materialize,
    parallelism,
)

Kernel = Callable[[pa.Table, Iterable[pa.Table]], Iterable[pa.Table]]
# Maps (integer scope ids, their record counts, max records per pool) to an array of pool ids indexed by scope id.
Pooling = Callable[[np.ndarray, np.ndarray, int], np.ndarray]

# Maximum number of vectors per side that a task holds in memory at once.
BLOCK_VECTORS_SETTING = "spark.findling.blockVectors"
DEFAULT_BLOCK_VECTORS = 1 << 15

RECORDS_PER_BLOCK = 8192
_MIN_TILE_SIDE = 1024
_TILES_PER_CORE = 4
_QUERY_BLOCKS_PER_POOL_TILE = 8
_SHUFFLED_VECTORS_PER_TASK = 1 << 15
_MAX_PUSHED_SCOPES = 1 << 15
_MAX_PUSHED_RANGES = 256


def compare(
    records: DataFrame,
    queries: DataFrame,
    kernel: Kernel,
    schema: StructType,
    pooling: Pooling | None = None,
) -> DataFrame:
    """Run ``kernel`` so that every query is compared with each record in its scopes exactly once.

    The first column of each side must be a unique key.
    """
    spark = records.sparkSession
    max_queries = max_block_rows(records)
    collected_queries = queries.limit(max_queries + 1).toArrow()
    if len(
        collected_queries
    ) > max_queries or collected_queries.nbytes > max_broadcast_bytes(spark):
        return compare_in_tiles(records, materialize(queries), kernel, schema, pooling)
    if not len(collected_queries):
        return spark.createDataFrame([], schema).limit(0)

    if "_scopes" in queries.columns and not collected_queries["_scopes"].null_count:
        query_scopes = (
            pc.list_flatten(collected_queries["_scopes"]).unique().drop_null()
        )
        if len(query_scopes) <= _MAX_PUSHED_SCOPES:
            records = records.where(col("_scope").isin(query_scopes.to_pylist()))
        if len(query_scopes) and pa.types.is_integer(query_scopes.type):
            records = records.where(_build_range_predicate(query_scopes.to_numpy()))
    broadcast = spark.sparkContext.broadcast(collected_queries.combine_chunks())
    result_schema = to_arrow_schema(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            kernel(
                broadcast.value, (pa.Table.from_batches([batch]) for batch in batches)
            ),
            result_schema,
        )

    return coalesce_scan(records).mapInArrow(score_partition, schema)


def compare_in_tiles(
    records: DataFrame,
    queries: DataFrame,
    kernel: Kernel,
    schema: StructType,
    pooling: Pooling | None = None,
) -> DataFrame:
    """Run the tiled form of :func:`compare` for any number of queries. Both sides are read twice, first to count."""
    if "_scopes" not in queries.columns:
        global_scope = lit(0)
        return _run_tiles(
            records.withColumn("_scope", global_scope),
            queries.withColumn("_scope", global_scope),
            kernel,
            schema,
        )
    if pooling:
        results = _run_pooled_tiles(
            records.dropna(subset="_scope"), queries, kernel, schema, pooling
        )
    else:
        scoped = queries.withColumn("_scope", explode(array_distinct("_scopes"))).drop(
            "_scopes"
        )
        results = _run_tiles(
            records.dropna(subset="_scope"),
            scoped.dropna(subset="_scope"),
            kernel,
            schema,
        )
    unscoped = queries.where("_scopes IS NULL").drop("_scopes")
    return (
        results
        if unscoped.isEmpty()
        else results.union(compare_in_tiles(records, unscoped, kernel, schema))
    )


def compare_block_pairs(
    records: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Compare each ``block`` of a ``_scope`` with the blocks listed in ``facing``, which must be symmetric.

    One tile covers a pair of blocks in both directions, which halves the shuffle. A block's self-comparison
    runs in the first of its other tiles, if it has any, which saves one more copy.
    """
    other_blocks = sort_array(array_remove("facing", col("block")))
    partners = when(size(other_blocks) > 0, other_blocks).otherwise(col("facing"))
    tiled = (
        records.withColumn("faces_itself", array_contains("facing", col("block")))
        .select("*", posexplode(partners).alias("tile_no", "partner"))
        .withColumn("faces_itself", expr("faces_itself AND tile_no = 0"))
        .withColumns(
            {
                "lower_block": least("block", "partner"),
                "upper_block": greatest("block", "partner"),
            }
        )
        .drop("facing", "tile_no", "partner")
    )
    result_schema = to_arrow_schema(schema)

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_block = defaultdict(list)
        for batch in batches:
            for block in batch["block"].unique():
                by_block[block].append(batch.filter(pc.equal(batch["block"], block)))
        for query_table, record_table in itertools.product(
            map(pa.Table.from_batches, by_block.values()), repeat=2
        ):
            if (
                query_table is not record_table
                or query_table["faces_itself"][0].as_py()
            ):
                for query_block in _split_into_blocks(query_table):
                    yield from _to_record_batches(
                        kernel(query_block, _split_into_blocks(record_table)),
                        result_schema,
                    )

    tile_keys = ["_scope", "lower_block", "upper_block"]
    n_vectors = records.select(F.sum(size(partners))).first()[0]
    return (
        _repartition_by_tile(tiled, tile_keys, n_vectors or 0)
        .groupBy(*tile_keys)
        .applyInArrow(score_tile, schema)
    )


def max_block_rows(df: DataFrame) -> int:
    """Return the maximum number of vectors per side that a task may hold in memory."""
    return int(
        df.sparkSession.conf.get(BLOCK_VECTORS_SETTING, str(DEFAULT_BLOCK_VECTORS))
    )


def compute_tile_size(scope_counts: DataFrame, n_tiles: int | None = None) -> Column:
    """Compute the maximum rows per side of a tile from each scope's ``n_queries`` and ``n_records``.

    Each additional block replicates the other side again, so tiles are as large as memory allows
    unless that would produce fewer than ``n_tiles``, which defaults to a few per core.
    """
    n_tiles = n_tiles or _TILES_PER_CORE * parallelism(scope_counts.sparkSession)
    target_size = f"sqrt(sum(double(n_queries) * n_records) / {n_tiles})"
    return scope_counts.selectExpr(
        f"least({max_block_rows(scope_counts)}, greatest({_MIN_TILE_SIDE}, {target_size}))"
    ).scalar()


class ScopeRouter:
    """Matches a kernel's queries to the records of a block by scope."""

    def __init__(self, queries: pa.Table):
        scopes = (
            queries["_scopes"].combine_chunks()
            if "_scopes" in queries.column_names
            else None
        )
        self._unscoped = (
            ALL_ROWS if scopes is None else np.flatnonzero(scopes.is_null())
        )
        self._askers = (
            {}
            if scopes is None
            else _group_rows_by_value(scopes.flatten(), scopes.value_parent_indices())
        )

    def meetings(self, records: pa.Table) -> Iterator[QueryRecordSelection]:
        """Yield the (query rows, record rows) selections of the block's score matrix that need computing."""
        yield self._unscoped, ALL_ROWS
        if self._askers:
            for scope, row_indices in _group_rows_by_value(
                records["_scope"], np.arange(len(records))
            ).items():
                if scope in self._askers:
                    yield np.unique(self._askers[scope]), row_indices


def _run_tiles(
    records: DataFrame, queries: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    tagged = _tag_side(queries, "query").unionByName(
        _tag_side(records, "record"), allowMissingColumns=True
    )
    counts = _count_rows_per_scope(tagged)
    tile_size = compute_tile_size(counts)
    return _score_tiles(
        tagged,
        _with_block_counts(counts, tile_size, tile_size),
        kernel,
        schema,
        max_block_rows(records),
    )


def _run_pooled_tiles(
    records: DataFrame,
    queries: DataFrame,
    kernel: Kernel,
    schema: StructType,
    pooling: Pooling,
) -> DataFrame:
    """Tile by pool of scopes. Both sides keep their original scopes so the kernel can select the pairs to compare."""
    scopes, counts = (
        column.to_numpy()
        for column in records.groupBy("_scope").count().toArrow().columns
    )
    max_rows = max_block_rows(records)
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    pools = pa.array(
        pooling(
            scopes, counts, min(max_rows, max(_MIN_TILE_SIDE, counts.sum() // n_cores))
        ),
        pa.int32(),
    )

    @arrow_udf("array<int>")
    def get_pools(scope_lists: pa.Array) -> pa.Array:
        offsets = np.append(
            0, scope_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        return pa.ListArray.from_arrays(offsets, pools.take(scope_lists.flatten()))

    query_side = _tag_side(
        queries, "query", explode(array_distinct(get_pools("_scopes")))
    )
    tagged = query_side.unionByName(
        _tag_side(records, "record", get_pools(array("_scope"))[0]),
        allowMissingColumns=True,
    )
    block_counts = _with_block_counts(
        _count_rows_per_scope(tagged),
        lit(_QUERY_BLOCKS_PER_POOL_TILE * max_rows),
        lit(max_rows),
    )
    sort_key = expr("coalesce(record._scope, get(query._scopes, 0))")
    return _score_tiles(
        tagged, block_counts, kernel, schema, min(max_rows, RECORDS_PER_BLOCK), sort_key
    )


def _score_tiles(
    tagged: DataFrame,
    block_counts: DataFrame,
    kernel: Kernel,
    schema: StructType,
    block_size: int,
    *sort_cols: Column,
) -> DataFrame:
    """Score each tile by buffering its records, which sort first, and streaming its queries one block at a time."""
    multi_tile = block_counts.where("query_blocks * record_blocks > 1").select(
        "_scope", "query_blocks", "record_blocks"
    )
    tiled = (
        lookup_join(tagged, multi_tile, "_scope", spread_by="hash", how="left")
        .fillna(1, ["query_blocks", "record_blocks"])
        .selectExpr(
            "*",
            "explode(sequence(0, IF(is_query, record_blocks, query_blocks) - 1)) AS facing",
        )
        .selectExpr(
            "_scope",
            "IF(is_query, pmod(hash, query_blocks), facing) AS query_block",
            "IF(is_query, facing, pmod(hash, record_blocks)) AS record_block",
            "is_query",
            "query",
            "record",
        )
    )
    result_schema = to_arrow_schema(schema)

    def run_kernel(*buffers: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        queries, records = (
            pa.Table.from_struct_array(pa.chunked_array(buffer)) for buffer in buffers
        )
        return _to_record_batches(
            kernel(queries, _split_into_blocks(records)) if len(queries) else (),
            result_schema,
        )

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_buffer, record_buffer = [], []
        for batch in batches:
            if sum(map(len, query_buffer)) >= block_size:
                yield from run_kernel(query_buffer, record_buffer)
                query_buffer = []
            query_buffer.append(batch["query"].drop_null())
            record_buffer.append(batch["record"].drop_null())
        yield from run_kernel(query_buffer, record_buffer)

    tile_keys = ["_scope", "query_block", "record_block"]
    n_vectors = (
        block_counts.selectExpr(
            "sum(n_queries * record_blocks + n_records * query_blocks)"
        ).first()[0]
        or 0
    )
    sorted_rows = _repartition_by_tile(
        tiled, tile_keys, n_vectors
    ).sortWithinPartitions(*tile_keys, "is_query", *sort_cols)
    return sorted_rows.groupBy(*tile_keys).applyInArrow(score_tile, schema)


def _repartition_by_tile(
    df: DataFrame, tile_keys: list[str], n_vectors: int
) -> DataFrame:
    """Repartition by tile into enough partitions that each task can sort its vectors without spilling to disk."""
    n_partitions = math.ceil(n_vectors / _SHUFFLED_VECTORS_PER_TASK)
    if n_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(n_partitions, *tile_keys)
    return df.repartition(*tile_keys)


def _tag_side(df: DataFrame, side: str, pool: Column | None = None) -> DataFrame:
    """Tag rows as queries or records, keyed by scope. A ``pool`` replaces that key, moving the scope to the payload."""
    payload_cols = [
        column for column in df.columns if column != "_scope" or pool is not None
    ]
    return df.select(
        "_scope" if pool is None else pool.alias("_scope"),
        lit(side == "query").alias("is_query"),
        xxhash64(payload_cols[0]).alias("hash"),
        struct(*payload_cols).alias(side),
    )


def _count_rows_per_scope(tagged: DataFrame) -> DataFrame:
    counts = expr("count_if(is_query) AS n_queries"), expr(
        "count_if(NOT is_query) AS n_records"
    )
    return materialize(tagged.groupBy("_scope").agg(*counts))


def _with_block_counts(
    scope_counts: DataFrame, max_queries: Column, max_records: Column
) -> DataFrame:
    """Add the number of query blocks and record blocks that each scope needs."""
    return scope_counts.withColumns(
        {"max_queries": max_queries, "max_records": max_records}
    ).selectExpr(
        *scope_counts.columns,
        "greatest(ceil(n_queries / max_queries), 1) AS query_blocks",
        "greatest(ceil(n_records / max_records), 1) AS record_blocks",
    )


def _build_range_predicate(scopes: np.ndarray) -> str:
    """Build a predicate that covers ``scopes`` with a bounded number of ranges, excluding the widest gaps.

    For a long IN list, Parquet predicate pushdown checks only the minimum and maximum against its statistics.
    """
    scopes = np.sort(scopes)
    gaps = np.diff(scopes)
    widest_gaps = np.argsort(-gaps)[
        : min(_MAX_PUSHED_RANGES - 1, np.count_nonzero(gaps > 1))
    ]
    return " OR ".join(
        f"_scope BETWEEN {run[0]} AND {run[-1]}"
        for run in np.split(scopes, np.sort(widest_gaps) + 1)
    )


def _split_into_blocks(records: pa.Table) -> list[pa.Table]:
    return [
        records.slice(start, RECORDS_PER_BLOCK)
        for start in range(0, len(records), RECORDS_PER_BLOCK)
    ]


def _group_rows_by_value(
    values: pa.Array | pa.ChunkedArray, indices: pa.Array | np.ndarray
) -> dict[object, np.ndarray]:
    grouped = (
        pa.table({"value": values, "row": indices})
        .drop_null()
        .group_by("value", use_threads=False)
    )
    aggregated = grouped.aggregate([("row", "list")])
    return dict(zip(aggregated["value"].to_pylist(), aggregated["row_list"].to_numpy()))


def _to_record_batches(
    results: Iterable[pa.Table], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for result in results:
        yield from result.select(schema.names).cast(schema).to_batches(
            max_chunksize=1 << 16
        )
