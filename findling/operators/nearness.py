"""Blocking for exact k-NN: group nearby records and prune block pairs that cannot contain a top-k match."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    collect_list,
    collect_set,
    expr,
    floor,
    lit,
    pmod,
    stack,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from findling.defaults import SCORE_DECIMALS
from findling.functions.matrices import row_lengths, to_matrix, to_vectors
from findling.functions.ranking import TopKAccumulator
from findling.functions.vectors import map_vectors
from findling.learning.kmeans import find_nearest_centroids, train
from findling.operators.blocks import compare_in_tiles, compute_tile_size
from findling.operators.joins import lookup_join
from findling.runtime import materialize

_MAX_REGIONS = 4096
_MIN_CLUSTERING_GAIN = 0.1
_BLOCK_BOUNDS_SCHEMA = "block long, centre array<double>, radius double, floor double"


def assign_blocks(records: DataFrame, k: int) -> DataFrame:
    """Add each record's ``block`` within its ``_scope``, and ``facing``, the blocks to search for its top ``k``.

    A scope that fits in one tile is a single block. Larger scopes are split by k-means region to keep blocks
    compact. A block pair is pruned only if the centroids and radii prove that neither block has a record that
    scores as high as the other's within-block matches. Block assignment therefore never affects the results.
    """
    scope_sizes = records.groupBy("_scope").agg(
        expr("count(*) AS n_queries"), expr("count(*) AS n_records")
    )
    # Each additional block replicates its entire scope, so allow a tile to hold one core's full share of the pairs.
    n_tiles = records.sparkSession.sparkContext.defaultParallelism
    large_df = scope_sizes.withColumn(
        "side", floor(compute_tile_size(scope_sizes, n_tiles))
    ).filter("n_records > side")
    max_size, tile_size = large_df.selectExpr("max(n_records)", "max(side)").first()
    single_block_columns = {"block": expr("0L"), "facing": expr("array(0L)")}
    if not max_size:
        return records.withColumns(single_block_columns)

    joined_df = lookup_join(
        records, large_df.select("_scope", "side"), "_scope", spread_by="id", how="left"
    )
    region_df = _with_regions(
        joined_df.filter("side IS NOT NULL"),
        min(_MAX_REGIONS, math.ceil(max_size / tile_size)),
    )
    blocked_df = _with_blocks(region_df).select(*records.columns, "block")
    assigned_df = lookup_join(
        blocked_df, _find_candidate_blocks(blocked_df, k), "block"
    )
    return assigned_df.unionByName(
        joined_df.filter("side IS NULL").drop("side").withColumns(single_block_columns)
    )


def _with_regions(records: DataFrame, n_regions: int) -> DataFrame:
    dimension = records.select(array_size("embedding")).first()[0]
    centroids = train(records, dimension, n_regions, _MIN_CLUSTERING_GAIN).means
    nearest_centroid = map_vectors(
        lambda vectors: pa.array(find_nearest_centroids(vectors, centroids)[:, 0]),
        "long",
    )
    return materialize(
        records.withColumn(
            "region", struct("_scope", nearest_centroid.alias("centre_no"))
        )
    )


def _with_blocks(region_df: DataFrame) -> DataFrame:
    """Split each region evenly into blocks, first merging a scope's regions that are smaller than half a block."""
    region_sizes = region_df.groupBy("region", "side").count()
    region_pools = (
        region_sizes.groupBy(
            "region._scope",
            "side",
            expr("IF(2 * count >= side, region.centre_no, -1) AS pool_no"),
        )
        .agg(collect_list("region").alias("regions"), F.sum("count").alias("count"))
        .selectExpr(
            "explode(regions) AS region", "pool_no", "ceil(count / side) AS n_blocks"
        )
    )
    block_id = xxhash64("_scope", "pool_no", pmod(xxhash64("id"), "n_blocks"))
    return lookup_join(region_df, region_pools, "region", spread_by="id").withColumn(
        "block", block_id
    )


def _find_candidate_blocks(blocked_df: DataFrame, k: int) -> DataFrame:
    """For each block, return the blocks in the same scope that cannot be pruned, including the block itself."""

    def compute_block_bounds(block: pa.Table) -> pa.Table:
        vectors = to_matrix(block["embedding"])
        accumulator = TopKAccumulator(vectors, k)
        accumulator.add(pa.table({"id": np.arange(len(block))}), vectors)
        centroid = vectors.mean(axis=0, dtype=np.float64, keepdims=True)
        key_columns = {"block": block["block"][:1], "_scope": block["_scope"][:1]}
        bounds = {
            "radius": [row_lengths(vectors - centroid).max()],
            "floor": [accumulator.floors.min()],
        }
        return pa.table({**key_columns, "centre": to_vectors(centroid), **bounds})

    schema = StructType(
        [*StructType.fromDDL(_BLOCK_BOUNDS_SCHEMA), blocked_df.schema["_scope"]]
    )
    block_bounds = materialize(
        blocked_df.groupBy("block").applyInArrow(compute_block_bounds, schema)
    )
    query_bounds = block_bounds.withColumn("_scopes", array("_scope")).drop("_scope")
    pairs = compare_in_tiles(
        block_bounds,
        query_bounds,
        _prune_block_pairs,
        StructType.fromDDL("one long, other long"),
    )
    symmetric_pairs = pairs.select(
        stack(lit(2), "one", "other", "other", "one").alias("block", "other")
    )
    return symmetric_pairs.groupBy("block").agg(collect_set("other").alias("facing"))


def _prune_block_pairs(
    asking: pa.Table, offers: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    """Yield the (query, candidate) block pairs whose score upper bound reaches the query block's ``floor``."""
    for candidates in offers:
        centroids = to_matrix(candidates["centre"])
        radii = candidates["radius"].to_numpy()
        centroid_norms = row_lengths(centroids)
        for query_block in asking.to_pylist():
            query_norm = np.linalg.norm(query_block["centre"])
            max_norm_product = (query_norm + query_block["radius"]) * (
                centroid_norms + radii
            )
            upper_bound = (
                centroids @ query_block["centre"]
                + max_norm_product
                - query_norm * centroid_norms
            )
            tolerance = 10.0**-SCORE_DECIMALS * (1 + max_norm_product)
            candidate_ids = candidates["block"].filter(
                upper_bound + tolerance >= query_block["floor"]
            )
            yield pa.table(
                {
                    "one": pa.repeat(query_block["block"], len(candidate_ids)),
                    "other": candidate_ids,
                }
            )
