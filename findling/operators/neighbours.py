"""k-nearest-neighbour self-joins: query each record against the other records."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from findling.defaults import DIMENSION, TOP_K
from findling.functions.matrices import to_matrix
from findling.functions.ranking import TopKAccumulator
from findling.functions.vectors import fingerprint
from findling.learning.cells import CellRouter
from findling.operators.approximate import EXTRA_PROBES, search_cells
from findling.operators.blocks import compare_block_pairs
from findling.operators.joins import lookup_join, salted_join
from findling.operators.nearness import assign_blocks
from findling.operators.search import scored_schema, with_rank
from findling.runtime import materialize


def knn_within_groups(
    records: DataFrame, group_column: str, k: int = TOP_K
) -> DataFrame:
    """Return each record's exact top ``k`` neighbours among the other records with the same non-null ``group_column``.

    Large groups are scored in tiles across the cluster, and each tile emits only its top matches.
    Tiles that provably contain no match are pruned; if the data is not well clustered, none may be.
    """

    def score_tile(queries: pa.Table, blocks: Iterable[pa.Table]) -> Iterator[pa.Table]:
        accumulator = TopKAccumulator(to_matrix(queries["embedding"]), k + 1)
        for block in blocks:
            block = block.sort_by("id")
            accumulator.add(block.select(["id"]), to_matrix(block["embedding"]))
        return (
            hits.append_column("stand_in", queries["id"].take(hits["query_row"]))
            for hits in accumulator.results()
        )

    scoped_df = records.select(
        "id", "embedding", col(group_column).alias("_scope")
    ).dropna(subset="_scope")
    annotated_df = materialize(_with_representatives(scoped_df, ["_scope"], k))
    blocked_df = assign_blocks(
        annotated_df.filter("id = stand_in").drop("stand_in"), k + 1
    )
    candidates = compare_block_pairs(
        blocked_df, score_tile, scored_schema(annotated_df.select("stand_in", "id"))
    )
    return _propagate_matches(
        annotated_df, with_rank(candidates, "stand_in", limit=k + 1), k
    )


def approximate_knn(
    records: DataFrame,
    k: int = TOP_K,
    n_probes: int | None = None,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each record's top ``k`` neighbours in its ``n_probes`` nearest cells, with exact scores.

    The default ``n_probes`` grows only with the number of cells per centroid. Nearby cells are searched in one
    task, so a vector is shuffled once per pool of cells, regardless of how many of those cells it probes.
    """
    router = CellRouter.fit(records, records.count(), dimension)
    annotated_df = _with_representatives(records.select("id", "embedding"), [], k)
    n_probes = n_probes or len(router.offsets) + EXTRA_PROBES
    routing_columns = {
        "cell": router.nearest_cells(1)[0],
        "probes": router.nearest_cells(n_probes),
    }
    routed_df = materialize(annotated_df.withColumns(routing_columns))
    representatives = routed_df.filter("id = stand_in")
    matches = search_cells(
        representatives,
        representatives,
        router,
        k + 1,
        n_probes,
        key="stand_in",
        probes="probes",
    )
    return _propagate_matches(routed_df, matches, k)


def _with_representatives(
    records: DataFrame, group_columns: Sequence[str], k: int
) -> DataFrame:
    """Add ``stand_in``, the representative id: the record's own or, for an excess duplicate vector, the first copy's.

    Duplicates tie on score and ties go to the lower id, so only the first ``k + 1`` can appear in any result,
    and all share the same matches. A million duplicates therefore cost no more to score than ``k + 1``.
    """
    hashed = records.withColumn("_vector", fingerprint(*group_columns, "embedding"))
    duplicate_groups = (
        hashed.select(
            "_vector",
            "id",
            row_number()
            .over(Window.partitionBy("_vector").orderBy("id"))
            .alias("copy_no"),
        )
        .filter(f"copy_no <= {k + 2}")
        .groupBy("_vector")
        .agg(
            expr("min(id) AS _first"),
            expr(f"min(IF(copy_no = {k + 2}, id, NULL)) AS _first_surplus"),
        )
        .filter("_first_surplus IS NOT NULL")
    )
    joined_df = lookup_join(
        hashed, duplicate_groups, "_vector", spread_by="id", how="left"
    )
    return joined_df.selectExpr(
        *records.columns, "IF(id >= _first_surplus, _first, id) AS stand_in"
    )


def _propagate_matches(records: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Assign each record the top ``k`` matches of its representative, excluding self-matches."""
    knn_df = matches.groupBy("stand_in").agg(
        expr("sort_array(collect_list(struct(rank, id, score))) AS matches")
    )
    return (
        salted_join(
            records.selectExpr("id AS from_id", "stand_in"),
            knn_df,
            "stand_in",
            spread_by="from_id",
        )
        .selectExpr(
            "from_id",
            f"posexplode(slice(filter(matches, match -> match.id != from_id), 1, {k}))",
        )
        .selectExpr("from_id", "pos + 1L AS rank", "col.id", "col.score")
    )
