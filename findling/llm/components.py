"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, greatest, least

from findling.operators.joins import materialize_and_check_broadcast, salted_join
from findling.runtime import materialize


@dataclass(frozen=True)
class Forest:
    """Mapping of each non-root ``node`` to a smaller ``parent``, materialized and sized once for reuse in joins."""

    parents: DataFrame
    fits_broadcast: bool

    def with_parent(
        self, df: DataFrame, node_col: str, spread_by: str | Sequence[str]
    ) -> DataFrame:
        """Add the ``parent`` of the node in ``node_col``, or null if it has none."""
        lookup = self.parents.toDF(node_col, "parent")
        if self.fits_broadcast:
            return df.join(broadcast(lookup), node_col, "left")
        return salted_join(df, lookup, node_col, spread_by=spread_by, how="left")

    def lift(
        self, df: DataFrame, column: str, spread_by: str | Sequence[str]
    ) -> DataFrame:
        """Replace each node in ``column`` with its parent, if it has one."""
        return (
            self.with_parent(df, column, spread_by)
            .withColumn(column, coalesce("parent", column))
            .drop("parent")
        )


def find_connected_components(pairs: DataFrame) -> Forest:
    """Return a forest mapping nodes to the smallest node in their component, given ``first``/``second`` pairs.

    Edges point from the larger node to the smaller. Each iteration reattaches a node's other edges to its smallest
    neighbour and applies pointer jumping, which halves long paths. Iteration stops when every component is a star.
    """
    endpoints = (
        greatest("first", "second").alias("node"),
        least("first", "second").alias("target"),
    )
    edges = materialize(pairs.filter("first != second").select(*endpoints))
    while True:
        forest, converged = _find_min_neighbours(edges)
        if converged:
            return forest
        edges = materialize(_step(edges, forest))


def _find_min_neighbours(edges: DataFrame) -> tuple[Forest, bool]:
    """Return each node's minimum target, and whether every source node has one target and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, target, target, NULL) AS (node, target)"
    )
    observation = Observation()
    is_unconverged = expr(
        "min(target) < max(target) OR count(target) < count(*) AS unsettled"
    )
    nodes = (
        endpoints.groupBy("node")
        .agg(F.min("target").alias("parent"), is_unconverged)
        .filter("parent IS NOT NULL")
    )
    forest = Forest(
        *materialize_and_check_broadcast(
            nodes.observe(observation, expr("count_if(unsettled) AS n_unsettled")).drop(
                "unsettled"
            )
        )
    )
    return forest, observation.get["n_unsettled"] == 0


def _step(edges: DataFrame, forest: Forest) -> DataFrame:
    """Rewire the edges once. The edge count never grows, so deduplication only pays off when they must be shuffled."""
    rewired_edges = forest.with_parent(edges, "node", edges.columns).selectExpr(
        "IF(target = parent, node, target) AS node", "parent AS target"
    )
    shortcut_edges = forest.lift(rewired_edges, "target", edges.columns)
    return shortcut_edges if forest.fits_broadcast else shortcut_edges.distinct()
