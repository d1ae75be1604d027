"""Approximate nearest neighbour search: records are clustered by cell, and a query scans only its nearest cells."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, try_divide

from findling.defaults import TOP_K
from findling.learning.cells import CellRouter
from findling.operators.joins import lookup_join
from findling.operators.search import top_k
from findling.runtime import materialize
from findling.sources.index import IndexSpec, VectorIndex

# Added to the default probe count so that an index too small to have well-separated cells is scanned in full.
EXTRA_PROBES = 16
_PROBE_GROWTH_FACTOR = 4


class CellIndex:
    """An inverted file (IVF) index (Sivic and Zisserman, 2003) stored as a regular vector index.

    Each record is assigned a ``cell``, and each file holds a sorted range of cells, so Parquet can skip
    the row groups that no query probes. Scores are exact; only candidate selection is approximate.
    """

    def __init__(self, index: VectorIndex):
        self.index = index
        model = index.spec().model
        self.router = CellRouter(
            *np.split(index.table.attached_matrix(model["cells"]), [model["n_centres"]])
        )
        self.default_probes = min(
            self.router.n_cells,
            math.ceil(1.5 * math.sqrt(self.router.n_cells)) + EXTRA_PROBES,
        )

    @classmethod
    def build(
        cls, index: VectorIndex, records: DataFrame, spec: IndexSpec
    ) -> "CellIndex":
        """Fit the cells on ``records``, which must all be valid, and store both the model and the records."""
        n_records = records.count()
        router = CellRouter.fit(records, n_records, spec.dimension)
        cells = index.table.attach_matrix(np.vstack([router.centres, router.offsets]))
        model = {**spec.model, "cells": cells, "n_centres": len(router.centres)}
        index.rebuild(
            router.file_by_cell(records, n_records),
            replace(spec, model=model),
            cluster_by="cell",
        )
        return cls(index)

    def upsert(self, updates: DataFrame, order_by: str) -> int:
        """Upsert valid updates into the existing cells. A replaced record is removed from its previous cell."""
        latest_updates = self.index.winners(updates, order_by)
        return self.index.put(self.router.file_by_cell(latest_updates, updates.count()))

    def search(
        self, queries: DataFrame, k: int = TOP_K, n_probes: int | None = None
    ) -> DataFrame:
        """Return the top ``k`` records from each query's ``n_probes`` nearest cells.

        More probes improve recall but scan more data. The default grows with the square root of the
        number of cells; use :meth:`recall_by_probes` to measure its recall.
        """
        return search_cells(
            self.index.read(), queries, self.router, k, n_probes or self.default_probes
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int = TOP_K, max_probes: int = 64
    ) -> DataFrame:
        """Compute recall@k and the fraction of the index scanned for 1 to ``max_probes`` probes.

        A single exact search identifies the cells of the true matches, which avoids one search per probe count.
        """
        records = self.index.read()
        routed = materialize(
            queries.select(
                "query_id", self.router.nearest_cells(max_probes).alias("cells")
            )
        )
        # Find the probe that retrieves each true match (0 if none does) and count the records each probe scans.
        true_matches = top_k(records, queries, k, carry=["cell"]).join(
            routed, "query_id"
        )
        hits = true_matches.selectExpr(
            "int(array_position(cells, cell)) AS probe_no",
            "1L AS n_found",
            "0L AS n_read",
        )
        probes = routed.selectExpr("query_id", "posexplode(cells) AS (place, cell)")
        probe_sizes = lookup_join(
            probes,
            records.groupBy("cell").count(),
            "cell",
            spread_by="query_id",
            how="left",
        )
        scanned = probe_sizes.selectExpr(
            "place + 1 AS probe_no", "0L AS n_found", "coalesce(count, 0) AS n_read"
        )

        totals = [F.sum(column).alias(column) for column in ("n_found", "n_read")]
        per_probe = materialize(
            hits.unionByName(scanned).groupBy("probe_no").agg(*totals)
        )
        n_true = per_probe.select(F.sum("n_found")).scalar()
        n_pairs = routed.count() * records.count()
        # Totals are cumulative: a probe contributes to every probe count that includes it.
        probe_counts = sequence("probe_no", lit(min(max_probes, self.router.n_cells)))
        return (
            per_probe.filter("probe_no > 0")
            .withColumn("n_probes", explode(probe_counts))
            .groupBy("n_probes")
            .agg(*totals)
            .select(
                "n_probes",
                try_divide("n_found", n_true).alias("recall"),
                try_divide("n_read", lit(float(n_pairs))).alias("share_read"),
                (col("n_probes") == self.default_probes).alias("is_default"),
            )
        )


def search_cells(
    records: DataFrame,
    queries: DataFrame,
    router: CellRouter,
    k: int,
    n_probes: int,
    *,
    key: str = "query_id",
    probes: str | None = None,
) -> DataFrame:
    """Search each query's nearest cells, retrying with more probes for queries with fewer than ``k`` matches.

    For stored queries too numerous to broadcast, ``probes`` can name a column of their precomputed ``n_probes`` cells.
    """
    routed = queries.withColumn(
        "cell", col(probes) if probes else router.nearest_cells(n_probes)
    )
    matches = top_k(
        records,
        routed,
        k,
        key=key,
        within="cell",
        tiled=bool(probes),
        pooling=router.pool_cells,
    )
    if n_probes >= router.n_cells:
        return matches
    matches = materialize(matches)
    retry_keys = queries.select(key).join(
        matches.filter(col("rank") == k), key, "left_anti"
    )
    if retry_keys.isEmpty():
        return matches
    retried = search_cells(
        records,
        queries.join(retry_keys, key, "left_semi"),
        router,
        k,
        _PROBE_GROWTH_FACTOR * n_probes,
        key=key,
    )
    return matches.join(retry_keys, key, "left_anti").unionByName(retried)
