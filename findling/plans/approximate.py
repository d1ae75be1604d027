"""Approximate search jobs that trade a little accuracy for much less compute or storage.

They search ``vector_records`` with ``vector_queries``, skipping invalid vectors.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from findling.defaults import TOP_K
from findling.learning.codes import ProductQuantizer
from findling.learning.projection import Projection
from findling.operators.approximate import CellIndex
from findling.operators.compression import CompressedIndex
from findling.operators.evaluation import score_quantiles
from findling.operators.neighbours import approximate_knn
from findling.operators.reranking import rerank_shortlist
from findling.operators.search import top_k
from findling.plans.common import (
    UPSERT_COLUMNS,
    job,
    read_records_for_reuse,
    read_valid_queries,
    read_valid_records,
    read_valid_upserts,
)
from findling.sources.index import IndexSpec
from findling.sources.workspace import Workspace

CELL_INDEX_NAME = "cells"
MIN_SHORTLIST = 200


@job
def approximate_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    n_probes: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Build a cell (IVF) index and search only the cells nearest to each query vector.

    The cells are trained on all of ``vector_records``, independently of the queries. Returns one row per query
    and match. Scores are exact, but better matches outside the ``n_probes`` probed cells are missed.
    """
    index = Workspace(spark, work_dir).index(CELL_INDEX_NAME)
    cell_index = CellIndex.build(
        index, read_records_for_reuse(spark, data_dir), IndexSpec()
    )
    return cell_index.search(read_valid_queries(spark, data_dir), k, n_probes)


@job
def approximate_search_after_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    n_probes: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Build a cell index, apply the pending upserts without retraining the cells, and search it.

    Like :func:`approximate_top_k`, but with ``vector_upserts`` applied. Overwritten vectors are
    never matched.
    """
    index = Workspace(spark, work_dir).index(CELL_INDEX_NAME)
    cell_index = CellIndex.build(
        index, read_records_for_reuse(spark, data_dir), IndexSpec()
    )
    cell_index.upsert(
        read_valid_upserts(spark, data_dir).select(*UPSERT_COLUMNS), "seq"
    )
    return cell_index.search(read_valid_queries(spark, data_dir), k, n_probes)


@job
def approximate_recall_by_probes(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    max_probes: int = 64,
    work_dir: str | None = None,
) -> DataFrame:
    """Report recall and scan cost by number of probed cells, for tuning ``n_probes``.

    Returns one row per probe count, with recall against the exact matches for ``vector_queries`` and
    the fraction of the index scanned. ``is_default`` marks the default probe count.
    """
    index = Workspace(spark, work_dir).index(CELL_INDEX_NAME)
    cell_index = CellIndex.build(
        index, read_records_for_reuse(spark, data_dir), IndexSpec()
    )
    return cell_index.recall_by_probes(
        read_valid_queries(spark, data_dir), k, max_probes
    )


@job
def approximate_related_records(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    n_probes: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Store every record's approximate nearest neighbours, avoiding an all-pairs comparison.

    Writes and returns the table ``related_records``: one row per source record (``from_id``) and match in
    its ``n_probes`` nearest cells. Scores are exact, but better matches in other cells are missed.
    """
    related = approximate_knn(read_records_for_reuse(spark, data_dir), k, n_probes)
    return Workspace(spark, work_dir).store("related_records", related)


@job
def compressed_index_search(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, work_dir: str | None = None
) -> DataFrame:
    """Compress each vector from 1,536 to 400 bytes and search the compressed index.

    Writes the table ``compressed_index``. Returns one row per query and match; the error in
    ``estimated_score`` is at most about 1% of the product of the two vector norms.
    """
    compressed = CompressedIndex(Workspace(spark, work_dir).table("compressed_index"))
    compressed.rebuild(read_valid_records(spark, data_dir), IndexSpec())
    return compressed.search(read_valid_queries(spark, data_dir), k)


@job
def reduced_index_search(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    n_dimensions: int = 64,
    shortlist: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Retrieve candidates from a reduced-dimension index and rerank them with the full vectors.

    Suits large query sets, where scoring costs more than a second scan. Returns one row per query and match,
    with exact scores. A larger ``shortlist`` improves recall; the default grows with the index size.
    """
    index = Workspace(spark, work_dir).index("reduced")
    records = read_records_for_reuse(spark, data_dir)
    queries = read_valid_queries(spark, data_dir)
    Projection.fit(records, n_dimensions).save(index, records)
    candidates = top_k(
        index.read(),
        Projection.load(index).reduce_queries(queries),
        _depth(records, k, shortlist),
    )
    return rerank_shortlist(candidates, records, queries, k)


@job
def coded_index_search(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    n_bytes: int = 48,
    shortlist: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Retrieve candidates from a product-quantized index and rerank them with the full vectors.

    Shows the search quality of the codes from ``learn_vector_codes``. Returns one row per query and match,
    with exact scores. A larger ``shortlist`` improves recall; the default grows with the index size.
    """
    table = Workspace(spark, work_dir).table("coded_index")
    records = read_records_for_reuse(spark, data_dir)
    queries = read_valid_queries(spark, data_dir)
    ProductQuantizer.fit(records, n_bytes).save(table, records)
    codes = table.read().withColumnRenamed("code", "embedding")
    candidates = top_k(
        codes,
        queries,
        _depth(records, k, shortlist),
        decode=ProductQuantizer.load(table).decode,
    )
    return rerank_shortlist(candidates, records, queries, k)


@job
def approximate_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's median, 90th and 99th percentile score, to separate strong matches from noise.

    Returns one row per query, computed over all valid records. Each estimate has a relative rank error of
    at most 0.2%; ``n_records`` and ``max_score`` are exact.
    """
    return score_quantiles(
        read_valid_records(spark, data_dir), read_valid_queries(spark, data_dir)
    )


def _depth(records: DataFrame, k: int, shortlist: int | None) -> int:
    """Return the shortlist size. The default grows with the index, as more false positives can outrank true matches."""
    return max(k, shortlist or MIN_SHORTLIST + math.ceil(math.cbrt(records.count())))
