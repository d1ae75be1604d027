"""Search evaluation: relevance metrics from reader labels, ranking comparisons and score distributions."""

import itertools
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode
from pyspark.sql.types import StructType

from findling.defaults import TOP_K
from findling.functions.matrices import (
    round_scores,
    rowwise_dot,
    row_lengths,
    to_matrix,
    normalize_rows,
)
from findling.functions.ranking import TopKAccumulator
from findling.operators.blocks import compare
from findling.operators.search import (
    scored_schema,
    top_k,
    with_query_columns,
    with_rank,
)
from findling.runtime import materialize

MAX_GRADE = 3
RELEVANT_GRADE = 2
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUERIES_PER_STEP = 64
_SCORES_IN_MEMORY = 1 << 23


def get_latest_grades(labels: DataFrame) -> DataFrame:
    """Return the latest valid ``grade`` for each (``query_id``, ``id``) pair."""
    valid_labels = labels.filter(f"grade BETWEEN 0 AND {MAX_GRADE}")
    return valid_labels.groupBy("query_id", "id").agg(
        expr("max_by(grade, label_id) AS grade")
    )


def relevance_metrics(
    records: DataFrame, queries: DataFrame, labels: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute precision, reciprocal rank and NDCG over each query's top ``k`` records.

    An unrated match counts as grade 0, and labels for ids not in ``records`` are ignored.
    """
    grades = materialize(
        get_latest_grades(labels).join(records.select("id"), "id", "left_semi")
    )
    matches = top_k(records, queries, k)
    dcg = "sum(grade / log2(rank + 1))"
    actual = (
        matches.join(grades, ["query_id", "id"])
        .groupBy("query_id")
        .agg(
            expr("count(*) AS n_rated"),
            expr(f"count_if(grade >= {RELEVANT_GRADE}) AS n_relevant"),
            expr(f"min(IF(grade >= {RELEVANT_GRADE}, rank, NULL)) AS first_relevant"),
            expr(f"{dcg} AS gain"),
        )
    )
    ideal = (
        with_rank(grades, "query_id", limit=k, score="grade")
        .groupBy("query_id")
        .agg(expr(f"{dcg} AS ideal"))
    )
    return (
        queries.select("query_id")
        .join(actual, "query_id", "left")
        .join(ideal, "query_id", "left")
        .selectExpr(
            "query_id",
            "coalesce(n_rated, 0) AS n_rated",
            f"coalesce(n_relevant, 0) / {k} AS precision_at_{k}",
            "coalesce(1 / first_relevant, 0D) AS reciprocal_rank",
            f"try_divide(coalesce(gain, 0D), ideal) AS ndcg_at_{k}",
        )
    )


def mean_relevance(
    records: DataFrame, queries: DataFrame, labels: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Average :func:`relevance_metrics` into one row, ignoring nulls. A metric with no values defaults to 0."""
    return relevance_metrics(records, queries, labels, k).selectExpr(
        "count(*) AS n_queries",
        f"coalesce(avg(precision_at_{k}), 0D) AS mean_precision",
        "coalesce(avg(reciprocal_rank), 0D) AS mean_reciprocal_rank",
        f"coalesce(avg(ndcg_at_{k}), 0D) AS mean_ndcg",
    )


def compute_centroid_drift(
    records: DataFrame, updates: DataFrame, group_col: str
) -> DataFrame:
    """Count each group of valid updates and compute the cosine similarity of its centroid to that of ``records``.

    Embeddings from a different model pass format validation, but their centroid points in a different direction.
    """

    def sum_elementwise(vectors: DataFrame, *keys: str) -> DataFrame:
        elements = vectors.select(
            *keys, posexplode("embedding").alias("element_no", "element")
        )
        return elements.groupBy(*keys, "element_no").agg(
            expr("sum(element) AS total"), expr("count(*) AS n_rows")
        )

    record_sums = sum_elementwise(records).selectExpr("element_no", "total AS stored")
    cosine = "try_divide(sum(total * stored), sqrt(sum(total * total) * sum(stored * stored)))"
    return (
        sum_elementwise(updates, group_col)
        .join(record_sums, "element_no", "left")
        .groupBy(group_col)
        .agg(expr("max(n_rows) AS n_rows"), expr(f"{cosine} AS centre_similarity"))
    )


def compute_ranking_drift(
    questions: DataFrame, old: DataFrame, new: DataFrame, key: str = "question_id"
) -> DataFrame:
    """Compare two small result sets per question, returning their id and text overlap and the top score of each."""

    def aggregate_matches(matches: DataFrame, prefix: str) -> DataFrame:
        return matches.groupBy(key).agg(
            expr(f"collect_set(id) AS {prefix}_ids"),
            expr(f"collect_set(metadata.title) AS {prefix}_texts"),
            expr(f"max(score) AS {prefix}_top_score"),
        )

    return (
        questions.select(key)
        .join(aggregate_matches(old, "old"), key, "left")
        .join(aggregate_matches(new, "new"), key, "left")
        .selectExpr(
            key,
            "coalesce(array_size(array_intersect(old_ids, new_ids)), 0L) AS n_same_ids",
            "coalesce(array_size(array_intersect(old_texts, new_texts)), 0L) AS n_same_texts",
            "old_top_score",
            "new_top_score",
        )
    )


def compare_with_cosine(
    records: DataFrame, queries: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each query's top ``k`` by dot product and by cosine similarity side by side, scanning records once."""
    records = records.select("id", "embedding")
    queries = queries.select("query_id", "embedding")

    def find_top_k_per_metric(
        query_block: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        query_matrix = to_matrix(query_block["embedding"])
        accumulators = {
            "dot": TopKAccumulator(query_matrix, k),
            "cosine": TopKAccumulator(normalize_rows(query_matrix), k),
        }
        for block in blocks:
            block = block.sort_by("id")
            vectors = to_matrix(block["embedding"])
            accumulators["dot"].add(block, vectors)
            accumulators["cosine"].add(block, normalize_rows(vectors))
        for metric, accumulator in accumulators.items():
            for matches in accumulator.results():
                query_vecs = query_matrix[matches["query_row"].to_numpy()]
                match_vecs = to_matrix(matches["embedding"])
                dots = rowwise_dot(query_vecs, match_vecs)
                norms = row_lengths(query_vecs) * row_lengths(match_vecs)
                yield (
                    with_query_columns(matches, query_block.select(["query_id"]))
                    .append_column("metric", pa.repeat(metric, len(matches)))
                    .append_column("dot_score", [round_scores(dots)])
                    .append_column(
                        "cosine_score",
                        [round_scores(dots / np.where(norms > 0, norms, 1.0))],
                    )
                )

    metric_fields = StructType.fromDDL(
        "metric string, dot_score double, cosine_score double"
    )
    schema = StructType(
        [
            *scored_schema(queries.select("query_id"), records.select("id")),
            *metric_fields,
        ]
    )
    candidates = compare(records, queries, find_top_k_per_metric, schema)
    return (
        with_rank(candidates.repartition("query_id"), "query_id", "metric", limit=k)
        .groupBy("query_id", "id")
        .agg(
            expr("max(dot_score) AS dot_score"),
            expr("max(cosine_score) AS cosine_score"),
            expr("min(IF(metric = 'dot', rank, NULL)) AS dot_rank"),
            expr("min(IF(metric = 'cosine', rank, NULL)) AS cosine_rank"),
        )
    )


def score_quantiles(
    records: DataFrame,
    queries: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0018,
) -> DataFrame:
    """Compute approximate quantiles of each query's scores over all records, with the exact count and maximum.

    Each block's scores are sorted into buckets, each represented by its median. A task then merges
    its block summaries in the same way, as many at a time as fit in memory. Each step contributes at most
    half of ``rank_error``, so an estimate's rank is never off by more than that fraction of the record count.
    """

    def summarize_scores(
        query_block: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        batches = query_block.combine_chunks().to_batches(_QUERIES_PER_STEP)

        def summarize_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            vectors = to_matrix(block["embedding"]).astype(np.float64)
            midpoints, weights = _compute_rank_buckets(len(block), rank_error / 2)
            return (
                np.vstack(
                    [
                        np.sort(to_matrix(batch["embedding"]) @ vectors.T)[:, midpoints]
                        for batch in batches
                    ]
                ),
                weights,
            )

        max_summaries = max(1, int(_SCORES_IN_MEMORY * rank_error / len(query_block)))
        for summaries in itertools.batched(map(summarize_block, blocks), max_summaries):
            score_matrix, weights = map(np.hstack, zip(*summaries))
            midpoints, sizes = _compute_rank_buckets(weights.sum(), rank_error / 2)
            for query_id, scores in zip(query_block["query_id"], score_matrix):
                order = np.argsort(scores)
                merged = round_scores(
                    scores[
                        order[
                            np.searchsorted(
                                weights[order].cumsum(), midpoints, side="right"
                            )
                        ]
                    ]
                )
                yield pa.table(
                    {
                        "query_id": pa.repeat(query_id, len(merged)),
                        "score": merged,
                        "weight": sizes,
                    }
                )

    schema = scored_schema(queries.select("query_id")).add("weight", "long")
    buckets = compare(
        records.select("id", "embedding"),
        queries.select("query_id", "embedding"),
        summarize_scores,
        schema,
    )
    score_window = Window.partitionBy("query_id").orderBy("score")
    return (
        buckets.groupBy("query_id", "score")
        .agg(expr("sum(weight) AS weight"))
        .withColumn(
            "place",
            F.sum("weight").over(
                score_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("n_records", F.sum("weight").over(Window.partitionBy("query_id")))
        .groupBy("query_id", "n_records")
        .agg(
            *(
                expr(f"min(IF(place >= {q}D * n_records, score, NULL)) AS {name}")
                for name, q in quantiles.items()
            ),
            expr("max(score) AS max_score"),
        )
    )


def _compute_rank_buckets(
    n_scores: int, half_width: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the midpoint and size of each bucket of sorted scores. The maximum has its own bucket to stay exact."""
    starts = np.append(
        np.arange(0, n_scores - 1, 2 * int(half_width * n_scores) + 1), n_scores - 1
    )
    sizes = np.diff(starts, append=n_scores)
    return starts + sizes // 2, sizes
