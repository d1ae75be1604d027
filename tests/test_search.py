"""Tests for exact top-k ranking within and across tasks, and the supporting joins."""

import hashlib
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from findling.encoders.hashing import HashEncoder
from findling.functions.matrices import to_matrix, to_vectors
from findling.functions.ranking import TopKAccumulator
from findling.operators.blocks import BLOCK_VECTORS_SETTING, compare_block_pairs
from findling.operators.evaluation import score_quantiles
from findling.operators.joins import semi_join, lookup_join, salted_join
from findling.operators.nearness import assign_blocks
from findling.operators.neighbours import knn_within_groups
from findling.operators.prepare import prepare
from findling.operators.reranking import diversify
from findling.operators.search import format_matches, top_k
from findling.operators.text_search import answer_requests
from findling.plans.text_search import answer_search_requests
from tests import support
from tests.odd_tables import write_tables
from tests.support import get_physical_plan, rank_records, rows, get_shuffle_columns

# In rank order for query (1, 0, 0): a larger norm outranks a unit vector, and ties sort '10' before '2'.
VECTORS = {
    "3": [2.0, 0.0, 0.0],
    "0": [1.0, 0.0, 0.0],
    "10": [0.5, 0.0, 0.5],
    "2": [0.5, 0.5, 0.0],
    "1": [0.0, 1.0, 0.0],
    "5": [0.0, 0.0, 0.0],
    "4": [-1.0, 0.0, 0.0],
}

VECTOR_GENERATORS = {
    "dense": lambda rng, shape: rng.normal(size=shape),
    "tied": lambda rng, shape: rng.integers(-1, 2, shape)
    * (rng.random((shape[0], 1)) < 0.5),
    "sparse": lambda rng, shape: rng.normal(size=shape) * (rng.random(shape) < 0.04),
    "closer than float32 can tell": lambda rng, shape: 3
    + 3e-7 * rng.normal(size=shape),
    "below the reported precision": lambda rng, shape: 4e-4 * rng.normal(size=shape),
    "overflowing float32": lambda rng, shape: 2.0**100 * rng.integers(-9, 10, shape),
}


@pytest.fixture
def records(spark):
    data = [(key, vector, (f"t{key}",)) for key, vector in VECTORS.items()]
    return spark.createDataFrame(
        data, "id string, embedding array<float>, metadata struct<title: string>"
    )


@pytest.fixture
def query(spark):
    return spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0])], "query_id long, embedding array<float>"
    )


@pytest.mark.parametrize("kind", VECTOR_GENERATORS)
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    n_records=st.sampled_from([900, 3, 300]),
    n_blocks=st.integers(1, 3),
)
def test_top_k_accumulator_matches_full_sort(kind, seed, n_records, n_blocks):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        VECTOR_GENERATORS[kind](rng, (n, 24)).astype(np.float32)
        for n in (260, n_records)
    )
    limits = rng.choice([1, 5, 20, 2**31 if seed % 2 else 2], len(queries))
    accumulator = TopKAccumulator(queries, limits)
    for block in np.array_split(rng.permutation(n_records), n_blocks):
        block = sorted(block, key=str)
        accumulator.add(pa.table({"id": list(map(str, block))}), vectors[block])
    matches = pa.concat_tables(accumulator.results()).to_pandas()
    by_id = {str(i): vector for i, vector in enumerate(vectors)}
    for row in range(0, len(queries), 13):
        query_matches = matches[matches.query_row == row]
        assert (
            list(zip(query_matches.id, query_matches.score))
            == rank_records(queries[row], by_id)[: limits[row]]
        )


@pytest.mark.parametrize("k", [5, 10])
def test_matches_rank_by_dot_product_then_string_id(records, query, either_size, k):
    expected = [
        (rank, key, vector[0])
        for rank, (key, vector) in enumerate(VECTORS.items(), start=1)
    ]
    assert rows(top_k(records, query, k).drop("query_id")) == expected[:k]


def test_match_is_formatted_with_six_decimals_and_truncated_title(records, query):
    lines = format_matches(
        top_k(records, query, 1, carry=["metadata"]), width=1
    ).select("line")
    assert rows(lines) == [("ID: 3, Score: 2.000000, Title: t...",)]


def test_small_query_set_does_not_shuffle_records(records, query):
    upstream_plan = get_physical_plan(top_k(records, query)).partition("MapInArrow")[2]
    assert "Scan" in upstream_plan
    assert "Exchange" not in upstream_plan


def test_mismatched_vector_dimensions_raise(spark, records, query):
    ragged = records.withColumn(
        "embedding", expr("IF(id = '1', array(1F), embedding)")
    ).coalesce(1)
    with pytest.raises(Exception, match="differ in length"):
        top_k(ragged, query).collect()


def get_tile_sizes(df, k):
    def count_pairs(queries, blocks):
        yield pa.table(
            {"n_asking": [len(queries)], "n_offered": [sum(map(len, blocks))]}
        )

    schema = StructType.fromDDL("n_asking long, n_offered long")
    return rows(compare_block_pairs(assign_blocks(df, k), count_pairs, schema))


def test_skewed_group_of_ties_is_split_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(900).selectExpr(
        "id", "array(1F) AS embedding", "IF(id % 3 = 0, -1, id DIV 3) AS _scope"
    )
    with support.settings(spark, {BLOCK_VECTORS_SETTING: "50"}):
        tile_sizes = get_tile_sizes(df, k=2)
    assert (
        sum(n_queries * n_candidates for n_queries, n_candidates in tile_sizes)
        == 300**2 + 300 * 2**2
    )
    assert max(map(max, tile_sizes)) < 75


def test_tiles_between_distant_clusters_are_pruned_without_changing_results(spark):
    rng = np.random.default_rng(0)
    vectors = np.float32(
        np.eye(8)[rng.integers(8, size=800)] + rng.integers(-1, 2, (800, 8)) / 32
    )
    by_id = {str(i): vector for i, vector in enumerate(vectors)}
    df = spark.createDataFrame(
        pa.table({"id": list(by_id), "embedding": to_vectors(vectors)})
    )
    df = df.withColumn("_scope", lit("all"))
    with support.settings(spark, {BLOCK_VECTORS_SETTING: "20"}):
        assert len(get_tile_sizes(df, k=4)) < 0.7 * 40**2
        neighbours = rows(knn_within_groups(df, "_scope", k=3))
    assert neighbours == [
        (key, rank, *match)
        for key in sorted(by_id)
        for rank, match in enumerate(
            [m for m in rank_records(by_id[key], by_id) if m[0] != key][:3], start=1
        )
    ]


def test_ranking_uses_multiple_tasks_when_k_exceeds_index_size(spark, query):
    records = spark.range(3000).selectExpr(
        "string(id) AS id", "array(float(id % 7 - 3), 0F, 0F) AS embedding"
    )
    matches = (
        top_k(records, query, lit(10**9))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = rank_records([1], {str(i): [i % 7 - 3] for i in range(3000)})
    assert sorted((match.rank, (match.id, match.score)) for match in matches) == list(
        enumerate(expected, start=1)
    )
    assert max(Counter(match.task for match in matches).values()) < 1200


def test_multi_block_request_log_encodes_each_article_once_with_same_results(spark):
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingEncoder(HashEncoder):
        def load(self):
            encode = super().load()
            return lambda texts: n_encoded.add(
                sum(text.startswith("article") for text in texts)
            ) or encode(texts)

    corpus = spark.range(60).selectExpr(
        "string(id) AS id", "named_struct('title', 'article ' || id) AS metadata"
    )
    requests = spark.range(300).selectExpr(
        "id AS request_id",
        "IF(id % 2 = 0, 'ABOUT ', 'about ') || id % 75 AS query_text",
        "IF(id = 0, 99, 2) AS top_k",
    )
    with support.settings(spark, {BLOCK_VECTORS_SETTING: "16"}):
        answers = rows(answer_requests(corpus, requests, CountingEncoder()))
    assert (n_encoded.value, len(answers)) == (60, 60 + 299 * 2)
    assert answers == rows(answer_requests(corpus, requests, HashEncoder()))


def test_answering_requests_does_not_shuffle_titles_outside_top_k(spark, tmp_path):
    # Each synthetic subtitle is a single long token that does not compress.
    subtitles = [hashlib.shake_128(str(i).encode()).hexdigest(1000) for i in range(400)]
    articles = [
        {"row_key": key, "title": f"topic{key % 100}", "subtitle": text}
        for key, text in enumerate(subtitles)
    ]
    requests = [
        {"request_id": i, "query_text": f"topic{i}", "top_k": 1} for i in range(60)
    ]
    data_dir = write_tables(
        tmp_path, {"articles": articles, "search_requests": requests}
    )
    bytes_before = support.get_shuffle_write_bytes(spark)
    answers = rows(answer_search_requests(spark, data_dir).select("id", "title"))
    # Assigning row numbers shuffles each text once, and the top-k matches are about a seventh of the articles.
    assert support.get_shuffle_write_bytes(spark) - bytes_before < 1.4 * sum(
        map(len, subtitles)
    )
    assert len(answers) == 60
    assert all(
        title == f"topic{int(key) % 100} {subtitles[int(key)]}"
        for key, title in answers
    )


@pytest.mark.parametrize(
    "keys",
    [[5, 1, 3, 2], [5, 1, 1, 2], [5, None, 3, 2], [5, None, 3, 3], []],
    ids=["unique", "repeated", "null", "null and repeated", "empty"],
)
def test_title_lookup_matches_title_passthrough(spark, either_size, keys):
    data = list(zip(keys, ["ethics", None, "AI ethics", ""], [None, None, "in AI", ""]))
    corpus = prepare(
        spark.createDataFrame(
            data, "row_key long, title string, subtitle string"
        ).coalesce(1)
    )
    request_data = [
        (1, "ethics", 9),
        (2, "ethics", 1),
        (3, "", None),
        (4, None, 2),
        (5, "nan", 0),
        (6, "AI", 2),
    ]
    requests = spark.createDataFrame(
        request_data, "request_id long, query_text string, top_k int"
    )
    passthrough_df = answer_requests(corpus, requests, HashEncoder(), ["metadata"])
    fetched_df = answer_requests(
        corpus, requests, HashEncoder(), ["metadata"], fetch_by="row_key"
    )
    assert (fetched_df.columns, rows(fetched_df)) == (
        passthrough_df.columns,
        rows(passthrough_df),
    )
    assert fetched_df.count() == (11 if keys else 0)


def test_semi_join_is_pushed_below_repartition(spark, either_size):
    repartitioned = (
        spark.range(100).repartition(3, "id").selectExpr("id", "id * 2 AS doubled")
    )
    filtered = semi_join(
        repartitioned,
        spark.createDataFrame([(7,), (7,), (None,), (200,)], "id long"),
        "id",
    )
    plan = get_physical_plan(filtered)
    assert plan.index("REPARTITION_BY_NUM") < plan.index("LeftSemi")
    assert rows(filtered) == [(7, 14)]


def test_diversify_ranks_without_vectors_and_shuffles_only_candidate_vectors(
    spark, query
):
    records = spark.range(400).selectExpr(
        "string(id) AS id", "array(float(id), 0F, 0F) AS embedding"
    )
    matches = diversify(records, query, k=1, pool=10)
    assert sum("embedding" in columns for columns in get_shuffle_columns(matches)) == 1
    assert "Window" not in get_physical_plan(matches)
    assert rows(matches.select("rank", "id", "score")) == [(1, "399", 399.0)]


def test_merged_quantile_summaries_stay_within_error_bound(spark, query):
    permuted_scores = "array(float(id * 7919 % 50000), 0F, 0F) AS embedding"
    records = spark.range(0, 50_000, numPartitions=3).selectExpr("id", permuted_scores)
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2500"}
    ):
        ((_, n_records, *estimates, max_score),) = rows(score_quantiles(records, query))
    assert (n_records, max_score) == (50_000, 49_999)
    assert estimates == pytest.approx([25_000, 45_000, 49_500], abs=0.0018 * 50_000 + 1)


def test_knn_on_duplicate_vectors_excludes_self_and_breaks_ties_by_id(
    spark, either_size
):
    duplicates = spark.range(10, 400).selectExpr(
        "string(id) AS id", "array(1F, 0F) AS embedding", "'a' AS publication"
    )
    lowest_ids = ["10", "100", "101"]
    assert rows(knn_within_groups(duplicates, "publication", k=2).drop("score")) == [
        (key, rank, neighbour_id)
        for key in sorted(map(str, range(10, 400)))
        for rank, neighbour_id in enumerate(
            [candidate for candidate in lowest_ids if candidate != key][:2], start=1
        )
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    facts = spark.range(60).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key"
    )
    lookup = spark.range(30).selectExpr("nullif(id DIV 2, 7) AS key", "id AS value")
    assert rows(lookup_join(facts, lookup, "key", spread_by="id", how=how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts = spark.range(4000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS key")
    with support.settings(
        spark, {**support.LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = salted_join(
            facts, spark.range(4000).selectExpr("id AS key"), "key", spread_by="id"
        )
        partition_sizes = [
            count for _, count in rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 2000


@pytest.mark.parametrize("key", ["id", "IF(id % 3 = 0, 7, id)"], ids=["even", "hot"])
def test_salted_join_shuffles_lookup_once_with_mismatched_key_types(spark, key):
    facts = spark.range(300).selectExpr("id", f"int({key}) AS key")
    lookup = spark.range(300).selectExpr("id AS key", "array(id) AS payload")
    joined = salted_join(facts, lookup, "key", spread_by="id")
    assert sum("payload" in columns for columns in get_shuffle_columns(joined)) == 1
    assert rows(joined) == rows(facts.join(lookup, "key"))


def test_large_group_is_replicated_only_as_needed_for_parallelism(spark):
    vectors = np.float32(np.random.default_rng(0).normal(size=(6000, 384)))
    df = spark.createDataFrame(
        pa.table({"id": list(map(str, range(6000))), "embedding": to_vectors(vectors)})
    )
    bytes_before = support.get_shuffle_write_bytes(spark)
    neighbours = rows(
        knn_within_groups(df.withColumn("group", lit("all")), "group", k=1).select(
            "from_id", "id"
        )
    )
    assert support.get_shuffle_write_bytes(spark) - bytes_before < 4 * vectors.nbytes
    scores = vectors.astype(np.float64) @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert dict(neighbours) == {
        str(i): str(nearest) for i, nearest in enumerate(scores.argmax(axis=1))
    }


def test_large_record_batch_is_scored_in_small_blocks(spark, query):
    def decode_if_small(vectors):
        return to_matrix(vectors) * (len(vectors) <= 2048)

    records = spark.range(0, 9000, numPartitions=1).selectExpr(
        "id", "array(float(id % 3000), 0F, 0F) AS embedding"
    )
    matches = top_k(records, query, 3, decode=decode_if_small).select(
        "rank", "id", "score"
    )
    assert rows(matches) == [(1, 2999, 2999.0), (2, 5999, 2999.0), (3, 8999, 2999.0)]


def test_ranking_many_ties_does_not_copy_vectors_per_pair():
    queries = np.float32(np.random.default_rng(0).normal(size=(40, 384)))
    accumulator = TopKAccumulator(np.tile(queries, (5, 1)), 2)
    vectors = np.tile(queries, (250, 1))
    tracemalloc.start()
    accumulator.add(pa.table({"id": np.arange(len(vectors))}), vectors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * vectors.nbytes
    assert next(accumulator.results())["id"].to_pylist() == [
        i % 40 + offset for i in range(200) for offset in (0, 40)
    ]
