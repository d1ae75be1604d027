"""Tests for k-d tree sharding."""

import itertools
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from findling.llm.jobs import shard_by_metadata
from findling.llm.sharding import plan_shards, write_shards
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_by_id, generate_text, table
from tests.support import rows, read_table_rows


def get_shard_sizes(plan, documents):
    """Return bytes per shard, asserting that every document is assigned exactly once and slots are contiguous."""
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in sort_by_id(documents)
    ]
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in plan) == expected
    sizes, counts = Counter(), Counter()
    for row in sorted(plan, key=lambda row: row.slot):
        assert row.slot == counts[row.shard]
        counts[row.shard] += 1
        sizes[row.shard] += row.size
    return sizes


def test_splits_square_grid_along_widest_dimensions(spark):
    docs = spark.range(1024).selectExpr(
        "id AS doc_id", "lpad(id, 9) AS text", "id % 32 AS x", "id DIV 32 * 1e6 AS y"
    )
    plan = plan_shards(
        docs.withColumn("flat", lit("same")), ["flat", "x", "y"], target_bytes=640
    )
    cells_by_shard = defaultdict(set)
    for doc_id, shard in rows(plan.select("doc_id", "shard")):
        cells_by_shard[shard].add((doc_id % 32 // 8, doc_id // 32 // 8))
    assert sorted(map(sorted, cells_by_shard.values())) == [
        [cell] for cell in itertools.product(range(4), repeat=2)
    ]


def test_splits_skewed_source_and_large_duplicate_group_but_not_small_groups(
    spark, either_size
):
    texts = (
        generate_text("hot" if n % 3 == 0 else n // 6, 10 + n // 6 % 9 * (n % 3 > 0))
        for n in range(1500)
    )
    documents = [
        (n, text, "en", "hot" if n % 5 else f"s{n % 7}") for n, text in enumerate(texts)
    ]
    plan = plan_shards(
        table(spark, documents), ["source", "lang"], n_shards=5
    ).collect()
    sizes = get_shard_sizes(plan, documents)
    shards_by_text = defaultdict(set)
    assert sorted(sizes) == list(range(5))
    assert max(sizes.values()) < 1.04 * min(sizes.values())
    for row in plan:
        shards_by_text[documents[row.doc_id][1]].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text("hot", 10)
    ]


def test_assigns_and_writes_edge_case_documents(spark, odd_docs, tmp_path):
    edge_case_value = expr(
        "array(double('NaN'), 1e308, -1e308, NULL)[int(pmod(doc_id DIV 10, 4))]"
    )
    docs = odd_docs.withColumn("odd number", edge_case_value)
    plan = plan_shards(docs, ["odd number", "lang", "n_chars"], n_shards=3)
    assert set(get_shard_sizes(plan.collect(), EDGE_CASE_DOCUMENTS)) <= {0, 1, 2}
    write_shards(docs, plan, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert set(stored.columns) == set(docs.columns)
    assert rows(stored.select("doc_id", "text", "size")) == [
        (d[0], d[1], "mine") for d in sort_by_id(EDGE_CASE_DOCUMENTS)
    ]
    assert rows(stored.select("doc_id", "shard")) == rows(
        plan.select("doc_id", "shard")
    )


def test_large_shard_is_split_into_files_of_consecutive_slots(spark, tmp_path):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "lpad(id, 9) AS text", "id % 2 AS side"
    )
    write_shards(
        docs,
        plan_shards(docs, ["side"], n_shards=2),
        str(tmp_path / "shards"),
        file_bytes=400,
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        doc_ids_per_file = [
            tuple(pq.ParquetFile(file).read()["doc_id"].to_pylist()) for file in files
        ]
        assert doc_ids_per_file == list(itertools.batched(range(shard, 200, 2), 40))


def test_handles_fewer_documents_than_shards_and_empty_input(spark, no_docs, tmp_path):
    assert (
        get_shard_sizes(
            plan_shards(table(spark, [(1, None)]), ["lang"], n_shards=4).collect(),
            [(1, None)],
        ).total()
        == 1
    )
    empty_plan = plan_shards(no_docs, ["lang"], n_shards=4)
    assert rows(empty_plan) == []
    write_shards(no_docs, empty_plan, str(tmp_path / "shards"))
    assert not list(tmp_path.rglob("*.parquet"))
    with pytest.raises(ValueError, match="dimension"):
        plan_shards(no_docs, [])


def test_job_produces_sixteen_shards_balanced_within_one_document(spark, data_dir):
    plan = shard_by_metadata(spark, data_dir).collect()
    sizes = get_shard_sizes(
        plan,
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        ],
    )
    assert {(row.law, row.grown_shard) for row in plan} == {("bytes", None)}
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sizes.total() / 16) <= max(row.size for row in plan)
        for size in sizes.values()
    )
