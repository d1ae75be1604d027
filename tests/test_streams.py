"""Tests that streaming results match batch results despite out-of-order rows, duplicates and crashes."""

import contextlib
import random

import pytest
from pyspark.errors import StreamingQueryException

from findling.plans import streams
from findling.sources.index import IndexSpec
from findling.sources.tables import stream_table
from findling.sources.versioned import VersionedTable
from findling.streaming.standing import (
    read_current_matches,
    start_standing_queries_stream,
)
from tests.odd_tables import make_edge_case_tables, write_rows, write_tables
from tests.support import rows
from tests.test_jobs import check_job

# Maps each streaming job to its input table and the output path fragment used to inject a crash after a write.
STREAMS = {
    streams.stream_source_files: ("source_fetches", "tables/source_articles"),
    streams.stream_embed_staged: ("staged_articles", "indexes/"),
    streams.stream_vector_upserts: ("vector_upserts", "indexes/"),
    streams.stream_vector_deletes: ("vector_upserts", "indexes/"),
    streams.stream_search_requests: ("search_requests", "tables/answers"),
    streams.stream_standing_queries: ("vector_upserts", "indexes/"),
    streams.stream_load_counts: ("vector_upserts", "tables/load_counts"),
}


@contextlib.contextmanager
def crash_after_writing(monkeypatch, table_name):
    """Inject a failure after the output is committed but before the checkpoint marks the micro-batch complete."""
    original_commit = VersionedTable._commit

    def commit_and_crash(table, snapshot):
        original_commit(table, snapshot)
        if table_name in table.path:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "_commit", commit_and_crash)
        yield


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restarted_stream_does_not_lose_or_duplicate_rows(
    spark, workspace, tmp_path, monkeypatch, job
):
    input_table, output_table = STREAMS[job]
    tables = make_edge_case_tables()
    shuffled_rows = random.Random(3).sample(
        tables[input_table], len(tables[input_table])
    )
    midpoint = len(shuffled_rows) // 2
    data_dir = write_tables(
        tmp_path / "tables", {**tables, input_table: shuffled_rows[:midpoint]}
    )
    job(spark, data_dir, work_dir=workspace.path)

    write_rows(data_dir, input_table, shuffled_rows[midpoint:], "later")
    with crash_after_writing(monkeypatch, output_table):
        job(spark, data_dir, work_dir=workspace.path)
    check_job(job, spark, data_dir, work_dir=workspace.path)


def test_late_download_does_not_restore_source_when_newer_file_is_invalid(
    spark, workspace, tmp_path
):
    for fetch_id, body in [
        (2, b"title,subtitle\na,b\nc,d\n"),
        (3, b"<html>"),
        (1, b"title,subtitle\nlate,file\n"),
    ]:
        fetch = {
            "fetch_id": fetch_id,
            "url": "https://files.test/a",
            "http_status": 200,
            "body": body,
        }
        write_rows(tmp_path, "source_fetches", [fetch], str(fetch_id))
        articles_df = streams.stream_source_files(
            spark, str(tmp_path), work_dir=workspace.path
        )
        assert rows(articles_df.select("text")) == (
            [("a b",), ("c d",)] if fetch_id == 2 else []
        )
    quarantined_df = workspace.quarantine("source_articles").read()
    assert rows(quarantined_df.select("fetch_id", "reason")) == [(3, "missing_column")]


def test_standing_query_promotes_untracked_record_when_match_score_drops(
    spark, workspace, tmp_path
):
    index = workspace.index()
    index.rebuild(
        spark.range(1, 6).selectExpr(
            "string(id) AS id", "array(float(id)) AS embedding"
        ),
        IndexSpec(1),
    )
    queries_df = spark.range(1).selectExpr("id AS query_id", "array(1F) AS embedding")
    steps = [("5", 0.0, ("4", 4.0)), ("4", 2.5, ("3", 3.0)), ("1", 9.0, ("1", 9.0))]
    for seq, (record_id, value, expected_match) in enumerate(steps):
        write_rows(
            tmp_path,
            "vector_upserts",
            [{"seq": seq, "id": record_id, "embedding": [value]}],
            str(seq),
        )
        upserts_df = stream_table(spark, str(tmp_path), "vector_upserts").select(
            "id", "embedding", "seq"
        )
        start_standing_queries_stream(
            upserts_df, queries_df, index, workspace, k=1, reserve=1
        ).awaitTermination()
        assert rows(read_current_matches(workspace).select("id", "score")) == [
            expected_match
        ]
