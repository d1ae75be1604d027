"""Tests for load failures, retries and resumption, and for avoiding redundant embedding."""

import json
import os
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from findling.encoders.hashing import HashEncoder
from findling.errors import EncoderMismatchError, FindlingError
from findling.operators.loading import (
    ResumableLoad,
    build_index,
    embed_records,
    refresh_reusing_vectors,
)
from findling.operators.prepare import prepare
from findling.plans.quality import upsert_if_quality_holds
from findling.plans.weekly import refresh_and_search, refresh_index
from findling.runtime import (
    ROWS_PER_TASK_SETTING,
    SHARED_FOLDER_SETTING,
    alongside,
    parallelism,
    get_shared_folder,
)
from findling.sources.landing import fetch_sources, land_fetches
from findling.sources.workspace import Workspace
from tests.odd_tables import write_tables
from tests.support import rows, settings


def make_spy_encoder(log_dir: Path) -> HashEncoder:
    """Return a hash encoder that logs each batch to ``log_dir`` and raises if a text matches a file name there."""

    class SpyEncoder(HashEncoder):
        def load(self):
            encode = HashEncoder.load(self)

            def log_and_encode(texts):
                if any((log_dir / text).exists() for text in texts):
                    raise RuntimeError("the model crashed")
                (log_dir / f"{uuid.uuid4().hex}.json").write_text(json.dumps(texts))
                return encode(texts)

            return log_and_encode

    return SpyEncoder()


def read_embedded_batches(log_dir: Path) -> list[list[str]]:
    return [json.loads(path.read_text()) for path in log_dir.glob("*.json")]


def count_embedded_texts(log_dir: Path) -> Counter:
    return Counter(text for batch in read_embedded_batches(log_dir) for text in batch)


def make_prepared_df(spark, texts):
    data = [(str(position), position, (text,)) for position, text in enumerate(texts)]
    return spark.createDataFrame(
        data, "id string, position long, metadata struct<title: string>"
    )


def test_build_embeds_each_row_once_and_respects_batch_size(spark, workspace, tmp_path):
    texts = [f"text {i}" for i in range(40)]
    assert (
        build_index(
            workspace.index(),
            make_prepared_df(spark, texts),
            make_spy_encoder(tmp_path),
            batch_size=3,
        )
        == 40
    )
    assert count_embedded_texts(tmp_path) == Counter(texts)
    assert max(map(len, read_embedded_batches(tmp_path))) == 3


def test_duplicate_texts_within_task_are_embedded_once(spark, tmp_path):
    export = make_prepared_df(spark, ["stock title", "other", "stock title"]).coalesce(
        1
    )
    assert rows(embed_records(export, make_spy_encoder(tmp_path))) == rows(
        embed_records(export, HashEncoder())
    )
    assert count_embedded_texts(tmp_path) == {"stock title": 1, "other": 1}


def test_build_recovers_from_worker_crash_mid_task(spark, workspace):
    class CrashOnceEncoder(HashEncoder):
        def load(self):
            encode, batches = HashEncoder.load(self), []

            def encode_or_crash(texts):
                batches.append(texts)
                if len(batches) == 3 and TaskContext.get().attemptNumber() == 0:
                    os._exit(1)
                return encode(texts)

            return encode_or_crash

    articles = prepare(
        spark.range(400).selectExpr(
            "7 * id AS row_key", "string(id) AS title", "'x' AS subtitle"
        )
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert build_index(workspace.index(), articles, CrashOnceEncoder()) == 400
    stored = workspace.index().read().selectExpr("int(id)", "metadata.title")
    assert rows(stored) == [(i, f"{i} x") for i in range(400)]


def test_download_recovers_from_worker_crash_mid_write(spark, tmp_path):
    def generate_chunks():
        yield b"first half, "
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        yield b"second half"

    manifest = spark.createDataFrame([("https://files.test/a",)], "url string")
    fetch_sources(manifest, str(tmp_path), lambda url: (200, generate_chunks()))
    assert [path.read_bytes() for path in tmp_path.rglob("*.csv")] == [
        b"first half, second half"
    ]


def test_refresh_embeds_only_new_texts_and_matches_full_build(
    spark, workspace, tmp_path
):
    index = workspace.index()
    export = make_prepared_df(spark, ["new", "kept", "Kept", "new", "kept"])
    build_index(index, make_prepared_df(spark, ["kept", "gone", "kept"]), HashEncoder())
    refresh_reusing_vectors(index, export, make_spy_encoder(tmp_path))
    assert count_embedded_texts(tmp_path) == {"new": 1, "Kept": 1}
    assert rows(index.read()) == rows(embed_records(export, HashEncoder()))


def test_failed_load_stays_unpublished_and_resumes_from_last_checkpoint(
    spark, workspace, tmp_path
):
    encoder = make_spy_encoder(tmp_path)
    texts = [f"text {i}" for i in range(9)]
    load = ResumableLoad(workspace.index(), "export")
    assert (
        load.begin(
            make_prepared_df(spark, texts), encoder, batch_size=2, batches_per_step=2
        )
        == 5
    )
    (tmp_path / "text 8").touch()
    with pytest.raises(Exception, match="the model crashed"):
        load.run(encoder)
    assert workspace.indexes.names() == []

    (tmp_path / "text 8").unlink()
    resumed_load = ResumableLoad(workspace.index(), "export")
    with pytest.raises(EncoderMismatchError):
        resumed_load.run(HashEncoder(8))
    assert resumed_load.run(encoder)
    assert [(step["run_no"], step["last_batch"]) for step in resumed_load.steps()] == [
        (1, 2),
        (1, 4),
        (2, 5),
    ]
    assert count_embedded_texts(tmp_path) == Counter(texts)
    assert rows(workspace.index().read()) == rows(
        embed_records(make_prepared_df(spark, texts), HashEncoder())
    )


def test_load_checkpoints_after_one_task_per_core(spark, workspace):
    load = ResumableLoad(workspace.index(), "export")
    n_cores = parallelism(spark)
    with settings(spark, {ROWS_PER_TASK_SETTING: "3"}):
        load.begin(
            make_prepared_df(spark, ["text"] * 4 * n_cores), HashEncoder(), batch_size=1
        )
    assert load.run(HashEncoder())
    assert [step["last_batch"] for step in load.steps()] == [3 * n_cores, 4 * n_cores]


def test_weekly_run_retries_failed_step_once_and_skips_completed_steps(
    spark, workspace, tmp_path
):
    fetches = spark.createDataFrame(
        [
            (1, "https://files.test/a", 200, b"title,subtitle\na,b\n"),
            (2, "https://files.test/b", 200, b"title\n"),
        ],
        "fetch_id long, url string, http_status int, body binary",
    )
    landing_attempts = []
    encoder = make_spy_encoder(tmp_path)

    def land_on_second_attempt(folder):
        landing_attempts.append(folder)
        if len(landing_attempts) == 1:
            raise ConnectionError("no route")
        return land_fetches(fetches, folder)

    build_index(
        workspace.index(), make_prepared_df(spark, ["last week"]), HashEncoder()
    )
    (tmp_path / "a b").touch()
    with pytest.raises(Exception, match="the model crashed"):
        refresh_index(workspace, land_on_second_attempt, encoder, run_name="week-15")
    assert rows(workspace.index().read().select("metadata.title")) == [("last week",)]

    (tmp_path / "a b").unlink()
    assert (
        refresh_index(workspace, land_on_second_attempt, encoder, run_name="week-15")
        == 1
    )
    assert (len(landing_attempts), workspace.table("staged").n_versions()) == (2, 1)
    assert rows(workspace.index().read().select("metadata.title")) == [("a b",)]
    assert rows(workspace.quarantine("source_files").read().select("reason")) == [
        ("missing_column",)
    ]


def test_weekly_job_is_idempotent(spark, data_root, workspace):
    data_dir = f"{data_root}/sf0.001"
    first_result = rows(refresh_and_search(spark, data_dir, work_dir=workspace.path))
    assert (
        rows(refresh_and_search(spark, data_dir, work_dir=workspace.path))
        == first_result
    )
    assert rows(workspace.table("sources").read(0)) == rows(
        workspace.table("sources").read(1)
    )


@pytest.mark.parametrize(
    ("new_length", "published"), [(3.0, "candidate"), (-1.0, "live")]
)
def test_upserts_are_published_only_if_ndcg_does_not_regress(
    spark, workspace, tmp_path, new_length, published
):
    def make_vector(length):
        return [length] + [0.0] * 383

    tables = {
        "vector_records": [
            {"id": "liked", "embedding": make_vector(2.0)},
            {"id": "other", "embedding": make_vector(1.0)},
        ],
        "vector_upserts": [
            {"seq": 1, "id": "liked", "embedding": make_vector(new_length)}
        ],
        "vector_queries": [{"query_id": 1, "embedding": make_vector(1.0)}],
        "relevance_labels": [{"label_id": 1, "query_id": 1, "id": "liked", "grade": 3}],
    }
    report = upsert_if_quality_holds(
        spark, write_tables(tmp_path / "tables", tables), work_dir=workspace.path
    )
    assert rows(report.filter("is_published").select("state", "mean_ndcg")) == [
        (published, 1.0)
    ]
    stored = dict(rows(workspace.index().read().selectExpr("id", "embedding[0]")))
    assert stored == {"liked": max(new_length, 2.0), "other": 1.0}


def test_workspace_defaults_to_session_shared_folder(spark):
    assert Workspace(spark).path.startswith(
        f"file:{spark.conf.get(SHARED_FOLDER_SETTING)}/"
    )


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    with pytest.raises(FindlingError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_background_action_error_propagates(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, divmod, 1, 0):
        pass
